"""ledgerframe: Spark jobs for decentralized-finance analytics.

The library turns chain tables (swaps, token transfers, hourly prices, balance
changes and balance snapshots) into gap-filled time series, and turns a table of
stored provider responses into typed tables.  Every operator is a function from
DataFrames to a DataFrame, so a whole network or every token can be processed in
one Spark job.
"""

__version__ = "0.1.0"
