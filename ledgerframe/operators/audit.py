"""Data-quality views over the chain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Address columns the analytics match on, per table.
TRANSFER_ADDRESS_COLUMNS = (
    "contract_address",
    "from_address",
    "to_address",
    "origin_from_address",
    "origin_to_address",
)
SWAP_ADDRESS_COLUMNS = ("token_in", "token_out")


def _unpivot(df: DataFrame, table: str, columns) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return df.select(F.lit(table).alias("table_name"), F.inline(pairs))


def address_case_audit(transfers: DataFrame, swaps: DataFrame) -> DataFrame:
    """Stored addresses that are not lower case, which exact matching silently misses.

    One row per (table, column, value) whose non-NULL value differs from its
    lower-case form, with the number of rows holding it.  Each table is read
    once and unpivoted; only offending values reach the shuffle.
    """
    cells = _unpivot(transfers, "token_transfers", TRANSFER_ADDRESS_COLUMNS).unionByName(
        _unpivot(swaps, "dex_swaps", SWAP_ADDRESS_COLUMNS)
    )
    bad = cells.where(F.col("value").isNotNull() & (F.col("value") != F.lower("value")))
    return bad.groupBy("table_name", "column_name", "value").agg(
        F.lower("value").alias("lower_value"), F.count(F.lit(1)).alias("rows")
    ).select("table_name", "column_name", "value", "lower_value", "rows")


def distinct_keys(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct (network, token address, symbol) across transfers and prices.

    Values are taken as stored and NULL symbols are their own value;
    ``in_transfers`` and ``in_prices`` tell where each triple occurs.
    """
    t = transfers.select(
        "network",
        F.col("contract_address").alias("address"),
        "symbol",
        F.lit(True).alias("in_transfers"),
        F.lit(False).alias("in_prices"),
    )
    p = prices.select(
        "network",
        F.col("token_address").alias("address"),
        "symbol",
        F.lit(False).alias("in_transfers"),
        F.lit(True).alias("in_prices"),
    )
    return t.unionByName(p).groupBy("network", "address", "symbol").agg(
        F.max("in_transfers").alias("in_transfers"), F.max("in_prices").alias("in_prices")
    )


# DuckDB statements of the audits, for testing them.
ADDRESS_CASE_AUDIT_SQL = """
WITH cells AS (
  SELECT 'token_transfers' AS table_name, 'contract_address' AS column_name, contract_address AS value FROM token_transfers
  UNION ALL SELECT 'token_transfers', 'from_address', from_address FROM token_transfers
  UNION ALL SELECT 'token_transfers', 'to_address', to_address FROM token_transfers
  UNION ALL SELECT 'token_transfers', 'origin_from_address', origin_from_address FROM token_transfers
  UNION ALL SELECT 'token_transfers', 'origin_to_address', origin_to_address FROM token_transfers
  UNION ALL SELECT 'dex_swaps', 'token_in', token_in FROM dex_swaps
  UNION ALL SELECT 'dex_swaps', 'token_out', token_out FROM dex_swaps
)
SELECT table_name, column_name, value, lower(value) AS lower_value, count(*)::BIGINT AS rows
FROM cells WHERE value IS NOT NULL AND value <> lower(value) GROUP BY 1, 2, 3
"""

DISTINCT_KEYS_SQL = """
WITH k AS (
  SELECT network, contract_address AS address, symbol, TRUE AS t, FALSE AS p FROM token_transfers
  UNION ALL
  SELECT network, token_address, symbol, FALSE, TRUE FROM prices_hourly
)
SELECT network, address, symbol, bool_or(t) AS in_transfers, bool_or(p) AS in_prices FROM k GROUP BY 1, 2, 3
"""
