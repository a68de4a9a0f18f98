"""Packaged jobs, one per query.

Each job takes a Spark session and the folder holding the tables
(``<name>.parquet``), reads what it needs with declared schemas, runs one
operator and returns its result as a lazy DataFrame.  Parameters are keyword
arguments; their defaults describe a typical run: daily series for the
ethereum network over the first quarter of 2024, for the network's busiest
stablecoin, one of its pools and one of its wallets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import activity, audit, conduct, dex, holdings, pools, prices, tokens, tracing, valuation, wallets, yields
from ledgerframe.plans import ingest, refresh, upsert
from ledgerframe.session import allow_repeated_keys, new_work_dir, use_utc
from ledgerframe.sources import csv_sink, decoders, payloads as plog, series
from ledgerframe.sources.snapshots import latest_version, read_latest, write_version
from ledgerframe.sources.tables import CHAIN_TABLE_SCAN_SQL
from ledgerframe.sources.tables import chain_table_scan as _scan
from ledgerframe.sources.tables import read_table

# Default parameters of the packaged jobs.
NETWORK = "ethereum"
TOKEN = "0x714a6aa004da6ad3fbee7bb05b0fd93a0d3acbf9"
TOKENS = (
    "0x714a6aa004da6ad3fbee7bb05b0fd93a0d3acbf9",
    "0x8d023ecf1c20e5a4e612aee0334c6a86b2fbfd9b",
    "0x6a4ce92bcedd97497b267c754e9acc7cfe80b9c6",
)
POOL = "0x257e7c7137d3bec35843c02348e240781275cdac"
WALLET = "0x0bfd4ffac938af1bdf85f6ca13de37be21b2d358"
SYMBOLS = ("USDC", "WETH", "DAI")
YIELD_POOL = "0d3fa3fd-e446-be3e-7345-fb7b60e7c8c3"
SAVED_QUERY = "3000001"
RATE_SERIES = "RATE_A"
BENCHMARK = "0x8d023ecf1c20e5a4e612aee0334c6a86b2fbfd9b"
LOADED_UNTIL = "2024-03-15 00:00:00"
START = "2024-01-01 00:00:00"
AS_OF = "2024-04-01 00:00:00"
FREQ = "d"


def _tables(spark: SparkSession, tables_dir: str, *names: str):
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def token_dex_stats(spark: SparkSession, tables_dir: str, *, network=NETWORK, token=TOKEN,
                    start=START, as_of=AS_OF, freq=FREQ, output: str | None = None) -> DataFrame:
    """Daily buy/sell statistics of one token, zero-filled, newest first.

    The series is written as a new version of the table at ``output``
    (default: a fresh folder under the shared checkpoint folder) and the
    written table is returned.
    """
    (swaps,) = _tables(spark, tables_dir, "dex_swaps")
    series = dex.token_dex_stats(swaps, token, start, as_of, freq, network=network)
    root = output or new_work_dir(spark, "token_dex_stats")
    write_version(series, root)
    return read_latest(spark, root, series.schema).orderBy(F.col("dt").desc())


def token_dex_stats_all_tokens(spark: SparkSession, tables_dir: str, *, network=NETWORK,
                               start=START, as_of=AS_OF, freq=FREQ) -> DataFrame:
    """Daily buy/sell statistics of every token on a network, zero-filled per token."""
    (swaps,) = _tables(spark, tables_dir, "dex_swaps")
    return dex.token_dex_stats_all_tokens(swaps, network, start, as_of, freq)


def token_dex_usd_volume(spark: SparkSession, tables_dir: str, *, network=NETWORK) -> DataFrame:
    """Daily USD buy and sell volume per token at hourly prices."""
    swaps, prices = _tables(spark, tables_dir, "dex_swaps", "prices_hourly")
    return dex.token_dex_usd_volume(swaps, prices, network)


def active_addresses(spark, tables_dir, *, network=NETWORK, token=TOKEN, start=START,
                     as_of=AS_OF, freq=FREQ) -> DataFrame:
    """Daily distinct origin addresses touching one token, zero-filled."""
    (t,) = _tables(spark, tables_dir, "token_transfers")
    return activity.active_addresses(t, token, start, as_of, freq, network=network)


def active_addresses_all_tokens(spark, tables_dir, *, network=NETWORK, start=START,
                                as_of=AS_OF, freq=FREQ) -> DataFrame:
    """Daily distinct origin addresses of every token on a network, zero-filled."""
    (t,) = _tables(spark, tables_dir, "token_transfers")
    return activity.active_addresses_all_tokens(t, network, start, as_of, freq)


def active_addresses_approx(spark, tables_dir, *, network=NETWORK, start=START,
                            as_of=AS_OF, freq=FREQ) -> DataFrame:
    """Approximate daily distinct origin addresses of every token on a network."""
    (t,) = _tables(spark, tables_dir, "token_transfers")
    return activity.active_addresses_all_tokens(t, network, start, as_of, freq, approximate=True)


def transactions_overtime(spark, tables_dir, *, network=NETWORK, token=TOKEN, start=START,
                          as_of=AS_OF, freq=FREQ) -> DataFrame:
    """Per day, whether a token's sender and receiver counts agree (0, 1 or 2)."""
    (t,) = _tables(spark, tables_dir, "token_transfers")
    return activity.transactions_overtime(t, token, start, as_of, freq, network=network)


def transactions_per_period(spark, tables_dir, *, network=NETWORK, token=TOKEN, start=START,
                            as_of=AS_OF, freq=FREQ) -> DataFrame:
    """Daily distinct transactions moving one token, zero-filled."""
    (t,) = _tables(spark, tables_dir, "token_transfers")
    return activity.transactions_per_period(t, token, start, as_of, freq, network=network)


def network_daily_activity(spark, tables_dir) -> DataFrame:
    """Daily transfers, senders and USD volume per network and token."""
    (t,) = _tables(spark, tables_dir, "token_transfers")
    return activity.network_daily_activity(t)


def exclude_swaps(spark, tables_dir, *, network=NETWORK) -> DataFrame:
    """The network's transfers that are not part of any swap transaction."""
    t, s = _tables(spark, tables_dir, "token_transfers", "dex_swaps")
    return wallets.exclude_swaps(t, s, network)


def chain_table_scan(spark, tables_dir, *, table="dex_swaps", network=NETWORK) -> DataFrame:
    """One chain table's rows on one network, with its declared schema."""
    use_utc(spark)
    return _scan(spark, tables_dir, table, network)


def distinct_keys(spark, tables_dir) -> DataFrame:
    """Distinct (network, token, symbol) triples of transfers and prices."""
    t, p = _tables(spark, tables_dir, "token_transfers", "prices_hourly")
    return audit.distinct_keys(t, p)


def symbol_price_grid(spark, tables_dir, *, network=NETWORK, symbols=SYMBOLS,
                      start="2024-03-01 00:00:00", end="2024-03-31 23:00:00") -> DataFrame:
    """Hour by symbol price grid of March 2024, to find price gaps."""
    (p,) = _tables(spark, tables_dir, "prices_hourly")
    return prices.symbol_price_grid(p, network, symbols, start, end)


def bucket_balance(spark, tables_dir, *, network=NETWORK, freq=FREQ) -> DataFrame:
    """Daily mean balance and decimals per holder and symbol."""
    (b,) = _tables(spark, tables_dir, "balance_deltas")
    return pools.bucket_balance(b, network, freq)


def _payloads(spark, tables_dir):
    """The response log, in a session that takes JSON with repeated keys; the last one counts.

    The setting stays in the session.
    """
    allow_repeated_keys(spark)
    (p,) = _tables(spark, tables_dir, "payloads")
    return p


def filter_pools(spark, tables_dir, *, pool=YIELD_POOL) -> DataFrame:
    """One pool's APY series from the stored yield histories."""
    return yields.filter_pools(_payloads(spark, tables_dir), pool)


def query_result_rows(spark, tables_dir) -> DataFrame:
    """Rows of every stored warehouse query run."""
    return decoders.query_result_rows(_payloads(spark, tables_dir))


def pool_snapshot(spark, tables_dir) -> DataFrame:
    """Typed pools of every stored pool snapshot."""
    return decoders.pool_snapshot(_payloads(spark, tables_dir))


def pool_yield_history(spark, tables_dir) -> DataFrame:
    """Stacked yield histories of every stored pool request."""
    return decoders.pool_yield_history(_payloads(spark, tables_dir))


def token_spot_price(spark, tables_dir) -> DataFrame:
    """Spot price per stored lookup and quote currency."""
    return decoders.token_spot_price(_payloads(spark, tables_dir))


def coin_price_history(spark, tables_dir) -> DataFrame:
    """Timestamped prices of every stored price-range response."""
    return decoders.coin_price_history(_payloads(spark, tables_dir))


def coin_price_daily_close(spark, tables_dir) -> DataFrame:
    """Daily closing price per coin across overlapping stored histories."""
    return decoders.coin_price_daily_close(_payloads(spark, tables_dir))


def coin_markets(spark, tables_dir) -> DataFrame:
    """Market rows of every stored market listing."""
    return decoders.coin_markets(_payloads(spark, tables_dir))


def coin_market_latest(spark, tables_dir, *, ids=None, category=None) -> DataFrame:
    """Newest market figures of each coin, of all coins unless ids or a category are given."""
    return decoders.coin_market_latest(_payloads(spark, tables_dir), ids, category)


def query_result_fields(spark, tables_dir) -> DataFrame:
    """Every field of every stored query result."""
    return decoders.query_result_fields(_payloads(spark, tables_dir))


def coin_list(spark, tables_dir) -> DataFrame:
    """The stored coin directory."""
    return decoders.coin_list(_payloads(spark, tables_dir))


def asset_platforms(spark, tables_dir) -> DataFrame:
    """The stored directory of chains."""
    return decoders.asset_platforms(_payloads(spark, tables_dir))


def saved_query_latest(spark, tables_dir) -> DataFrame:
    """Rows of each saved query's latest stored execution."""
    return decoders.saved_query_latest(_payloads(spark, tables_dir))


def vault_apy_history(spark, tables_dir) -> DataFrame:
    """Vault APY histories, following page links."""
    return decoders.vault_apy_history(_payloads(spark, tables_dir))


def macro_observations(spark, tables_dir) -> DataFrame:
    """Raw macro observations, range-limited when both bounds were requested."""
    return decoders.macro_observations(_payloads(spark, tables_dir))


def macro_series(spark, tables_dir) -> DataFrame:
    """Typed macro series."""
    return decoders.macro_series(_payloads(spark, tables_dir))


def macro_series_rejects(spark, tables_dir) -> DataFrame:
    """Macro observations the typed series drops, with the reason."""
    return decoders.macro_series_rejects(_payloads(spark, tables_dir))


def payload_rejects(spark, tables_dir) -> DataFrame:
    """Stored responses that yield no data, with the reason."""
    return plog.rejects(_payloads(spark, tables_dir))


def payload_latest_attempts(spark, tables_dir) -> DataFrame:
    """The latest successful attempt of each stored page."""
    return plog.latest_attempts(_payloads(spark, tables_dir))


def concat_pages(spark, tables_dir) -> DataFrame:
    """Which pages form each paged request's result."""
    return plog.concat_pages(_payloads(spark, tables_dir))


def pool_yield_summary(spark, tables_dir) -> DataFrame:
    """Span, day count, APY range and latest value locked of every pool's yield history."""
    return yields.pool_yield_summary(_payloads(spark, tables_dir))


def pool_screen(spark, tables_dir, *, threshold=yields.VOLUME_THRESHOLD, k=yields.TOP_K) -> DataFrame:
    """Top stablecoin pools of every stored snapshot."""
    return yields.pool_screen(_payloads(spark, tables_dir), threshold, k)


def yield_research(spark, tables_dir, *, threshold=yields.VOLUME_THRESHOLD, k=yields.TOP_K) -> DataFrame:
    """Yield histories of the pools the latest snapshot's screen picks."""
    return yields.yield_research(_payloads(spark, tables_dir), threshold, k)


def token_contracts(spark, tables_dir) -> DataFrame:
    """Each coin's contract address per mapped network."""
    (cm,) = _tables(spark, tables_dir, "chain_map")
    return tokens.token_contracts(_payloads(spark, tables_dir), cm)


def token_decimals(spark, tables_dir) -> DataFrame:
    """Each coin's token decimals per mapped network."""
    (cm,) = _tables(spark, tables_dir, "chain_map")
    return tokens.token_decimals(_payloads(spark, tables_dir), cm)


def token_usd_price(spark, tables_dir) -> DataFrame:
    """Each coin's current USD price."""
    return tokens.token_usd_price(_payloads(spark, tables_dir))


def coin_list_contracts(spark, tables_dir) -> DataFrame:
    """Contract addresses per mapped network from the coin directory."""
    (cm,) = _tables(spark, tables_dir, "chain_map")
    return tokens.coin_list_contracts(_payloads(spark, tables_dir), cm)


def token_prices(spark, tables_dir, *, network=NETWORK, token_list=TOKENS, start=START, freq=FREQ) -> DataFrame:
    """Daily mean price per symbol of the listed tokens."""
    (p,) = _tables(spark, tables_dir, "prices_hourly")
    return prices.token_prices(p, token_list, start, freq, network)


def token_median_prices(spark, tables_dir, *, network=NETWORK, token_list=TOKENS, start=START,
                        freq=FREQ) -> DataFrame:
    """Daily median price per symbol of the listed tokens."""
    (p,) = _tables(spark, tables_dir, "prices_hourly")
    return prices.token_prices(p, token_list, start, freq, network, stat="median")


def token_price_quantiles_approx(spark, tables_dir, *, network=NETWORK) -> DataFrame:
    """Approximate daily price quartiles of every token on a network."""
    (p,) = _tables(spark, tables_dir, "prices_hourly")
    return prices.token_price_quantiles_approx(p, network)


def _pool_inputs(spark, tables_dir):
    return _tables(spark, tables_dir, "current_balances", "balance_deltas", "prices_hourly")


def pool_tvl(spark, tables_dir, *, network=NETWORK, pool=POOL, start=START, as_of=AS_OF,
             freq=FREQ) -> DataFrame:
    """Daily value locked of one pool's two largest holdings."""
    cb, bd, px = _pool_inputs(spark, tables_dir)
    return pools.pool_tvl(cb, bd, px, network, pool, start, as_of, freq)


def pool_tvl_seeded(spark, tables_dir, *, network=NETWORK, pool=POOL, start="2024-02-01 00:00:00",
                    as_of=AS_OF, freq=FREQ) -> DataFrame:
    """Pool value locked with balances held before the start carried in."""
    cb, bd, px = _pool_inputs(spark, tables_dir)
    return pools.pool_tvl(cb, bd, px, network, pool, start, as_of, freq, seed=True)


def pool_tvl_by_contract(spark, tables_dir, *, network=NETWORK, pool=POOL, start=START,
                         as_of=AS_OF, freq=FREQ) -> DataFrame:
    """Pool value locked keyed by token contract."""
    cb, bd, px = _pool_inputs(spark, tables_dir)
    return pools.pool_tvl(cb, bd, px, network, pool, start, as_of, freq, key="contract")


def pool_tvl_all_pools(spark, tables_dir, *, network=NETWORK, start=START, as_of=AS_OF,
                       freq=FREQ) -> DataFrame:
    """Daily value locked of every holder on a network."""
    cb, bd, px = _pool_inputs(spark, tables_dir)
    return pools.pool_tvl(cb, bd, px, network, None, start, as_of, freq)


def pool_tvl_period_price(spark, tables_dir, *, network=NETWORK, pool=POOL, start=START, as_of=AS_OF,
                          freq=FREQ) -> DataFrame:
    """Pool value locked at each day's mean price, so a missing midnight price loses no day."""
    cb, bd, px = _pool_inputs(spark, tables_dir)
    return pools.pool_tvl(cb, bd, px, network, pool, start, as_of, freq, period_price=True)


def token_transfers_usd_backfill(spark, tables_dir) -> DataFrame:
    """USD value of the transfers stored without one."""
    t, a, px = _tables(spark, tables_dir, "token_transfers", "transfer_amounts", "prices_hourly")
    return valuation.unpriced_transfer_values(t, a, px)


def dex_implied_prices(spark, tables_dir) -> DataFrame:
    """Hourly price of every traded token as its swaps imply it."""
    s, px = _tables(spark, tables_dir, "dex_swaps", "prices_hourly")
    return valuation.swap_implied_prices(s, px)


def token_daily_metrics(spark, tables_dir, *, output: str | None = None) -> DataFrame:
    """Price, volume, transfers and active addresses of every token and day.

    Written as a new version of the table at ``output`` (default: a fresh
    folder under the shared checkpoint folder) and read back.
    """
    t, s, px = _tables(spark, tables_dir, "token_transfers", "dex_swaps", "prices_hourly")
    daily = valuation.token_daily_metrics(t, s, px)
    root = output or new_work_dir(spark, "token_daily_metrics")
    write_version(daily, root)
    return read_latest(spark, root, daily.schema)


def top_holdings(spark, tables_dir, *, network=NETWORK, k=2) -> DataFrame:
    """Each holder's largest holdings by USD value."""
    (cb,) = _tables(spark, tables_dir, "current_balances")
    return pools.top_holdings(cb, network, k)


def balance_forward_fill(spark, tables_dir, *, network=NETWORK, start=START, as_of=AS_OF,
                         freq=FREQ) -> DataFrame:
    """Daily carried-forward balance of every holder and token."""
    (bd,) = _tables(spark, tables_dir, "balance_deltas")
    return pools.balance_forward_fill(bd, network, start, as_of, freq)


def wallet_flows(spark, tables_dir, *, network=NETWORK, wallet=WALLET, token_list=TOKENS,
                 freq=FREQ) -> DataFrame:
    """Non-swap USD inflows and outflows of one wallet."""
    t, s = _tables(spark, tables_dir, "token_transfers", "dex_swaps")
    return wallets.wallet_flows(t, s, wallet, token_list, freq, network)


def wallet_flows_all_wallets(spark, tables_dir, *, network=NETWORK, token_list=TOKENS,
                             freq=FREQ) -> DataFrame:
    """Non-swap USD inflows and outflows of every wallet."""
    t, s = _tables(spark, tables_dir, "token_transfers", "dex_swaps")
    return wallets.wallet_flows_all_wallets(t, s, token_list, freq, network)


def wallet_flows_without_null_guard(spark, tables_dir, *, network=NETWORK, wallet=WALLET,
                                    token_list=TOKENS, freq=FREQ) -> DataFrame:
    """Wallet flows where NULL hashes never drop or empty anything."""
    t, s = _tables(spark, tables_dir, "token_transfers", "dex_swaps")
    return wallets.wallet_flows(t, s, wallet, token_list, freq, network, null_aware=False)


def wallet_daily_net_flows(spark, tables_dir, *, network=NETWORK) -> DataFrame:
    """Daily net non-swap USD flow per wallet and token."""
    t, s = _tables(spark, tables_dir, "token_transfers", "dex_swaps")
    return wallets.wallet_daily_net_flows(t, s, network)


def address_case_audit(spark, tables_dir) -> DataFrame:
    """Stored addresses that are not lower case."""
    t, s = _tables(spark, tables_dir, "token_transfers", "dex_swaps")
    return audit.address_case_audit(t, s)


def _ingest(spark, tables_dir, table):
    (raw,) = _tables(spark, tables_dir, table)
    root = new_work_dir(spark, f"{table}_ingest")
    return ingest.ingest(spark, raw, table, f"{root}/clean", f"{root}/quarantine")


def transfers_ingest(spark, tables_dir) -> DataFrame:
    """Clean, deduplicated token transfers, partitioned by network and day."""
    return _ingest(spark, tables_dir, "token_transfers")


def swaps_ingest(spark, tables_dir) -> DataFrame:
    """Clean, deduplicated swaps, partitioned by network and day."""
    return _ingest(spark, tables_dir, "dex_swaps")


def prices_ingest(spark, tables_dir) -> DataFrame:
    """Clean hourly prices, one per token and hour, partitioned by network."""
    return _ingest(spark, tables_dir, "prices_hourly")


def balance_deltas_ingest(spark, tables_dir) -> DataFrame:
    """Clean balance changes without repeats, partitioned by network and day."""
    return _ingest(spark, tables_dir, "balance_deltas")


def current_balances_upsert(spark, tables_dir) -> DataFrame:
    """The balance snapshot with the balance changes merged in."""
    cb, bd = _tables(spark, tables_dir, "current_balances", "balance_deltas")
    root = new_work_dir(spark, "current_balances")
    return upsert.upsert_current_balances(spark, root, bd, initial=cb)


def pool_yield_upsert(spark, tables_dir) -> DataFrame:
    """A pool yield table kept current from the stored responses."""
    p = _payloads(spark, tables_dir)
    root = new_work_dir(spark, "pool_yields")
    return upsert.upsert_pool_yields(spark, root, p)


def csv_export(spark, tables_dir, *, query_num=SAVED_QUERY, output: str | None = None) -> DataFrame:
    """Write a saved query's latest rows as CSV and return the rows written.

    ``output`` is the export's folder (default: a fresh one under the shared
    checkpoint folder); each run adds a complete version there.
    """
    rows = decoders.saved_query_latest(_payloads(spark, tables_dir)).where(F.col("query_num") == F.lit(query_num))
    folder = output or new_work_dir(spark, "csv_export")
    csv_sink.export_csv(rows, folder)
    return csv_sink.read_csv(spark, folder, rows.schema)


def record_series(spark, tables_dir, *, source="macro_series", container="observations", date_field="date",
                  value_field="value") -> DataFrame:
    """Dated values of one source's stored responses, with the fields that hold them named by the caller."""
    return series.record_series(_payloads(spark, tables_dir), source, container, date_field, value_field)


def record_series_rejects(spark, tables_dir, *, source="macro_series", container="observations", date_field="date") -> DataFrame:
    """Elements that the record series leaves out, with the reason."""
    return series.record_series_rejects(_payloads(spark, tables_dir), source, container, date_field)


def pool_yield_over_rate(spark, tables_dir, *, rate_series=RATE_SERIES, pool_list=None) -> DataFrame:
    """Daily APY of all or the listed pools beside an interest rate."""
    p = _payloads(spark, tables_dir)
    apy = decoders.newest_pool_yields(decoders.pool_yield_records(p, pool_list).where("timestamp IS NOT NULL"))
    return yields.yield_over_rate(apy.select("pool", "timestamp", "apy"), decoders.macro_rates(p, rate_series))


def wallet_portfolio_value(spark, tables_dir) -> DataFrame:
    """Daily USD value of everything each wallet or pool holds."""
    b, p = _tables(spark, tables_dir, "balance_deltas", "prices_hourly")
    return holdings.wallet_portfolio_value(b, p)


def wallet_cost_basis(spark, tables_dir) -> DataFrame:
    """Profit each wallet realises on tokens it sends or sells, first in first out."""
    t, a, s = _tables(spark, tables_dir, "token_transfers", "transfer_amounts", "dex_swaps")
    return holdings.wallet_cost_basis(t, a, s)


def wallet_sessions(spark, tables_dir, *, minutes=30) -> DataFrame:
    """Bursts of activity of each wallet, split at pauses."""
    (t,) = _tables(spark, tables_dir, "token_transfers")
    return conduct.wallet_sessions(t, minutes)


def round_trip_swaps(spark, tables_dir, *, minutes=60) -> DataFrame:
    """Swaps that the same sender reverses within an hour."""
    s, t = _tables(spark, tables_dir, "dex_swaps", "token_transfers")
    return conduct.round_trip_swaps(s, t, minutes)


def price_outliers(spark, tables_dir, *, k=5.0) -> DataFrame:
    """Each hourly token price beside the median of the day around it."""
    (p,) = _tables(spark, tables_dir, "prices_hourly")
    return prices.price_outliers(p, k)


def transfer_size_quantiles(spark, tables_dir, *, output: str | None = None) -> DataFrame:
    """Weekly spread of transfer sizes per token, from daily summaries.

    The summaries are written as a new version of the table at ``output``
    (default: a fresh folder under the shared checkpoint folder).
    """
    (t,) = _tables(spark, tables_dir, "token_transfers")
    daily = valuation.transfer_size_summaries(t)
    root = output or new_work_dir(spark, "transfer_sizes")
    write_version(daily, root)
    return valuation.transfer_size_quantiles(read_latest(spark, root, daily.schema))


def pair_candles(spark, tables_dir, *, freq="h") -> DataFrame:
    """Hourly open, high, low and close price with volume of every traded token pair."""
    (s,) = _tables(spark, tables_dir, "dex_swaps")
    return dex.pair_candles(s, freq)


def token_risk_metrics(spark, tables_dir, *, network=NETWORK, benchmark=BENCHMARK) -> DataFrame:
    """Volatility, largest loss and dependence on a benchmark of every priced token."""
    (p,) = _tables(spark, tables_dir, "prices_hourly")
    return prices.token_risk_metrics(p, network, benchmark)


def funds_trace(spark, tables_dir, *, network=NETWORK, wallet=WALLET, start=START, stop=()) -> DataFrame:
    """Every address that money from one wallet can have reached, when and how much."""
    (t,) = _tables(spark, tables_dir, "token_transfers")
    return tracing.funds_trace(t, network, wallet, start, stop)


def token_metrics_refresh(spark, tables_dir, *, loaded_until=LOADED_UNTIL, output: str | None = None) -> DataFrame:
    """The daily token table, brought up to date with rows loaded after ``loaded_until``.

    Only the days that those rows touch are computed and written; they are marked
    ``refreshed``.  ``output`` is the table's folder (default: a fresh one under the
    shared checkpoint folder); a new table is first written from the earlier rows.
    """
    inputs = _tables(spark, tables_dir, "token_transfers", "dex_swaps", "prices_hourly")
    root = output or new_work_dir(spark, "token_daily_metrics")
    if latest_version(spark, root) is None:
        refresh.write_loaded_until(root, *inputs, loaded_until)
    written = refresh.refresh_daily_metrics(root, *inputs, loaded_until)
    daily = refresh.read_daily_metrics(spark, root, valuation.token_daily_metrics(*inputs).schema)
    return daily.withColumn("refreshed", F.lit(written).endswith(F.col("version"))).drop("version")


# DuckDB interval of one period per truncation unit, for the reference statements.
_DUCKDB_STEPS = {
    "hour": "INTERVAL 1 HOUR",
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAY",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTH",
    "year": "INTERVAL 1 YEAR",
}


def _quoted(values) -> str:
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def _sql_params(overrides: dict) -> dict:
    from ledgerframe.functions.time import period_unit

    unit = period_unit(overrides.get("freq", FREQ))
    params = {
        "network": NETWORK,
        "token": TOKEN,
        "pool": POOL,
        "wallet": WALLET,
        "start": START,
        "as_of": AS_OF,
        "unit": unit,
        "step": _DUCKDB_STEPS[unit],
        "token_list": _quoted(t.lower() for t in TOKENS),
        "symbol_list": _quoted(SYMBOLS),
        "k": 2,
        "k_screen": yields.TOP_K,
        "threshold": repr(float(yields.VOLUME_THRESHOLD)),
        "yield_pool": YIELD_POOL,
        "saved_query": SAVED_QUERY,
        "series": RATE_SERIES,
        "benchmark": BENCHMARK,
        "loaded_until": LOADED_UNTIL,
    }
    params.update({k: v for k, v in overrides.items() if k != "freq"})
    return params


# Reference statements per query, with the parameters that differ from the defaults.
REFERENCE_SQL = {
    "token_dex_stats": (dex.TOKEN_DEX_STATS_SQL, {}),
    "token_dex_stats_all_tokens": (dex.TOKEN_DEX_STATS_ALL_TOKENS_SQL, {}),
    "token_dex_usd_volume": (dex.TOKEN_DEX_USD_VOLUME_SQL, {}),
    "active_addresses": (activity.ACTIVE_ADDRESSES_SQL, {}),
    "active_addresses_all_tokens": (activity.ACTIVE_ADDRESSES_ALL_TOKENS_SQL, {}),
    "transactions_overtime": (activity.TRANSACTIONS_OVERTIME_SQL, {}),
    "transactions_per_period": (activity.TRANSACTIONS_PER_PERIOD_SQL, {}),
    "network_daily_activity": (activity.NETWORK_DAILY_ACTIVITY_SQL, {}),
    "token_prices": (prices.TOKEN_PRICES_SQL, {}),
    "token_median_prices": (prices.TOKEN_MEDIAN_PRICES_SQL, {}),
    "symbol_price_grid": (
        prices.SYMBOL_PRICE_GRID_SQL,
        {"start": "2024-03-01 00:00:00", "end": "2024-03-31 23:00:00"},
    ),
    "top_holdings": (pools.TOP_HOLDINGS_SQL, {}),
    "bucket_balance": (pools.BUCKET_BALANCE_SQL, {}),
    "balance_forward_fill": (pools.BALANCE_FORWARD_FILL_SQL, {}),
    "pool_tvl": (pools.POOL_TVL_SQL, {}),
    "pool_tvl_period_price": (pools.POOL_TVL_PERIOD_PRICE_SQL, {}),
    "token_transfers_usd_backfill": (valuation.UNPRICED_TRANSFER_VALUES_SQL, {}),
    "dex_implied_prices": (valuation.SWAP_IMPLIED_PRICES_SQL, {}),
    "token_daily_metrics": (valuation.TOKEN_DAILY_METRICS_SQL, {}),
    "pool_tvl_seeded": (pools.POOL_TVL_SEEDED_SQL, {"start": "2024-02-01 00:00:00"}),
    "pool_tvl_by_contract": (pools.POOL_TVL_BY_CONTRACT_SQL, {}),
    "pool_tvl_all_pools": (pools.POOL_TVL_ALL_POOLS_SQL, {}),
    "exclude_swaps": (wallets.EXCLUDE_SWAPS_SQL, {}),
    "wallet_flows": (wallets.WALLET_FLOWS_SQL, {}),
    "wallet_flows_all_wallets": (wallets.WALLET_FLOWS_ALL_WALLETS_SQL, {}),
    "wallet_flows_without_null_guard": (wallets.WALLET_FLOWS_WITHOUT_NULL_GUARD_SQL, {}),
    "wallet_daily_net_flows": (wallets.WALLET_DAILY_NET_FLOWS_SQL, {}),
    "address_case_audit": (audit.ADDRESS_CASE_AUDIT_SQL, {}),
    "distinct_keys": (audit.DISTINCT_KEYS_SQL, {}),
    "chain_table_scan": (CHAIN_TABLE_SCAN_SQL, {}),
    "transfers_ingest": (ingest.TRANSFERS_INGEST_SQL, {}),
    "swaps_ingest": (ingest.SWAPS_INGEST_SQL, {}),
    "prices_ingest": (ingest.PRICES_INGEST_SQL, {}),
    "balance_deltas_ingest": (ingest.BALANCE_DELTAS_INGEST_SQL, {}),
    "current_balances_upsert": (upsert.CURRENT_BALANCES_UPSERT_SQL, {}),
    "pool_snapshot": (decoders.POOL_SNAPSHOT_SQL, {}),
    "pool_yield_history": (decoders.POOL_YIELD_HISTORY_SQL, {}),
    "coin_price_history": (decoders.COIN_PRICE_HISTORY_SQL, {}),
    "asset_platforms": (decoders.ASSET_PLATFORMS_SQL, {}),
    "pool_screen": (yields.POOL_SCREEN_SQL, {}),
    "filter_pools": (yields.FILTER_POOLS_SQL, {}),
    "saved_query_latest": (decoders.SAVED_QUERY_LATEST_SQL, {}),
    "csv_export": (decoders.SAVED_QUERY_LATEST_SQL.rstrip() + "\nWHERE query_num = '$saved_query'\n", {}),
    "query_result_rows": (decoders.QUERY_RESULT_ROWS_SQL, {}),
    "coin_markets": (decoders.COIN_MARKETS_SQL, {}),
    "vault_apy_history": (decoders.VAULT_APY_HISTORY_SQL, {}),
    "macro_observations": (decoders.MACRO_OBSERVATIONS_SQL, {}),
    "macro_series": (decoders.MACRO_SERIES_SQL, {}),
    "coin_price_daily_close": (decoders.COIN_PRICE_DAILY_CLOSE_SQL, {}),
    "token_usd_price": (tokens.TOKEN_USD_PRICE_SQL, {}),
    "token_contracts": (tokens.TOKEN_CONTRACTS_SQL, {}),
    "yield_research": (yields.YIELD_RESEARCH_SQL, {}),
    "pool_yield_upsert": (upsert.POOL_YIELD_UPSERT_SQL, {}),
    "payload_rejects": (plog.PAYLOAD_REJECTS_SQL, {}),
    "concat_pages": (plog.CONCAT_PAGES_SQL, {}),
    "pool_yield_summary": (yields.POOL_YIELD_SUMMARY_SQL, {}),
    "token_spot_price": (decoders.TOKEN_SPOT_PRICE_SQL, {}),
    "coin_list_contracts": (tokens.COIN_LIST_CONTRACTS_SQL, {}),
    "token_decimals": (tokens.TOKEN_DECIMALS_SQL, {}),
    "macro_series_rejects": (decoders.MACRO_SERIES_REJECTS_SQL, {}),
    "pool_yield_over_rate": (yields.POOL_YIELD_OVER_RATE_SQL, {}),
    "wallet_portfolio_value": (holdings.WALLET_PORTFOLIO_VALUE_SQL, {}),
    "wallet_sessions": (conduct.WALLET_SESSIONS_SQL, {}),
    "round_trip_swaps": (conduct.ROUND_TRIP_SWAPS_SQL, {}),
    "price_outliers": (prices.PRICE_OUTLIERS_SQL, {}),
    "pair_candles": (dex.PAIR_CANDLES_SQL, {}),
    "token_risk_metrics": (prices.TOKEN_RISK_METRICS_SQL, {}),
    "token_metrics_refresh": (valuation.TOKEN_METRICS_REFRESH_SQL, {}),
}


def reference_sql(name: str) -> str:
    """The DuckDB statement of a packaged query with the job's default parameters."""
    from string import Template

    sql, overrides = REFERENCE_SQL[name]
    return Template(sql).safe_substitute(_sql_params(overrides))
