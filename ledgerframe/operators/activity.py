"""Address and transaction activity of tokens per period.

Counts are exact distinct counts unless the operator says otherwise.  Spark
plans a distinct count as a first aggregation on (period, value), hashed on
both, so a hot token's addresses spread over many tasks before the final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.time import resolve_start, scan_bounds, time_bucket
from ledgerframe.operators._series import fill_over_spine
from ledgerframe.sources.tables import address_keys, on_network, restrict


def _token_window(transfers, token, network, start, as_of, freq):
    t = on_network(transfers, network).where(scan_bounds("block_timestamp", start, as_of, freq))
    t = restrict(t, "contract_address", token)
    return t.withColumn("dt", time_bucket("block_timestamp", freq)), token


def _origin_addresses(df: DataFrame, *keys: str) -> DataFrame:
    """One row per non-NULL origin address (sender or contract called) of each transfer."""
    return (
        df.select(*keys, F.explode(F.array("origin_from_address", "origin_to_address")).alias("addr"))
        .where(F.col("addr").isNotNull())
    )


def _finish(agg, measures, token, tokens, transfers, start, as_of, freq, ascending=True):
    if isinstance(token, str):
        out = fill_over_spine(agg, measures, start, as_of, freq)
        return out.orderBy(F.col("dt").asc() if ascending else F.col("dt").desc())
    keys = address_keys(transfers.sparkSession, tokens)
    return fill_over_spine(agg, measures, start, as_of, freq, keys=keys)


def active_addresses(transfers: DataFrame, token, start, as_of=None, freq: str = "h",
                     network: str | None = None, align: bool = False) -> DataFrame:
    """Distinct origin addresses (senders and contracts called) touching a token per period.

    An address seen in both roles counts once; NULLs are ignored; periods with
    no transfers give 0.  One token gives ``dt, active_addresses`` ordered by
    ``dt``; a list of tokens adds a leading ``address`` column.
    """
    start = resolve_start(start, freq, align)
    t, tokens = _token_window(transfers, token, network, start, as_of, freq)
    key = ["dt"] if isinstance(token, str) else [F.col("contract_address").alias("address"), "dt"]
    addrs = _origin_addresses(t, *key)
    agg = addrs.groupBy(*(["dt"] if isinstance(token, str) else ["address", "dt"])).agg(
        F.count_distinct("addr").alias("active_addresses")
    )
    return _finish(agg, {"active_addresses": 0}, token, tokens, transfers, start, as_of, freq)


def active_addresses_all_tokens(transfers: DataFrame, network: str, start, as_of=None,
                                freq: str = "h", approximate: bool = False,
                                sketch: int = 12, align: bool = False) -> DataFrame:
    """Distinct origin addresses per period for every token of a network, zero-filled.

    Tokens are every distinct ``contract_address`` of the network's transfers.
    With ``approximate=True`` each count is the estimate of a HyperLogLog sketch
    with 2^``sketch`` buckets: one partial sketch per task and key is merged
    after the shuffle, so no (period, address) pairs are shuffled.
    """
    start = resolve_start(start, freq, align)
    net = on_network(transfers, network)
    tokens = net.select(F.col("contract_address").alias("address")).distinct()
    t = net.where(scan_bounds("block_timestamp", start, as_of, freq)).withColumn(
        "dt", time_bucket("block_timestamp", freq)
    )
    addrs = _origin_addresses(t, F.col("contract_address").alias("address"), "dt")
    if approximate:
        measure = F.hll_sketch_estimate(F.hll_sketch_agg("addr", F.lit(sketch))).alias("active_addresses")
    else:
        measure = F.count_distinct("addr").alias("active_addresses")
    agg = addrs.groupBy("address", "dt").agg(measure)
    return fill_over_spine(agg, {"active_addresses": 0}, start, as_of, freq, keys=tokens)


def transactions_overtime(transfers: DataFrame, token, start, as_of=None, freq: str = "h",
                          network: str | None = None, align: bool = False) -> DataFrame:
    """How many distinct values the period's sender count and receiver count take.

    With ``a`` distinct ``origin_from_address`` and ``b`` distinct
    ``origin_to_address`` values in a period, the result is 0 with no
    transfers, 1 when ``a == b`` and 2 otherwise.  This is the definition the
    series has always had; it is not a transaction count (see
    :func:`transactions_per_period` for that).
    """
    start = resolve_start(start, freq, align)
    t, tokens = _token_window(transfers, token, network, start, as_of, freq)
    single = isinstance(token, str)
    keys = ["dt"] if single else [F.col("contract_address").alias("address"), "dt"]
    agg = t.groupBy(*keys).agg(
        F.count_distinct("origin_from_address").alias("_a"),
        F.count_distinct("origin_to_address").alias("_b"),
    )
    agg = agg.select(
        *(["dt"] if single else ["address", "dt"]),
        F.when(F.col("_a") == F.col("_b"), F.lit(1)).otherwise(F.lit(2)).cast("bigint").alias("active_addresses"),
    )
    return _finish(agg, {"active_addresses": 0}, token, tokens, transfers, start, as_of, freq)


def transactions_per_period(transfers: DataFrame, token, start, as_of=None, freq: str = "h",
                            network: str | None = None, align: bool = False) -> DataFrame:
    """Distinct transactions (``tx_hash``) moving a token per period, zero-filled."""
    start = resolve_start(start, freq, align)
    t, tokens = _token_window(transfers, token, network, start, as_of, freq)
    single = isinstance(token, str)
    keys = ["dt"] if single else [F.col("contract_address").alias("address"), "dt"]
    agg = t.groupBy(*keys).agg(F.count_distinct("tx_hash").alias("transactions"))
    return _finish(agg, {"transactions": 0}, token, tokens, transfers, start, as_of, freq)


def network_daily_activity(transfers: DataFrame) -> DataFrame:
    """Daily transfers, distinct senders and USD volume per network and token.

    Copies of a transfer (equal ``tx_hash`` and ``event_index``) count once.
    Contract addresses are grouped as stored.
    """
    unique = transfers.dropDuplicates(["tx_hash", "event_index"])
    return unique.groupBy(
        "network", "contract_address", F.date_trunc("day", "block_timestamp").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("origin_from_address").alias("senders"),
        F.sum("amount_usd").alias("usd_volume"),
    )


# DuckDB statements of the activity series, for testing the operators.
ACTIVE_ADDRESSES_SQL = """
WITH t AS (
  SELECT *, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt FROM token_transfers
  WHERE network = '$network' AND contract_address = lower('$token')
), addrs AS (
  SELECT dt, origin_from_address AS a FROM t UNION ALL SELECT dt, origin_to_address FROM t
), agg AS (SELECT dt, count(DISTINCT a) AS n FROM addrs GROUP BY dt),
spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
)
SELECT s.dt, coalesce(n, 0)::BIGINT AS active_addresses FROM spine s LEFT JOIN agg USING (dt) ORDER BY s.dt
"""

ACTIVE_ADDRESSES_ALL_TOKENS_SQL = """
WITH net AS (SELECT * FROM token_transfers WHERE network = '$network'),
tokens AS (SELECT DISTINCT contract_address AS address FROM net),
t AS (SELECT *, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt FROM net),
addrs AS (
  SELECT contract_address AS address, dt, origin_from_address AS a FROM t
  UNION ALL SELECT contract_address, dt, origin_to_address FROM t
), agg AS (SELECT address, dt, count(DISTINCT a) AS n FROM addrs GROUP BY address, dt),
spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
)
SELECT k.address, s.dt, coalesce(n, 0)::BIGINT AS active_addresses
FROM tokens k CROSS JOIN spine s LEFT JOIN agg g ON g.address = k.address AND g.dt = s.dt
"""

TRANSACTIONS_OVERTIME_SQL = """
WITH t AS (
  SELECT *, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt FROM token_transfers
  WHERE network = '$network' AND contract_address = lower('$token')
), agg AS (
  SELECT dt, CASE WHEN count(DISTINCT origin_from_address) = count(DISTINCT origin_to_address) THEN 1 ELSE 2 END AS n
  FROM t GROUP BY dt
), spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
)
SELECT s.dt, coalesce(n, 0)::BIGINT AS active_addresses FROM spine s LEFT JOIN agg USING (dt) ORDER BY s.dt
"""

TRANSACTIONS_PER_PERIOD_SQL = """
WITH t AS (
  SELECT *, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt FROM token_transfers
  WHERE network = '$network' AND contract_address = lower('$token')
), agg AS (SELECT dt, count(DISTINCT tx_hash) AS n FROM t GROUP BY dt),
spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
)
SELECT s.dt, coalesce(n, 0)::BIGINT AS transactions FROM spine s LEFT JOIN agg USING (dt) ORDER BY s.dt
"""

NETWORK_DAILY_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT ON (tx_hash, event_index) * FROM token_transfers)
SELECT network, contract_address, date_trunc('day', block_timestamp AT TIME ZONE 'UTC') AS day,
       count(*)::BIGINT AS transfers, count(DISTINCT origin_from_address)::BIGINT AS senders,
       sum(amount_usd) AS usd_volume
FROM u GROUP BY 1, 2, 3
"""
