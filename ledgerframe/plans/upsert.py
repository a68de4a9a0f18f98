"""Merging new data into snapshot tables.

A merge reads the newest version of a table, combines it with new rows by a
rule that gives the same result however the rows are batched, and writes the
result as the next version.  Re-merging rows already merged changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas
from ledgerframe.sources.decoders import newest_pool_yields, pool_yield_records
from ledgerframe.sources.snapshots import read_latest, write_version

BALANCE_KEY = ["network", "user_address", "contract_address"]


# The balance table also keeps the block time of each balance, so that changes merged again, or late, stay behind.
BALANCE_TABLE = T.StructType([*schemas.CURRENT_BALANCES.fields, T.StructField("changed_at", T.TimestampType())])


def latest_balances(balance_deltas: DataFrame) -> DataFrame:
    """The newest non-NULL balance per (network, holder, token); ties: the larger balance."""
    return (
        balance_deltas.where(F.col("current_bal").isNotNull())
        .groupBy(*BALANCE_KEY)
        .agg(
            F.max_by(
                F.struct("current_bal", "symbol", "decimals", F.col("block_timestamp").alias("changed_at")),
                F.struct("block_timestamp", "current_bal"),
            ).alias("_n")
        )
    )


def merge_current_balances(snapshot: DataFrame, balance_deltas: DataFrame) -> DataFrame:
    """The balance snapshot brought up to date with the newest balance changes.

    A key's newest balance, symbol and decimals replace the snapshot's unless
    those come from a later block (or an equal one with a larger balance); new
    keys get a NULL ``usd_value_now``; other keys keep their rows.  A snapshot
    without ``changed_at`` is older than any change.
    """
    if "changed_at" not in snapshot.columns:
        snapshot = snapshot.withColumn("changed_at", F.lit(None).cast("timestamp"))
    merged = snapshot.join(latest_balances(balance_deltas), BALANCE_KEY, "full_outer")
    newer = F.struct(F.col("_n.changed_at"), F.col("_n.current_bal")) > F.struct("changed_at", "current_bal")
    hit = F.col("_n").isNotNull() & (F.col("changed_at").isNull() | newer)

    def pick(name: str):
        return F.when(hit, F.col("_n")[name]).otherwise(F.col(name)).alias(name)

    return merged.select(
        "user_address", "contract_address", pick("symbol"), pick("current_bal"), pick("decimals"), "usd_value_now", "network",
        pick("changed_at"),
    )


def upsert_current_balances(spark: SparkSession, root: str, balance_deltas: DataFrame,
                            initial: DataFrame | None = None) -> DataFrame:
    """Merge balance changes into the balance table at ``root`` and return the new version.

    ``initial`` seeds a table that has no version yet.  Changes may be merged
    again or out of order.
    """
    current = read_latest(spark, root, BALANCE_TABLE)
    if current is None:
        current = initial if initial is not None else spark.createDataFrame([], BALANCE_TABLE)
    write_version(merge_current_balances(current, balance_deltas), root)
    return read_latest(spark, root, BALANCE_TABLE).drop("changed_at")


# Stored columns of the pool yield table; the last two order competing rows.
POOL_YIELD_TABLE = T.StructType(
    [
        T.StructField("pool", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("apy", T.DoubleType()),
        T.StructField("tvlUsd", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("pos", T.IntegerType()),
    ]
)


def upsert_pool_yields(spark: SparkSession, root: str, payloads: DataFrame) -> DataFrame:
    """Merge newly stored pool yield responses into the table at ``root``.

    The table keeps the rows of each request's latest answer, so a newer answer
    takes back all that an older one said.  An answer without yields is kept as a
    row without a time.  Returns the newest row for each pool and time:
    ``pool, timestamp, apy, tvlUsd, fetched_at``.
    """
    fresh = pool_yield_records(payloads, answers=True).select(*POOL_YIELD_TABLE.fieldNames())
    current = read_latest(spark, root, POOL_YIELD_TABLE)
    rows = fresh if current is None else current.unionByName(fresh)
    answers = rows.groupBy("request_id").agg(F.max("fetched_at").alias("fetched_at"))
    write_version(rows.join(answers, ["request_id", "fetched_at"], "left_semi").distinct(), root)
    table = newest_pool_yields(read_latest(spark, root, POOL_YIELD_TABLE).where("timestamp IS NOT NULL"))
    return table.select("pool", "timestamp", "apy", "tvlUsd", "fetched_at")


# DuckDB statement of the merged balance snapshot, for testing the merge.
CURRENT_BALANCES_UPSERT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY network, user_address, contract_address ORDER BY block_timestamp DESC, current_bal DESC) AS rn
  FROM balance_deltas WHERE current_bal IS NOT NULL
), n AS (SELECT * FROM r WHERE rn = 1)
SELECT coalesce(c.user_address, n.user_address) AS user_address,
       coalesce(c.contract_address, n.contract_address) AS contract_address,
       CASE WHEN n.user_address IS NOT NULL THEN n.symbol ELSE c.symbol END AS symbol,
       CASE WHEN n.user_address IS NOT NULL THEN n.current_bal ELSE c.current_bal END AS current_bal,
       CASE WHEN n.user_address IS NOT NULL THEN n.decimals ELSE c.decimals END AS decimals,
       c.usd_value_now,
       coalesce(c.network, n.network) AS network
FROM current_balances c FULL OUTER JOIN n
  ON c.network = n.network AND c.user_address = n.user_address AND c.contract_address = n.contract_address
"""

# DuckDB statement of a pool yield table built in one merge.
POOL_YIELD_UPSERT_SQL = """
WITH chosen AS (
  SELECT * FROM payloads WHERE source = 'pool_yield' AND status = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), e AS (
  SELECT request['pool'] AS pool, request_id, fetched_at,
         unnest(json_extract(body, '$.data[*]')) AS r, generate_subscripts(json_extract(body, '$.data[*]'), 1) AS pos
  FROM chosen WHERE json_type(json_extract(body, '$.data')) = 'ARRAY'
), x AS (
  SELECT pool, TRY_CAST(r->>'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS timestamp,
         TRY_CAST(r->>'apy' AS DOUBLE) AS apy, TRY_CAST(r->>'tvlUsd' AS DOUBLE) AS tvlUsd,
         fetched_at AT TIME ZONE 'UTC' AS fetched_at, request_id, pos
  FROM e
)
SELECT pool, timestamp, apy, tvlUsd, fetched_at FROM x WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pool, timestamp ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1
"""
