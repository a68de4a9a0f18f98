"""Loading raw chain tables into clean, partitioned tables.

Each load splits the input into good rows and quarantined rows (with a
reason), removes repeated rows, and writes both as a new version of their
tables.  The output depends only on the input, so rerunning a load gives the
same table.  Clean tables are partitioned by network and UTC day, so later
jobs prune whole folders by network and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas
from ledgerframe.sources.snapshots import read_latest, write_version

TX_HASH = r"^0x[0-9a-f]{64}\z"


def _reasons(*checks: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _split(raw: DataFrame, reason: Column):
    tagged = raw.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _earliest(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the one loaded first (ties broken by the whole row).

    Keys hardly repeat, so rows are shuffled first and sorted once after it.
    """
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(F.col("inserted_timestamp"), *[F.col(c) for c in rest])
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*rest), order).alias("_r"))
        .select(*keys, *[F.col("_r")[c].alias(c) for c in rest])
        .select(*df.columns)
    )


def clean_transfers(raw: DataFrame):
    """Good and quarantined token transfers."""
    h = F.col("tx_hash")
    reason = _reasons(
        (F.col("block_timestamp").isNull(), "null_block_timestamp"),
        (h.isNull(), "null_tx_hash"),
        (F.col("contract_address").isNull(), "null_contract_address"),
        (~h.rlike(TX_HASH), "bad_tx_hash"),
    )
    good, bad = _split(raw, reason)
    good = _earliest(good, ["tx_hash", "event_index"]).withColumn("day", F.to_date("block_timestamp"))
    return good, bad


def clean_swaps(raw: DataFrame):
    """Good and quarantined DEX swaps."""
    reason = _reasons(
        (F.col("ez_dex_swaps_id").isNull(), "null_ez_dex_swaps_id"),
        (F.col("block_timestamp").isNull(), "null_block_timestamp"),
        (F.col("token_in").isNull(), "null_token_in"),
        (F.col("token_out").isNull(), "null_token_out"),
    )
    good, bad = _split(raw, reason)
    good = _earliest(good, ["ez_dex_swaps_id"]).withColumn("day", F.to_date("block_timestamp"))
    return good, bad


def clean_prices(raw: DataFrame):
    """Good and quarantined hourly prices, one row per network, token and hour."""
    reason = _reasons(
        (F.col("price").isNull(), "null_price"),
        (F.col("hour") != F.date_trunc("hour", "hour"), "not_on_the_hour"),
    )
    good, bad = _split(raw, reason)
    return good.dropDuplicates(["network", "token_address", "hour"]), bad


def clean_balance_deltas(raw: DataFrame):
    """Good and quarantined balance changes without repeated rows."""
    reason = _reasons(
        (F.col("current_bal").isNull(), "null_current_bal"),
        (F.col("current_bal") < 0, "negative_current_bal"),
    )
    good, bad = _split(raw, reason)
    return good.distinct().withColumn("day", F.to_date("block_timestamp")), bad


def _with(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(extra))


_DAY = T.StructField("day", T.DateType(), True)
_REASON = T.StructField("reason", T.StringType(), True)

# Per table: cleaner, clean-table schema (the source schema plus the partition
# day where there is one), partition columns, and the columns that order rows
# inside a partition folder.
CLEAN = {
    "token_transfers": (clean_transfers, _with(schemas.TOKEN_TRANSFERS, _DAY), ("network", "day"),
                        ("block_timestamp", "tx_hash", "event_index")),
    "dex_swaps": (clean_swaps, _with(schemas.DEX_SWAPS, _DAY), ("network", "day"),
                  ("block_timestamp", "ez_dex_swaps_id")),
    "prices_hourly": (clean_prices, schemas.PRICES_HOURLY, ("network",), ("hour", "token_address")),
    "balance_deltas": (clean_balance_deltas, _with(schemas.BALANCE_DELTAS, _DAY), ("network", "day"),
                       ("block_timestamp", "user_address", "contract_address")),
}


def ingest(spark: SparkSession, raw: DataFrame, table: str, clean_root: str, quarantine_root: str) -> DataFrame:
    """Clean ``raw`` rows of ``table``, write both outputs as new versions, return the clean table.

    Before the write, rows are rebalanced on the partition columns: adaptive
    execution joins small partition folders into one task and splits busy ones
    by size, so files have a good size at any scale.
    """
    cleaner, schema, parts, order = CLEAN[table]
    good, bad = cleaner(raw)
    write_version(bad, quarantine_root)
    laid_out = good.select(*schema.fieldNames()).hint("rebalance", *map(F.col, parts)).sortWithinPartitions(*parts, *order)
    write_version(laid_out, clean_root, partition_by=parts)
    return read_latest(spark, clean_root, schema).select(*schema.fieldNames())


# DuckDB statements of the clean tables, for testing the loads.
TRANSFERS_INGEST_SQL = """
SELECT tx_hash, event_index, block_timestamp AT TIME ZONE 'UTC' AS block_timestamp, contract_address, symbol,
       from_address, to_address, origin_from_address, origin_to_address, amount_usd, network,
       inserted_timestamp AT TIME ZONE 'UTC' AS inserted_timestamp,
       CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day
FROM (
  SELECT *, row_number() OVER (PARTITION BY tx_hash, event_index ORDER BY inserted_timestamp) AS rn
  FROM token_transfers
  WHERE block_timestamp IS NOT NULL AND tx_hash IS NOT NULL AND contract_address IS NOT NULL
    AND regexp_full_match(tx_hash, '0x[0-9a-f]{64}')
) WHERE rn = 1
"""

SWAPS_INGEST_SQL = """
SELECT ez_dex_swaps_id, tx_hash, block_timestamp AT TIME ZONE 'UTC' AS block_timestamp, token_in, token_out,
       amount_in, amount_out, network, inserted_timestamp AT TIME ZONE 'UTC' AS inserted_timestamp,
       CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day
FROM (
  SELECT *, row_number() OVER (PARTITION BY ez_dex_swaps_id ORDER BY inserted_timestamp) AS rn
  FROM dex_swaps
  WHERE ez_dex_swaps_id IS NOT NULL AND block_timestamp IS NOT NULL AND token_in IS NOT NULL AND token_out IS NOT NULL
) WHERE rn = 1
"""

PRICES_INGEST_SQL = """
SELECT DISTINCT hour AT TIME ZONE 'UTC' AS hour, token_address, symbol, price, network
FROM prices_hourly WHERE price IS NOT NULL AND hour = date_trunc('hour', hour)
"""

BALANCE_DELTAS_INGEST_SQL = """
SELECT DISTINCT block_timestamp AT TIME ZONE 'UTC' AS block_timestamp, user_address, contract_address, symbol,
       current_bal, decimals, network, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day
FROM balance_deltas WHERE current_bal IS NOT NULL AND current_bal >= 0
"""
