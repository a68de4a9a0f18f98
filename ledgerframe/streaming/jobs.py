"""Streaming jobs over arriving chain rows and stored responses.

Sources are folders that receive new Parquet files as data arrives (for
example, the files an upstream loader writes), read with declared schemas.
Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off without losing or repeating rows.  Late data is handled
with event-time watermarks on ``block_timestamp``: rows up to ``lateness``
behind the newest block seen are still counted, and state older than that is
dropped so it stays bounded.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas
from ledgerframe.functions.time import time_bucket
from ledgerframe.operators.dex import swap_legs
from ledgerframe.operators.wallets import wallet_flows
from ledgerframe.session import allow_repeated_keys
from ledgerframe.sources.decoders import YIELD_RECORD
from ledgerframe.sources.payloads import OK, parsed, typed
from ledgerframe.sources.tables import address_list
from ledgerframe.streaming.batch_log import compact, read_batches, rollup, write_batch

LATENESS = "30 days"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions while a streaming query is being started.

    A stateful stream fixes its number of state partitions when its
    checkpoint is first started (later starts keep it), so it is sized for the
    stream's volume rather than for batch jobs.  The session setting is
    restored once the query has taken its own copy.
    """
    if n is None:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _start(writer, checkpoint: str, available_now: bool, spark: SparkSession | None = None,
           state_partitions: int | None = None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if spark is None:
        return writer.start()
    with _shuffle_partitions(spark, state_partitions):
        return writer.start()


# -- transfers -----------------------------------------------------------------

def unique_transfers(transfers: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Arriving transfers with copies of a (tx_hash, event_index) removed.

    Copies share their block time, so it joins the key; the watermark lets
    Spark forget keys older than ``lateness``.
    """
    return transfers.withWatermark("block_timestamp", lateness).dropDuplicates(
        ["tx_hash", "event_index", "block_timestamp"]
    )


def start_transfers_ingest(transfers: DataFrame, output: str, checkpoint: str,
                           lateness: str = LATENESS, available_now: bool = False,
                           state_partitions: int | None = None):
    """Continuously append unique transfers to the Parquet table at ``output``.

    The file sink commits each batch in its own log, so readers of
    ``output`` see every row exactly once even across restarts.
    """
    cols = schemas.TOKEN_TRANSFERS.fieldNames()
    stream = unique_transfers(transfers.select(*cols), lateness)
    writer = stream.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now, transfers.sparkSession, state_partitions)


# -- hourly DEX volume -----------------------------------------------------------

VOLUME_CHANGES = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("buying_volume", T.DoubleType()),
        T.StructField("selling_volume", T.DoubleType()),
        T.StructField("buy_orders", T.LongType()),
        T.StructField("sell_orders", T.LongType()),
    ]
)


def hourly_volume_deltas(swaps: DataFrame) -> DataFrame:
    """Per (network, token, hour) sums and counts of a set of unique swaps."""
    legs = swap_legs(swaps).withColumn("hour", F.date_trunc("hour", "block_timestamp"))
    buy, amt = F.col("is_buy"), F.col("amount")
    return legs.groupBy("network", F.col("address").alias("token"), "hour").agg(
        F.coalesce(F.sum(F.when(buy, amt)), F.lit(0.0)).alias("buying_volume"),
        F.coalesce(F.sum(F.when(~buy, amt)), F.lit(0.0)).alias("selling_volume"),
        F.count(F.when(buy, F.lit(1))).alias("buy_orders"),
        F.count(F.when(~buy, F.lit(1))).alias("sell_orders"),
    )


def start_dex_volume(swaps: DataFrame, changes: str, checkpoint: str, lateness: str = LATENESS,
                     available_now: bool = False, state_partitions: int | None = None):
    """Continuously maintain hourly buy and sell volume per token.

    Swaps are de-duplicated on ``ez_dex_swaps_id`` in the stream's state;
    each micro-batch then adds its sums and counts to the change log at
    ``changes``.  Late swaps (within ``lateness``) add to the hours they
    belong to.  Read the current series with :func:`hourly_dex_volume`.
    """
    unique = swaps.withWatermark("block_timestamp", lateness).dropDuplicates(
        ["ez_dex_swaps_id", "block_timestamp"]
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_volume_deltas(batch), changes, batch_id)

    writer = unique.writeStream.foreachBatch(add).outputMode("append")
    return _start(writer, checkpoint, available_now, swaps.sparkSession, state_partitions)


_VOLUME_KEYS = ["network", "token", "hour"]
_VOLUME_SUMS = ["buying_volume", "selling_volume", "buy_orders", "sell_orders"]


def hourly_dex_volume(spark: SparkSession, changes: str, compacted: str | None = None) -> DataFrame:
    """The current hourly volume series: the change log summed per key.

    Pass the folder used by :func:`compact_dex_volume` as ``compacted`` to
    read only the batches written since the last compaction.
    """
    return rollup(spark, changes, VOLUME_CHANGES, _VOLUME_KEYS, _VOLUME_SUMS, compacted)


def compact_dex_volume(spark: SparkSession, changes: str, compacted: str) -> str:
    """Fold the change log into a snapshot of the hourly series (run periodically)."""
    return compact(spark, changes, compacted, VOLUME_CHANGES, _VOLUME_KEYS, _VOLUME_SUMS)


# -- daily active addresses ------------------------------------------------------

ADDRESS_CHANGES = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("day", T.TimestampType()),
        T.StructField("new_addresses", T.LongType()),
    ]
)


def start_active_addresses(transfers: DataFrame, changes: str, checkpoint: str,
                           lateness: str = "31 days", available_now: bool = False,
                           state_partitions: int | None = None):
    """Continuously maintain daily distinct origin addresses per token.

    Each (network, token, day, address) is kept once by the stream's state,
    so every micro-batch's count of newly seen addresses can simply be added
    up.  The watermark is on the day, so ``lateness`` is one day more than
    the allowed delay of a transfer.
    """
    addrs = (
        transfers.select(
            "network",
            "contract_address",
            F.date_trunc("day", "block_timestamp").alias("day"),
            F.explode(F.array("origin_from_address", "origin_to_address")).alias("addr"),
        )
        .where(F.col("addr").isNotNull())
        .withWatermark("day", lateness)
        .dropDuplicates(["network", "contract_address", "day", "addr"])
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("network", "contract_address", "day").agg(
            F.count(F.lit(1)).alias("new_addresses")
        )
        write_batch(counts, changes, batch_id)

    writer = addrs.writeStream.foreachBatch(add).outputMode("append")
    return _start(writer, checkpoint, available_now, transfers.sparkSession, state_partitions)


_ADDRESS_KEYS = ["network", "contract_address", "day"]


def daily_active_addresses(spark: SparkSession, changes: str, compacted: str | None = None) -> DataFrame:
    """The current daily distinct-address series from the change log."""
    totals = rollup(spark, changes, ADDRESS_CHANGES, _ADDRESS_KEYS, ["new_addresses"], compacted)
    return totals.withColumnRenamed("new_addresses", "active_addresses")


def compact_active_addresses(spark: SparkSession, changes: str, compacted: str) -> str:
    """Fold the change log into a snapshot of the daily series (run periodically)."""
    return compact(spark, changes, compacted, ADDRESS_CHANGES, _ADDRESS_KEYS, ["new_addresses"])


SKETCH_CHANGES = T.StructType(
    [
        T.StructField("network", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("day", T.TimestampType()),
        T.StructField("sketch", T.BinaryType()),
    ]
)


def start_active_addresses_sketch(transfers: DataFrame, changes: str, checkpoint: str,
                                  available_now: bool = False, lg_config_k: int = 12):
    """Continuously maintain approximate daily distinct origin addresses, without state.

    Each micro-batch writes one HyperLogLog sketch per (network, token, day)
    to the change log; sketches merge at read time, so repeated rows and late
    transfers of any age are absorbed and the query keeps no state.  With
    ``lg_config_k=12`` the relative error is about 1.6%; small counts are exact.
    """
    addrs = transfers.select(
        "network",
        "contract_address",
        F.date_trunc("day", "block_timestamp").alias("day"),
        F.explode(F.array("origin_from_address", "origin_to_address")).alias("addr"),
    ).where(F.col("addr").isNotNull())

    def add(batch: DataFrame, batch_id: int) -> None:
        sketches = batch.groupBy("network", "contract_address", "day").agg(
            F.hll_sketch_agg("addr", lg_config_k).alias("sketch")
        )
        write_batch(sketches, changes, batch_id)

    writer = addrs.writeStream.foreachBatch(add).outputMode("append")
    return _start(writer, checkpoint, available_now)


def daily_active_addresses_sketch(spark: SparkSession, changes: str) -> DataFrame:
    """Approximate daily distinct origin addresses from the merged sketches."""
    d = read_batches(spark, changes, SKETCH_CHANGES)
    return d.groupBy("network", "contract_address", "day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("active_addresses")
    )


# -- pool yield responses --------------------------------------------------------

def decode_pool_yield_stream(payloads: DataFrame) -> DataFrame:
    """Yield records of each arriving successful, parseable pool yield response."""
    p = payloads.where((F.col("source") == F.lit("pool_yield")) & (F.col("status") == F.lit(OK)))
    p = p.withColumn("_v", parsed()).where(F.col("_v").isNotNull())
    p = p.select(
        "request_id",
        "fetched_at",
        F.col("request")["pool"].alias("pool"),
        F.explode(typed(F.col("_v"), "$.data", f"array<{YIELD_RECORD}>")).alias("r"),
    )
    return p.select(
        "request_id",
        "fetched_at",
        "pool",
        F.try_to_timestamp(F.col("r.timestamp")).alias("timestamp"),
        F.col("r.apy").alias("apy"),
    )


def start_payload_decode(payloads: DataFrame, output: str, checkpoint: str, available_now: bool = False):
    """Continuously decode arriving pool yield responses into the table at ``output``.

    The session takes JSON with repeated keys from here on.
    """
    allow_repeated_keys(payloads.sparkSession)
    writer = decode_pool_yield_stream(payloads).writeStream.format("parquet").option("path", output)
    return _start(writer.outputMode("append"), checkpoint, available_now)


# -- wallet flows ------------------------------------------------------------------

def start_wallet_transfers(transfers: DataFrame, wallets, tokens, output: str, checkpoint: str,
                           lateness: str = LATENESS, available_now: bool = False, state_partitions: int | None = None):
    """Continuously append unique priced transfers of tracked wallets in listed tokens to ``output``."""
    tracked, listed = address_list(wallets), address_list(tokens)
    t = transfers.select(*schemas.TOKEN_TRANSFERS.fieldNames()).where(F.col("amount_usd").isNotNull())
    t = t.where(F.col("contract_address").isin(listed) if listed else F.lit(False))
    t = t.where(F.col("to_address").isin(tracked) | F.col("from_address").isin(tracked) if tracked else F.lit(False))
    writer = unique_transfers(t, lateness).writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, available_now, transfers.sparkSession, state_partitions)


def start_swap_hashes(swaps: DataFrame, output: str, checkpoint: str, available_now: bool = False):
    """Continuously append the transaction hashes of swaps to the table at ``output``."""
    writer = swaps.select("tx_hash", "network").writeStream.format("parquet").option("path", output)
    return _start(writer.outputMode("append"), checkpoint, available_now)


def streamed_wallet_flows(spark: SparkSession, transfers: str, swaps: str, wallets, tokens, freq: str = "d") -> DataFrame:
    """Non-swap inflows and outflows of tracked wallets, from the two streamed tables.

    Swaps are left out on reading, so a flow shows at once, and goes when its
    swap arrives later.
    """
    t = spark.read.schema(schemas.TOKEN_TRANSFERS).parquet(transfers)
    s = spark.read.schema("tx_hash string, network string").parquet(swaps)
    return wallet_flows(t, s, address_list(wallets), tokens, freq, None, null_aware=False)
