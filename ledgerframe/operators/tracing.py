"""Follows money from wallet to wallet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.time import to_ts
from ledgerframe.session import checkpoint_root
from ledgerframe.sources.tables import in_list, on_network

# An address that sends a large part of all transfers is followed in so many tasks.
SLICES = 16


def funds_trace(transfers: DataFrame, network: str, wallet: str, start, stop=()) -> DataFrame:
    """Every address that money which ``wallet`` had at ``start`` can have reached, over any number of transfers.

    A transfer carries funds when its sender had been reached by then; addresses in
    ``stop``, such as exchanges, keep what reaches them, but for ``wallet`` itself.
    One row per address: when it was first reached, how many others sent it such
    transfers and their value in USD.  Any token counts, address case doesn't
    matter, and repeated rows change nothing.

    Each pass follows only addresses reached since the last one, or earlier than
    known before, from the earliest of their times on.
    """
    wallet = wallet.lower()
    sender, address = F.lower("from_address"), F.lower("to_address")
    sent = on_network(transfers, network).where((sender != address) & ((sender == wallet) | ~in_list(sender, stop)))
    sent = sent.select(
        sender.alias("sender"), address.alias("address"), F.col("block_timestamp").alias("time"),
        "tx_hash", "event_index", "amount_usd", F.pmod(F.hash(address), F.lit(SLICES)).alias("slice"),
    )

    def carried(reached: DataFrame, since: Column) -> DataFrame:
        slices = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")
        known = reached.select(F.col("address").alias("sender"), F.col("time").alias("held"), slices)
        return sent.where(F.col("time") >= since).join(known, ["sender", "slice"]).where(F.col("time") >= F.col("held"))

    checkpoint_root(transfers.sparkSession)
    begin = to_ts(start)
    reached = transfers.sparkSession.range(1).select(F.lit(wallet).alias("address"), begin.alias("time"), F.lit(True).alias("news"))
    since = begin
    while since is not None:
        passed = carried(reached.where("news"), since).groupBy("address").agg(F.min("time").alias("time"))
        known = reached.select("address", "time", F.col("time").alias("before"))
        best = known.unionByName(passed, allowMissingColumns=True).groupBy("address").agg(F.min("time").alias("time"), F.min("before").alias("before"))
        news = F.col("before").isNull() | (F.col("time") < F.col("before"))
        reached = best.select("address", "time", news.alias("news")).checkpoint()
        earliest = reached.where("news").agg(F.unix_micros(F.min("time"))).first()[0]
        since = None if earliest is None else F.timestamp_micros(F.lit(earliest))

    # Senders first, so that an address many send to is added up in many tasks.
    received = carried(reached, begin).where(F.col("address") != wallet).dropDuplicates(["tx_hash", "event_index"])
    by_sender = received.groupBy("address", "sender").agg(F.min("time").alias("time"), F.sum("amount_usd").alias("usd"))
    return by_sender.groupBy("address").agg(
        F.min("time").alias("reached_at"), F.count("*").alias("senders"), F.coalesce(F.sum("usd"), F.lit(0.0)).alias("received_usd")
    )
