"""How wallets behave: bursts of activity, and swaps that are soon reversed, over all networks.

Repeated input rows never change these results, and address case doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def wallet_sessions(transfers: DataFrame, minutes: int = 30) -> DataFrame:
    """Each wallet's sessions: transfers it sent off with less than ``minutes`` between one and the next.

    A wallet's days are cut into sessions apart from each other, so a very busy one
    is spread over tasks; a short row for each day then tells which session its
    first transfer goes on with.
    """
    wallet, day = ["network", "wallet"], ["network", "wallet", "day"]
    sent = transfers.select(
        "network", F.lower("origin_from_address").alias("wallet"), F.date_trunc("day", "block_timestamp").alias("day"),
        F.col("block_timestamp").alias("time"), "tx_hash", F.lower("contract_address").alias("token"),
    )
    pause = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    in_turn = Window.partitionBy(*day).orderBy("time")
    starts = sent.withColumn("start", F.when(F.col("time") - F.lag("time").over(in_turn) >= pause, F.col("time")))

    days = starts.groupBy(*day).agg(F.min("time").alias("first"), F.max("time").alias("last"), F.max("start").alias("latest"))
    by_day = Window.partitionBy(*wallet).orderBy("day")
    before = F.lag("last").over(by_day)
    days = days.withColumn("opens", F.when(before.isNull() | (F.col("first") - before >= pause), F.col("first")))
    running = F.last(F.coalesce("latest", "opens"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*day, F.coalesce("opens", running).alias("carried"))

    latest = F.max("start").over(in_turn.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    sessions = starts.withColumn("latest", latest).join(days, day).groupBy(*wallet, F.coalesce("latest", "carried").alias("session_start"))
    return sessions.agg(
        F.max("time").alias("session_end"), F.count_distinct("tx_hash").alias("transactions"), F.count_distinct("token").alias("tokens")
    )


def round_trip_swaps(swaps: DataFrame, transfers: DataFrame, minutes: int = 60) -> DataFrame:
    """Pairs of swaps where the second undoes the first, by the same sender, at most ``minutes`` later.

    A swap's sender is that of its transaction's transfers.  Time is cut into spans
    as long as the limit: a first swap looks in its own span and the next, so
    each pair meets once.
    """
    senders = transfers.groupBy("network", "tx_hash").agg(F.min(F.lower("origin_from_address")).alias("sender"))
    sold, bought = F.lower("token_in"), F.lower("token_out")
    sent = (
        swaps.where(sold != bought)
        .dropDuplicates(["ez_dex_swaps_id"])
        .join(senders, ["network", "tx_hash"])
        .select(
            "network", "sender", F.col("ez_dex_swaps_id").alias("id"), sold.alias("sold"), bought.alias("bought"), "amount_in", "amount_out",
            F.col("block_timestamp").alias("time"), F.floor(F.unix_seconds("block_timestamp") / (60 * max(int(minutes), 1))).alias("span"),
        )
    )
    first = sent.select(
        "network", "sender", "span", F.col("id").alias("first_id"), F.col("sold").alias("token_sold"), F.col("bought").alias("token_bought"),
        F.col("time").alias("first_time"), F.col("amount_in").alias("amount_sold"),
    )
    second = sent.select(
        "network", "sender", F.explode(F.array("span", F.col("span") - 1)).alias("span"), F.col("id").alias("second_id"),
        F.col("bought").alias("token_sold"), F.col("sold").alias("token_bought"), F.col("time").alias("second_time"),
        F.col("amount_out").alias("amount_returned"),
    )
    in_order = F.struct("second_time", "second_id") > F.struct("first_time", "first_id")
    soon = F.col("second_time") <= F.col("first_time") + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return first.join(second, ["network", "sender", "span", "token_sold", "token_bought"]).where(in_order & soon).select(
        "first_id", "second_id", "network", "sender", "token_sold", "token_bought", "first_time", "second_time", "amount_sold", "amount_returned"
    )


# The same in DuckDB, with the default limits.
WALLET_SESSIONS_SQL = """
WITH t AS (
  SELECT network, lower(origin_from_address) AS wallet, block_timestamp AS time, tx_hash, lower(contract_address) AS token FROM token_transfers
), s AS (
  SELECT *, CASE WHEN time - lag(time) OVER w >= INTERVAL 30 MINUTE OR lag(time) OVER w IS NULL THEN 1 ELSE 0 END AS opens
  FROM t WINDOW w AS (PARTITION BY network, wallet ORDER BY time)
), n AS (
  SELECT *, sum(opens) OVER (PARTITION BY network, wallet ORDER BY time RANGE UNBOUNDED PRECEDING) AS session FROM s
)
SELECT network, wallet, min(time)::TIMESTAMP AS session_start, max(time)::TIMESTAMP AS session_end,
       count(DISTINCT tx_hash) AS transactions, count(DISTINCT token) AS tokens
FROM n GROUP BY network, wallet, session
"""

ROUND_TRIP_SWAPS_SQL = """
WITH o AS (
  SELECT network, tx_hash, min(lower(origin_from_address)) AS sender FROM token_transfers GROUP BY ALL
), s AS (
  SELECT DISTINCT ON (ez_dex_swaps_id) ez_dex_swaps_id AS id, network, sender, lower(token_in) AS sold, lower(token_out) AS bought,
         amount_in, amount_out, block_timestamp::TIMESTAMP AS time
  FROM dex_swaps JOIN o USING (network, tx_hash) WHERE lower(token_in) <> lower(token_out)
)
SELECT a.id AS first_id, b.id AS second_id, a.network, a.sender, a.sold AS token_sold, a.bought AS token_bought,
       a.time AS first_time, b.time AS second_time, a.amount_in AS amount_sold, b.amount_out AS amount_returned
FROM s a JOIN s b ON a.network = b.network AND a.sender = b.sender AND a.sold = b.bought AND a.bought = b.sold
WHERE b.time <= a.time + INTERVAL 60 MINUTE AND (b.time > a.time OR (b.time = a.time AND b.id > a.id))
"""
