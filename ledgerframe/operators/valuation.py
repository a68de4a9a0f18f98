"""Token values over all networks: unpriced transfers, prices implied by swaps, daily metrics.

Repeated input rows never change these results, and address case doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_prices(prices: DataFrame) -> DataFrame:
    """One price per network, token (lower case) and hour: the mean of its distinct non-NULL prices."""
    return (
        prices.where(F.col("price").isNotNull())
        .groupBy("network", F.lower("token_address").alias("token"), "hour")
        .agg(F.expr("avg(DISTINCT price)").alias("price"))
    )


def unpriced_transfer_values(transfers: DataFrame, amounts: DataFrame, prices: DataFrame) -> DataFrame:
    """Each transfer stored without a USD value, valued by its amount and the token's price of that hour.

    ``amount``, ``price`` and ``amount_usd`` are NULL where they are unknown; no
    other hour's price is used.  Removing repeats and finding the amounts share
    one layout of the transfers.
    """
    keys = ["tx_hash", "event_index"]
    unpriced = transfers.where(F.col("amount_usd").isNull()).drop("amount_usd").dropDuplicates(keys)
    moved = amounts.groupBy(*keys).agg(F.max("amount").alias("amount"))
    valued = (
        unpriced.join(moved, keys, "left")
        .withColumn("token", F.lower("contract_address"))
        .withColumn("hour", F.date_trunc("hour", "block_timestamp"))
        .join(listed_prices(prices), ["network", "token", "hour"], "left")
    )
    return valued.select(
        *keys, "network", "block_timestamp", "contract_address", "symbol", "from_address", "to_address",
        "amount", "price", (F.col("amount") * F.col("price")).alias("amount_usd"),
    )


def swap_implied_prices(swaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Hourly USD price of every traded token, as its swaps against priced tokens imply it.

    Each swap of two different tokens with both amounts above 0 values one token
    by the other's listed price.  Amounts are summed for each pair of tokens and
    hour before prices are looked up, so a busy pair joins as one row an hour.
    """
    bought, sold = F.lower("token_out"), F.lower("token_in")

    def side(token, own, other, paid):
        return F.struct(token.alias("token"), F.col(own).alias("own"), other.alias("other"), F.col(paid).alias("paid"))

    pairs = (
        swaps.where((F.col("amount_in") > 0) & (F.col("amount_out") > 0) & (bought != sold))
        .dropDuplicates(["ez_dex_swaps_id"])
        .select(
            "network",
            F.date_trunc("hour", "block_timestamp").alias("hour"),
            F.inline(F.array(side(bought, "amount_out", sold, "amount_in"), side(sold, "amount_in", bought, "amount_out"))),
        )
        .groupBy("network", "hour", "token", "other")
        .agg(F.sum("own").alias("own"), F.sum("paid").alias("paid"), F.count("*").alias("swaps"))
    )
    listed = listed_prices(prices)
    valued = pairs.join(listed.withColumnRenamed("token", "other"), ["network", "other", "hour"])
    implied = valued.groupBy("network", "token", "hour").agg(
        F.sum(F.col("paid") * F.col("price")).alias("usd_volume"), F.sum("own").alias("own"), F.sum("swaps").alias("swaps")
    )
    return implied.join(listed, ["network", "token", "hour"], "left").select(
        "network", "token", "hour", (F.col("usd_volume") / F.col("own")).alias("implied_price"),
        "usd_volume", "swaps", F.col("price").alias("listed_price"),
    )


def token_daily_metrics(transfers: DataFrame, swaps: DataFrame, prices: DataFrame) -> DataFrame:
    """Price, swap volume, transfers and active addresses of every token on every network and UTC day.

    A token has a row on each day with a swap, a transfer or a price.  A swap
    with the token on both sides counts on both; NULL amounts count as orders
    only.  Each source is reduced to one row a token and day before they meet.
    """
    keys = ["network", "token", "day"]
    priced = (
        prices.where(F.col("price").isNotNull())
        .groupBy("network", F.lower("token_address").alias("token"), F.date_trunc("day", "hour").alias("day"), "hour", "price")
        .agg(F.lit(1))
        .groupBy(*keys)
        .agg(F.avg("price").alias("mean_price"))
    )

    nothing, one = F.lit(None).cast("double"), F.lit(1).cast("long")

    def side(token, buying, selling, buys, sells):
        return F.struct(
            F.lower(token).alias("token"), buying.alias("buying_volume"), selling.alias("selling_volume"),
            buys.alias("buy_orders"), sells.alias("sell_orders"),
        )

    sides = F.array(
        side("token_out", F.col("amount_out"), nothing, one, one - 1), side("token_in", nothing, F.col("amount_in"), one - 1, one)
    )
    traded = (
        swaps.dropDuplicates(["ez_dex_swaps_id"])
        .select("network", F.date_trunc("day", "block_timestamp").alias("day"), F.inline(sides))
        .groupBy(*keys)
        .agg(*[F.sum(c).alias(c) for c in ["buying_volume", "selling_volume", "buy_orders", "sell_orders"]])
    )

    # Both addresses of a transfer become rows; the first of them carries its value.
    ends = F.array(
        F.struct(F.lower("origin_from_address").alias("address"), one.alias("transfers"), F.col("amount_usd").alias("usd")),
        F.struct(F.lower("origin_to_address").alias("address"), (one - 1).alias("transfers"), nothing.alias("usd")),
    )
    moved = (
        transfers.dropDuplicates(["tx_hash", "event_index"])
        .select("network", F.lower("contract_address").alias("token"), F.date_trunc("day", "block_timestamp").alias("day"), F.inline(ends))
        .groupBy(*keys)
        .agg(F.sum("transfers").alias("transfers"), F.sum("usd").alias("transfer_usd"), F.count_distinct("address").alias("active_addresses"))
    )

    parts = priced.unionByName(traded, allowMissingColumns=True).unionByName(moved, allowMissingColumns=True)
    sums = {
        "buying_volume": 0.0, "selling_volume": 0.0, "buy_orders": 0, "sell_orders": 0,
        "transfers": 0, "transfer_usd": 0.0, "active_addresses": 0,
    }
    return parts.groupBy(*keys).agg(
        F.max("mean_price").alias("mean_price"), *[F.coalesce(F.sum(c), F.lit(zero)).alias(c) for c, zero in sums.items()]
    )


def transfer_size_summaries(transfers: DataFrame, accuracy: int = 800) -> DataFrame:
    """One mergeable summary of USD sizes for each network, token and UTC day: their number and a quantile sketch.

    With an ``accuracy`` of 800, ranks read from a sketch are off by about 0.4% of
    its transfers, also after merging.
    """
    valued = transfers.where(F.col("amount_usd").isNotNull()).dropDuplicates(["tx_hash", "event_index"])
    days = valued.groupBy("network", F.lower("contract_address").alias("token"), F.date_trunc("day", "block_timestamp").alias("day"))
    return days.agg(F.count("*").alias("transfers"), F.kll_sketch_agg_double("amount_usd", F.lit(accuracy)).alias("sizes"))


def transfer_size_quantiles(summaries: DataFrame, unit: str = "week", accuracy: int = 800) -> DataFrame:
    """Number and percentiles of USD sizes for each network, token and longer period, from stored summaries alone."""
    merged = summaries.groupBy("network", "token", F.date_trunc(unit, "day").alias(unit)).agg(
        F.sum("transfers").alias("transfers"), F.kll_merge_agg_double("sizes", F.lit(accuracy)).alias("sizes")
    )
    points = [F.kll_sketch_get_quantile_double("sizes", F.lit(p / 100)).alias(f"p{p}") for p in (50, 90, 99)]
    return merged.select("network", "token", unit, "transfers", *points)


# DuckDB statements of these operators, for testing them.
_LISTED = """listed AS (
  SELECT network, lower(token_address) AS token, hour, avg(DISTINCT price) AS price
  FROM prices_hourly WHERE price IS NOT NULL GROUP BY 1, 2, 3
)"""

UNPRICED_TRANSFER_VALUES_SQL = f"""
WITH {_LISTED}, t AS (
  SELECT DISTINCT ON (tx_hash, event_index) * FROM token_transfers WHERE amount_usd IS NULL
), a AS (SELECT tx_hash, event_index, max(amount) AS amount FROM transfer_amounts GROUP BY 1, 2)
SELECT t.tx_hash, t.event_index, t.network, t.block_timestamp AT TIME ZONE 'UTC' AS block_timestamp, t.contract_address,
       t.symbol, t.from_address, t.to_address, a.amount, p.price, a.amount * p.price AS amount_usd
FROM t LEFT JOIN a ON a.tx_hash = t.tx_hash AND a.event_index = t.event_index
LEFT JOIN listed p
  ON p.network = t.network AND p.token = lower(t.contract_address) AND p.hour = date_trunc('hour', t.block_timestamp)
"""

SWAP_IMPLIED_PRICES_SQL = f"""
WITH {_LISTED}, s AS (
  SELECT DISTINCT ON (ez_dex_swaps_id) network, date_trunc('hour', block_timestamp) AS hour,
         lower(token_in) AS ti, lower(token_out) AS tu, amount_in AS ai, amount_out AS ao
  FROM dex_swaps WHERE amount_in > 0 AND amount_out > 0 AND lower(token_in) <> lower(token_out)
), v AS (
  SELECT s.network, s.hour, tu AS token, ao AS own, ai * p.price AS usd
  FROM s JOIN listed p ON p.network = s.network AND p.hour = s.hour AND p.token = ti
  UNION ALL
  SELECT s.network, s.hour, ti, ai, ao * p.price
  FROM s JOIN listed p ON p.network = s.network AND p.hour = s.hour AND p.token = tu
), g AS (SELECT network, token, hour, sum(usd) AS usd, sum(own) AS own, count(*) AS n FROM v GROUP BY 1, 2, 3)
SELECT g.network, g.token, g.hour AT TIME ZONE 'UTC' AS hour, usd / own AS implied_price, usd AS usd_volume, n AS swaps,
       l.price AS listed_price
FROM g LEFT JOIN listed l ON l.network = g.network AND l.token = g.token AND l.hour = g.hour
"""

TOKEN_DAILY_METRICS_SQL = """
WITH s AS (SELECT DISTINCT ON (ez_dex_swaps_id) * FROM dex_swaps),
t AS (SELECT DISTINCT ON (tx_hash, event_index) *, lower(contract_address) AS token FROM token_transfers),
p AS (
  SELECT network, token, date_trunc('day', hour) AS day, avg(price) AS mean_price
  FROM (SELECT DISTINCT network, lower(token_address) AS token, hour, price FROM prices_hourly WHERE price IS NOT NULL)
  GROUP BY 1, 2, 3
), b AS (
  SELECT network, lower(token_out) AS token, date_trunc('day', block_timestamp) AS day, sum(amount_out) AS v, count(*) AS n
  FROM s GROUP BY 1, 2, 3
), c AS (
  SELECT network, lower(token_in) AS token, date_trunc('day', block_timestamp) AS day, sum(amount_in) AS v, count(*) AS n
  FROM s GROUP BY 1, 2, 3
), m AS (
  SELECT network, token, date_trunc('day', block_timestamp) AS day, count(*) AS n, sum(amount_usd) AS usd FROM t GROUP BY 1, 2, 3
), a AS (
  SELECT network, token, day, count(DISTINCT address) AS n FROM (
    SELECT network, token, date_trunc('day', block_timestamp) AS day, lower(origin_from_address) AS address FROM t
    UNION ALL
    SELECT network, token, date_trunc('day', block_timestamp), lower(origin_to_address) FROM t
  ) GROUP BY 1, 2, 3
), k AS (
  SELECT network, token, day FROM p UNION SELECT network, token, day FROM b UNION SELECT network, token, day FROM c
  UNION SELECT network, token, day FROM m
)
SELECT k.network, k.token, k.day AT TIME ZONE 'UTC' AS day, mean_price, coalesce(b.v, 0) AS buying_volume,
       coalesce(c.v, 0) AS selling_volume, coalesce(b.n, 0) AS buy_orders, coalesce(c.n, 0) AS sell_orders,
       coalesce(m.n, 0) AS transfers, coalesce(m.usd, 0) AS transfer_usd, coalesce(a.n, 0) AS active_addresses
FROM k LEFT JOIN p USING (network, token, day) LEFT JOIN b USING (network, token, day) LEFT JOIN c USING (network, token, day)
LEFT JOIN m USING (network, token, day) LEFT JOIN a USING (network, token, day)
"""

TOKEN_METRICS_REFRESH_SQL = f"""
WITH late AS (
  SELECT block_timestamp AS time FROM token_transfers WHERE inserted_timestamp::TIMESTAMP > '$loaded_until'
  UNION ALL SELECT block_timestamp FROM dex_swaps WHERE inserted_timestamp::TIMESTAMP > '$loaded_until'
  UNION ALL SELECT hour FROM prices_hourly WHERE hour::TIMESTAMP > '$loaded_until' AND price IS NOT NULL
)
SELECT *, day IN (SELECT date_trunc('day', time::TIMESTAMP) FROM late) AS refreshed FROM ({TOKEN_DAILY_METRICS_SQL})
"""
