"""DEX swap statistics per token and period.

A swap has a sold side (``token_in``, ``amount_in``) and a bought side
(``token_out``, ``amount_out``).  For a token T a *buy* is a swap whose
``token_out`` is T, measured by ``amount_out``; a *sell* is a swap whose
``token_in`` is T, measured by ``amount_in``.  A swap with T on both sides is
both.  Each swap is exploded into its two legs in one scan, so both sides come
from a single read of the swap table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.time import resolve_start, scan_bounds, time_bucket
from ledgerframe.operators._series import fill_over_spine
from ledgerframe.sources.tables import address_keys, address_list, on_network, restrict

DEX_STATS_COLUMNS = [
    "buying_volume",
    "selling_volume",
    "buy_orders",
    "sell_orders",
    "average_buy",
    "average_sold",
]

_ZERO = {
    "buying_volume": 0.0,
    "selling_volume": 0.0,
    "buy_orders": 0,
    "sell_orders": 0,
    "average_buy": 0.0,
    "average_sold": 0.0,
}


def swap_legs(swaps: DataFrame) -> DataFrame:
    """Two rows per swap: the bought token (``buy``) and the sold token (``sell``)."""
    legs = F.array(
        F.struct(F.col("token_out").alias("address"), F.lit(True).alias("is_buy"), F.col("amount_out").alias("amount")),
        F.struct(F.col("token_in").alias("address"), F.lit(False).alias("is_buy"), F.col("amount_in").alias("amount")),
    )
    return swaps.select("*", F.inline(legs))


def _leg_measures() -> list:
    buy, sell = F.col("is_buy"), ~F.col("is_buy")
    amt = F.col("amount")
    return [
        F.sum(F.when(buy, amt)).alias("buying_volume"),
        F.sum(F.when(sell, amt)).alias("selling_volume"),
        F.count(F.when(buy, F.lit(1))).alias("buy_orders"),
        F.count(F.when(sell, F.lit(1))).alias("sell_orders"),
        F.avg(F.when(buy, amt)).alias("average_buy"),
        F.avg(F.when(sell, amt)).alias("average_sold"),
    ]


def token_dex_stats(
    swaps: DataFrame,
    token,
    start,
    as_of=None,
    freq: str = "h",
    network: str | None = None,
    align: bool = False,
) -> DataFrame:
    """Buy and sell volume, order counts and mean sizes per period, zero-filled.

    ``token`` is one address (result columns ``dt`` plus the six measures,
    ordered by ``dt`` descending), or a list or one-column DataFrame of
    addresses (a leading ``address`` column, one series per listed token).  Addresses given are lower-cased;
    stored values are compared as they are.  ``align=True`` moves a start
    that is not on a period boundary back to the start of its period.
    """
    start = resolve_start(start, freq, align)
    single = isinstance(token, str)
    s = on_network(swaps, network).where(scan_bounds("block_timestamp", start, as_of, freq))
    if not isinstance(token, DataFrame):
        tokens = address_list(token)
        s = s.where((F.col("token_in").isin(tokens) | F.col("token_out").isin(tokens)) if tokens else F.lit(False))
    legs = restrict(swap_legs(s), "address", token)
    legs = legs.withColumn("dt", time_bucket("block_timestamp", freq))
    if single:
        agg = legs.groupBy("dt").agg(*_leg_measures())
        out = fill_over_spine(agg, _ZERO, start, as_of, freq)
        return out.orderBy(F.col("dt").desc())
    agg = legs.groupBy("address", "dt").agg(*_leg_measures())
    keys = address_keys(swaps.sparkSession, token)
    return fill_over_spine(agg, _ZERO, start, as_of, freq, keys=keys)


def token_dex_stats_all_tokens(
    swaps: DataFrame,
    network: str,
    start,
    as_of=None,
    freq: str = "h",
    align: bool = False,
) -> DataFrame:
    """The token DEX stats series of every token seen on a network, in one job.

    Tokens are every distinct ``token_in`` or ``token_out`` of the network's
    swaps, as stored.  Partial aggregation runs before the shuffle, so a hot
    token adds at most one row per period per input partition to it.
    """
    start = resolve_start(start, freq, align)
    net = on_network(swaps, network)
    tokens = (
        net.select(F.explode(F.array("token_in", "token_out")).alias("address"))
        .where(F.col("address").isNotNull())
        .distinct()
    )
    legs = swap_legs(net.where(scan_bounds("block_timestamp", start, as_of, freq)))
    legs = legs.withColumn("dt", time_bucket("block_timestamp", freq))
    agg = legs.groupBy("address", "dt").agg(*_leg_measures())
    return fill_over_spine(agg, _ZERO, start, as_of, freq, keys=tokens)


def token_dex_usd_volume(swaps: DataFrame, prices: DataFrame, network: str) -> DataFrame:
    """Daily USD buy and sell volume per token, valuing legs at the hourly price.

    Swaps are de-duplicated on ``ez_dex_swaps_id``.  Each leg is valued at the
    mean non-NULL price of its token for the hour of its block.  Legs are first
    summed per (token, hour, side), so the price join meets one row per token
    and hour instead of one per swap, which keeps a hot token's shuffle small.
    """
    s = on_network(swaps, network).dropDuplicates(["ez_dex_swaps_id"])
    legs = swap_legs(s).select(
        "address",
        "is_buy",
        "amount",
        F.date_trunc("hour", "block_timestamp").alias("hour"),
    )
    per_hour = legs.groupBy("address", "hour", "is_buy").agg(
        F.sum("amount").alias("amount"),
        F.count("amount").alias("valued"),
        F.count(F.lit(1)).alias("legs"),
    )
    hourly = (
        on_network(prices, network)
        .groupBy(F.col("token_address").alias("address"), "hour")
        .agg(F.avg("price").alias("price"))
    )
    priced = per_hour.join(hourly, ["address", "hour"], "left")
    has_price = F.col("price").isNotNull()
    value = F.when(has_price & (F.col("valued") > 0), F.col("amount") * F.col("price"))
    priced_legs = F.when(has_price, F.col("valued")).otherwise(F.lit(0))
    return (
        priced.groupBy(F.col("address").alias("token"), F.date_trunc("day", "hour").alias("day"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("is_buy"), value)), F.lit(0.0)).alias("buy_usd"),
            F.coalesce(F.sum(F.when(~F.col("is_buy"), value)), F.lit(0.0)).alias("sell_usd"),
            F.sum(priced_legs).cast("bigint").alias("priced_legs"),
            F.sum(F.col("legs") - priced_legs).cast("bigint").alias("unpriced_legs"),
        )
    )


def pair_candles(swaps: DataFrame, freq: str = "h") -> DataFrame:
    """Open, high, low and close price and volume of every traded token pair and period, on all networks.

    Of a pair's addresses the smaller is ``base`` and the other ``quote``; a price is
    quote units for one base unit, whichever was sold.  Swaps of a token for itself
    or without both amounts don't count, and repeated ones count once.
    """
    period = time_bucket("block_timestamp", freq)
    sold, bought = F.lower("token_in"), F.lower("token_out")
    traded = swaps.where((sold != bought) & (F.col("amount_in") > 0) & (F.col("amount_out") > 0)).dropDuplicates(["ez_dex_swaps_id"])
    trades = traded.select(
        "network", F.least(sold, bought).alias("base"), F.greatest(sold, bought).alias("quote"), period.alias("dt"),
        F.when(sold < bought, F.col("amount_in")).otherwise(F.col("amount_out")).alias("base_amount"),
        F.when(sold < bought, F.col("amount_out")).otherwise(F.col("amount_in")).alias("quote_amount"),
        F.struct("block_timestamp", "ez_dex_swaps_id").alias("turn"),
    ).withColumn("price", F.col("quote_amount") / F.col("base_amount"))
    return trades.groupBy("network", "base", "quote", "dt").agg(
        F.min_by("price", "turn").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", "turn").alias("close"),
        F.sum("base_amount").alias("base_volume"), F.sum("quote_amount").alias("quote_volume"), F.count("*").alias("swaps"),
    )


# DuckDB statement of the single-token series, for testing the operator.
TOKEN_DEX_STATS_SQL = """
WITH swaps AS (
  SELECT *, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt
  FROM dex_swaps WHERE network = '$network'
), legs AS (
  SELECT dt, TRUE AS is_buy, amount_out AS amount FROM swaps WHERE token_out = lower('$token')
  UNION ALL
  SELECT dt, FALSE AS is_buy, amount_in AS amount FROM swaps WHERE token_in = lower('$token')
), agg AS (
  SELECT dt,
         sum(amount) FILTER (WHERE is_buy) AS buying_volume,
         sum(amount) FILTER (WHERE NOT is_buy) AS selling_volume,
         count(*) FILTER (WHERE is_buy) AS buy_orders,
         count(*) FILTER (WHERE NOT is_buy) AS sell_orders,
         avg(amount) FILTER (WHERE is_buy) AS average_buy,
         avg(amount) FILTER (WHERE NOT is_buy) AS average_sold
  FROM legs GROUP BY dt
), spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
)
SELECT s.dt,
       coalesce(buying_volume, 0.0) AS buying_volume, coalesce(selling_volume, 0.0) AS selling_volume,
       coalesce(buy_orders, 0)::BIGINT AS buy_orders, coalesce(sell_orders, 0)::BIGINT AS sell_orders,
       coalesce(average_buy, 0.0) AS average_buy, coalesce(average_sold, 0.0) AS average_sold
FROM spine s LEFT JOIN agg a ON a.dt = s.dt
ORDER BY s.dt DESC
"""

# DuckDB statement of the all-tokens series.
TOKEN_DEX_STATS_ALL_TOKENS_SQL = """
WITH swaps AS (
  SELECT *, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt
  FROM dex_swaps WHERE network = '$network'
), tokens AS (
  SELECT token_in AS address FROM swaps UNION SELECT token_out FROM swaps
), legs AS (
  SELECT token_out AS address, dt, TRUE AS is_buy, amount_out AS amount FROM swaps
  UNION ALL
  SELECT token_in, dt, FALSE, amount_in FROM swaps
), agg AS (
  SELECT address, dt,
         sum(amount) FILTER (WHERE is_buy) AS buying_volume,
         sum(amount) FILTER (WHERE NOT is_buy) AS selling_volume,
         count(*) FILTER (WHERE is_buy) AS buy_orders,
         count(*) FILTER (WHERE NOT is_buy) AS sell_orders,
         avg(amount) FILTER (WHERE is_buy) AS average_buy,
         avg(amount) FILTER (WHERE NOT is_buy) AS average_sold
  FROM legs GROUP BY address, dt
), spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
)
SELECT t.address, s.dt,
       coalesce(buying_volume, 0.0) AS buying_volume, coalesce(selling_volume, 0.0) AS selling_volume,
       coalesce(buy_orders, 0)::BIGINT AS buy_orders, coalesce(sell_orders, 0)::BIGINT AS sell_orders,
       coalesce(average_buy, 0.0) AS average_buy, coalesce(average_sold, 0.0) AS average_sold
FROM tokens t CROSS JOIN spine s LEFT JOIN agg a ON a.address = t.address AND a.dt = s.dt
WHERE t.address IS NOT NULL
"""

# DuckDB statement of daily USD volume, valuing each leg on its own.
TOKEN_DEX_USD_VOLUME_SQL = """
WITH swaps AS (
  SELECT DISTINCT ON (ez_dex_swaps_id) * FROM dex_swaps WHERE network = '$network'
), legs AS (
  SELECT token_out AS token, block_timestamp AT TIME ZONE 'UTC' AS ts, TRUE AS is_buy, amount_out AS amount FROM swaps
  UNION ALL
  SELECT token_in, block_timestamp AT TIME ZONE 'UTC', FALSE, amount_in FROM swaps
), px AS (
  SELECT token_address, hour AT TIME ZONE 'UTC' AS hour, avg(price) AS price
  FROM prices_hourly WHERE network = '$network' GROUP BY 1, 2
), valued AS (
  SELECT l.token, date_trunc('day', l.ts) AS day, l.is_buy, l.amount * p.price AS usd
  FROM legs l LEFT JOIN px p ON p.token_address = l.token AND p.hour = date_trunc('hour', l.ts)
)
SELECT token, day,
       coalesce(sum(usd) FILTER (WHERE is_buy), 0.0) AS buy_usd,
       coalesce(sum(usd) FILTER (WHERE NOT is_buy), 0.0) AS sell_usd,
       count(usd)::BIGINT AS priced_legs,
       (count(*) - count(usd))::BIGINT AS unpriced_legs
FROM valued GROUP BY token, day
"""

PAIR_CANDLES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (ez_dex_swaps_id) *, lower(token_in) AS i, lower(token_out) AS o FROM dex_swaps
), t AS (
  SELECT network, least(i, o) AS base, greatest(i, o) AS quote, date_trunc('hour', block_timestamp::TIMESTAMP) AS dt, block_timestamp AS time,
         ez_dex_swaps_id AS id, CASE WHEN i < o THEN amount_in ELSE amount_out END AS b, CASE WHEN i < o THEN amount_out ELSE amount_in END AS q
  FROM s WHERE i <> o AND amount_in > 0 AND amount_out > 0
)
SELECT network, base, quote, dt, first(q / b ORDER BY time, id) AS open, max(q / b) AS high, min(q / b) AS low,
       last(q / b ORDER BY time, id) AS close, sum(b) AS base_volume, sum(q) AS quote_volume, count(*) AS swaps
FROM t GROUP BY network, base, quote, dt
"""
