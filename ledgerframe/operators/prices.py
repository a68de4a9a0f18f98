"""Price series: downsampled token prices, quantiles and symbol/hour grids."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.time import period_unit, time_bucket, to_ts
from ledgerframe.operators.valuation import listed_prices
from ledgerframe.sources.tables import on_network, restrict

START_FORMAT = "%Y-%m-%d %H:%M:%S"


def check_start(start: str) -> str:
    """``start`` must be text in the form ``yyyy-MM-dd HH:mm:ss``."""
    try:
        _dt.datetime.strptime(start, START_FORMAT)
    except (TypeError, ValueError):
        raise ValueError(f"start {start!r} must look like 'yyyy-MM-dd HH:mm:ss'") from None
    return start


def token_prices(prices: DataFrame, tokens, start: str, freq: str = "h",
                 network: str | None = None, stat: str = "mean") -> DataFrame:
    """Price per period and symbol for a list of tokens, from ``start`` on.

    The lower bound is the start of the period holding ``start``, so the whole
    first period counts; there is no upper bound and no gap filling.  Rows are
    grouped by symbol as stored, so listed tokens sharing a symbol are
    combined.  The column is called ``median_price`` for compatibility; with the
    default ``stat='mean'`` it is the arithmetic mean, and ``stat='median'``
    gives the true median (mean of the two middle values for an even count).
    Ordered by ``time_period`` descending, then ``symbol``.
    """
    unit = period_unit(freq)
    check_start(start)
    if stat not in ("mean", "median"):
        raise ValueError("stat must be 'mean' or 'median'")
    p = restrict(on_network(prices, network), "token_address", tokens)
    p = p.where(F.col("hour") >= F.date_trunc(unit, to_ts(start)))
    measure = F.avg("price") if stat == "mean" else F.median("price")
    return (
        p.groupBy(time_bucket("hour", freq).alias("time_period"), "symbol")
        .agg(measure.alias("median_price"))
        .orderBy(F.col("time_period").desc(), F.col("symbol").asc())
    )


def token_price_quantiles_approx(prices: DataFrame, network: str | None = None,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate daily 25th, 50th and 75th price percentiles per token.

    Each estimate is a price of the group whose rank is within ``1/accuracy``
    of the group's row count of the exact rank.  Sketches merge after a partial
    aggregation, so no group's prices are gathered in one place.
    """
    p = on_network(prices, network).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        p.groupBy("token_address", F.date_trunc("day", "hour").alias("day"))
        .agg(q.alias("_q"))
        .select(
            "token_address",
            "day",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def symbol_price_grid(prices: DataFrame, network: str, symbols, start, end) -> DataFrame:
    """Every hour from ``start`` to ``end`` (inclusive) for every listed symbol.

    ``price`` is the mean non-NULL price of the network's rows for that hour
    and symbol (contracts sharing a symbol are averaged), NULL when there is
    none; ``rows`` counts those price rows, repeats included, 0 when none.
    """
    wanted = sorted({s for s in ([symbols] if isinstance(symbols, str) else symbols) if s is not None})
    spark = prices.sparkSession
    s, e = to_ts(start), to_ts(end)
    grid = spark.createDataFrame([(x,) for x in wanted], "symbol string").select(
        F.explode(F.sequence(s, e, F.expr("INTERVAL 1 HOUR"))).alias("hour"), "symbol"
    )
    p = (
        on_network(prices, network)
        .where(F.col("symbol").isin(wanted) if wanted else F.lit(False))
        .where((F.col("hour") >= s) & (F.col("hour") <= e))
        .groupBy("hour", "symbol")
        .agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias("rows"))
    )
    return grid.join(p, ["hour", "symbol"], "left").select(
        "hour", "symbol", "price", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def price_outliers(prices: DataFrame, k: float = 5.0, hours: int = 12) -> DataFrame:
    """Each token's hourly price beside the median of the prices up to ``hours`` before and after it.

    ``spread`` is the median distance of those prices from their median; a price
    further away than ``k`` spreads is an outlier.  Hours are told by time, so
    missing ones make a frame smaller and never wider.
    """
    listed = listed_prices(prices)
    seconds = F.unix_seconds("hour")
    around = Window.partitionBy("network", "token").orderBy(seconds).rangeBetween(-3600 * hours, 3600 * hours)

    def median(values: Column) -> Column:
        ordered, n = F.sort_array(values), F.size(values)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2

    framed = listed.withColumn("frame", F.collect_list("price").over(around)).withColumn("median_price", median(F.col("frame")))
    framed = framed.withColumn("spread", median(F.transform("frame", lambda p: F.abs(p - F.col("median_price")))))
    outlier = F.abs(F.col("price") - F.col("median_price")) > F.lit(float(k)) * F.col("spread")
    return framed.select(
        "network", "token", "hour", "price", "median_price", "spread", F.size("frame").cast("long").alias("prices"), outlier.alias("outlier")
    )


def token_risk_metrics(prices: DataFrame, network: str, benchmark: str) -> DataFrame:
    """Volatility, largest loss and dependence on a benchmark token of every priced token, from daily closes.

    A day's close is its latest price above 0.  A return needs the close of the day
    before.  ``beta`` and ``correlation`` compare the days on which the token and
    the benchmark, a token of ``network``, both have a return; they are NULL below
    two such days and where a series never moves.
    """
    days = prices.where("price > 0").groupBy("network", F.lower("token_address").alias("token"), F.date_trunc("day", "hour").alias("day"))
    closes = days.agg(F.max(F.struct("hour", "price"))["price"].alias("close"))
    in_turn = Window.partitionBy("network", "token").orderBy("day")
    before = F.lag(F.struct("day", "close")).over(in_turn)
    gain = F.when(before["day"] + F.expr("INTERVAL 1 DAY") == F.col("day"), F.col("close") / before["close"] - 1)
    moves = closes.select("network", "token", "day", gain.alias("gain"), (1 - F.col("close") / F.max("close").over(in_turn)).alias("loss"))

    market = moves.where((F.col("network") == network) & (F.col("token") == benchmark.lower())).select("day", F.col("gain").alias("market"))
    # The benchmark has one row a day: a few thousand at most.
    paired = moves.join(F.broadcast(market), "day", "left")
    both = F.col("gain").isNotNull() & F.col("market").isNotNull()
    own, other = F.var_pop(F.when(both, F.col("gain"))), F.var_pop(F.when(both, F.col("market")))
    together = F.when(F.count_if(both) > 1, F.covar_pop("gain", "market"))
    return paired.groupBy("network", "token").agg(
        F.count("gain").alias("returns"), F.stddev_samp("gain").alias("volatility"), F.max("loss").alias("max_drawdown"),
        F.try_divide(together, other).alias("beta"), F.try_divide(together, F.sqrt(own) * F.sqrt(other)).alias("correlation"),
    )


# DuckDB statements of the price operators, for testing them.
TOKEN_PRICES_SQL = """
SELECT date_trunc('$unit', hour AT TIME ZONE 'UTC') AS time_period, symbol, avg(price) AS median_price
FROM prices_hourly
WHERE network = '$network' AND token_address IN ($token_list)
  AND hour AT TIME ZONE 'UTC' >= date_trunc('$unit', TIMESTAMP '$start')
GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""

TOKEN_MEDIAN_PRICES_SQL = """
SELECT date_trunc('$unit', hour AT TIME ZONE 'UTC') AS time_period, symbol, median(price) AS median_price
FROM prices_hourly
WHERE network = '$network' AND token_address IN ($token_list)
  AND hour AT TIME ZONE 'UTC' >= date_trunc('$unit', TIMESTAMP '$start')
GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""

SYMBOL_PRICE_GRID_SQL = """
WITH grid AS (
  SELECT h.hour, s.symbol
  FROM (SELECT unnest(generate_series(TIMESTAMP '$start', TIMESTAMP '$end', INTERVAL 1 HOUR)) AS hour) h
  CROSS JOIN (SELECT DISTINCT unnest([$symbol_list]) AS symbol) s
), p AS (
  SELECT hour AT TIME ZONE 'UTC' AS hour, symbol, avg(price) AS price, count(*) AS n
  FROM prices_hourly WHERE network = '$network' GROUP BY 1, 2
)
SELECT g.hour, g.symbol, p.price, coalesce(p.n, 0)::BIGINT AS rows
FROM grid g LEFT JOIN p ON p.hour = g.hour AND p.symbol = g.symbol
"""

PRICE_OUTLIERS_SQL = """
WITH p AS (
  SELECT network, lower(token_address) AS token, hour::TIMESTAMP AS hour, avg(DISTINCT price) AS price
  FROM prices_hourly WHERE price IS NOT NULL GROUP BY ALL
), m AS (
  SELECT *, median(price) OVER w AS median_price, list(price) OVER w AS frame FROM p
  WINDOW w AS (PARTITION BY network, token ORDER BY hour RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR FOLLOWING)
), s AS (
  SELECT *, list_median(list_transform(frame, lambda x: abs(x - median_price))) AS spread FROM m
)
SELECT network, token, hour, price, median_price, spread, len(frame) AS prices, abs(price - median_price) > 5 * spread AS outlier FROM s
"""

TOKEN_RISK_METRICS_SQL = """
WITH c AS (
  SELECT network, lower(token_address) AS token, hour::TIMESTAMP::DATE AS day, arg_max(price, (hour, price)) AS close
  FROM prices_hourly WHERE price > 0 GROUP BY ALL
), r AS (
  SELECT c.*, c.close / p.close - 1 AS gain,
         1 - c.close / max(c.close) OVER (PARTITION BY c.network, c.token ORDER BY c.day) AS loss
  FROM c LEFT JOIN c p ON p.network = c.network AND p.token = c.token AND p.day = c.day - 1
), m AS (SELECT day, gain AS market FROM r WHERE network = '$network' AND token = '$benchmark'),
g AS (
  SELECT network, token, count(gain) AS returns, stddev_samp(gain) AS volatility, max(loss) AS max_drawdown,
         count(gain + market) AS n, covar_pop(gain, market) AS cv,
         var_pop(gain) FILTER (WHERE market IS NOT NULL) AS own, var_pop(market) FILTER (WHERE gain IS NOT NULL) AS other
  FROM r LEFT JOIN m USING (day) GROUP BY network, token
)
SELECT network, token, returns, volatility, max_drawdown, CASE WHEN n > 1 THEN cv / nullif(other, 0) END AS beta,
       CASE WHEN n > 1 THEN cv / nullif(sqrt(own * other), 0) END AS correlation
FROM g
"""
