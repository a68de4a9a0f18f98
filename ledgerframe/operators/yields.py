"""Yield research over stored pool snapshots and yield histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.sources.decoders import newest_pool_yields, pool_snapshot, pool_yield_records
from ledgerframe.sources.payloads import of_source, parsed

VOLUME_THRESHOLD = 1_000_000.0
TOP_K = 5


def filter_pools(payloads: DataFrame, pool: str) -> DataFrame:
    """One pool's APY series out of the stored yield histories, oldest first."""
    h = pool_yield_records(payloads, [pool])
    return h.select("timestamp", "apy").orderBy(F.col("timestamp").asc_nulls_last())


def pool_yield_summary(payloads: DataFrame) -> DataFrame:
    """Per pool, the span and shape of its stored yield history, for screening.

    Histories of all stored requests are merged first (per pool and day the
    newest response wins), then summarised: first and last day, number of
    days, mean, lowest and highest APY, and the value locked on the last day.
    """
    rows = pool_yield_records(payloads).where(F.col("timestamp").isNotNull())
    daily = newest_pool_yields(rows)
    return daily.groupBy("pool").agg(
        F.min("timestamp").alias("first_day"),
        F.max("timestamp").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.avg("apy").alias("apy_mean"),
        F.min("apy").alias("apy_min"),
        F.max("apy").alias("apy_max"),
        F.max_by("tvlUsd", "timestamp").alias("last_tvl_usd"),
    )


def pool_screen(payloads: DataFrame, threshold: float = VOLUME_THRESHOLD, k: int = TOP_K) -> DataFrame:
    """Per snapshot, the top ``k`` stablecoin pools by 7-day APY change.

    Only stablecoin pools whose 7-day volume is strictly above ``threshold``
    qualify.  Pools without an APY change rank last; ties go to the smaller
    pool id.  The rank filter runs as a partial per-task limit before the
    shuffle, so a large snapshot sends at most ``k`` rows per task.
    """
    s = pool_snapshot(payloads).where(
        (F.col("stablecoin") == F.lit(True)) & (F.col("volumeUsd7d") > F.lit(float(threshold)))
    )
    w = Window.partitionBy("request_id", "fetched_at").orderBy(F.col("apyPct7D").desc_nulls_last(), F.col("pool").asc())
    return (
        s.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("request_id", "rank", "pool")
    )


def yield_research(payloads: DataFrame, threshold: float = VOLUME_THRESHOLD, k: int = TOP_K) -> DataFrame:
    """Daily yield history of the pools the latest snapshot's screen picks.

    Snapshot, screen and history form one plan: the latest parseable snapshot
    is found with a scalar subquery, and its screen (at most ``k`` pools, so a
    bounded broadcast) selects the yield histories before they are parsed.
    """
    snaps = of_source(payloads, "pool_snapshot").where(parsed().isNotNull())
    response = F.struct("fetched_at", "request_id")
    newest = snaps.select(F.max(response)).scalar()
    screen = pool_screen(payloads.where(response == newest), threshold, k)
    picks = F.broadcast(screen.select(F.col("rank").alias("screen_rank"), "pool"))
    history = pool_yield_records(payloads, picks.select("pool"))
    return history.join(picks, "pool", "inner").select("screen_rank", "pool", "timestamp", "apy")


def yield_over_rate(yields: DataFrame, rates: DataFrame) -> DataFrame:
    """Each pool yield beside the interest rate that held on its day, and what it pays above it.

    ``yields`` has pool, timestamp and apy; ``rates`` one row a date of one series,
    with series, date and rate.  A rate holds until the next one, so only a day's own or an earlier rate
    counts.  Days before the first rate have none.
    """
    day = F.date_trunc("day", "timestamp")
    last = yields.agg(F.max(day).alias("last")).scalar()
    following = F.lead("date").over(Window.partitionBy("series").orderBy("date")) - F.expr("INTERVAL 1 DAY")
    held = rates.withColumn("until", F.greatest("date", F.coalesce(following, last)))
    # One row a day of a single series, a few thousand at most.
    by_day = held.select(F.explode(F.sequence("date", "until", F.expr("INTERVAL 1 DAY"))).alias("day"), F.col("date").alias("rate_date"), "rate")
    valued = yields.withColumn("day", day).join(F.broadcast(by_day), "day", "left")
    return valued.select("pool", "timestamp", "apy", "rate_date", "rate", (F.col("apy") - F.col("rate")).alias("excess_apy"))


# DuckDB statements of the screens, for testing them.
POOL_SCREEN_SQL = """
WITH p AS (
  SELECT request_id, unnest(json_extract(body, '$.data[*]')) AS e FROM payloads
  WHERE source = 'pool_snapshot' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.data')) = 'ARRAY'
), q AS (
  SELECT request_id, e->>'pool' AS pool, TRY_CAST(e->>'apyPct7D' AS DOUBLE) AS chg FROM p
  WHERE TRY_CAST(e->>'stablecoin' AS BOOLEAN) AND TRY_CAST(e->>'volumeUsd7d' AS DOUBLE) > $threshold
), r AS (
  SELECT request_id, pool,
         row_number() OVER (PARTITION BY request_id ORDER BY chg DESC NULLS LAST, pool ASC NULLS FIRST) AS rank
  FROM q
)
SELECT request_id, rank::INTEGER AS rank, pool FROM r WHERE rank <= $k_screen
"""

FILTER_POOLS_SQL = """
WITH chosen AS (
  SELECT * FROM payloads
  WHERE source = 'pool_yield' AND status = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), e AS (
  SELECT request['pool'] AS pool, unnest(json_extract(body, '$.data[*]')) AS r FROM chosen
  WHERE json_type(json_extract(body, '$.data')) = 'ARRAY'
)
SELECT TRY_CAST(r->>'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS timestamp, TRY_CAST(r->>'apy' AS DOUBLE) AS apy
FROM e WHERE pool = '$yield_pool'
ORDER BY 1 NULLS LAST
"""

YIELD_RESEARCH_SQL = """
WITH snaps AS (
  SELECT request_id, fetched_at, body FROM payloads
  WHERE source = 'pool_snapshot' AND status = 200 AND json_valid(body)
), newest AS (SELECT request_id, body FROM snaps ORDER BY fetched_at DESC, request_id DESC LIMIT 1),
p AS (
  SELECT unnest(json_extract(body, '$.data[*]')) AS e FROM newest
  WHERE json_type(json_extract(body, '$.data')) = 'ARRAY'
), screen AS (
  SELECT e->>'pool' AS pool,
         row_number() OVER (ORDER BY TRY_CAST(e->>'apyPct7D' AS DOUBLE) DESC NULLS LAST, e->>'pool' ASC NULLS FIRST) AS rank
  FROM p WHERE TRY_CAST(e->>'stablecoin' AS BOOLEAN) AND TRY_CAST(e->>'volumeUsd7d' AS DOUBLE) > $threshold
), chosen AS (
  SELECT * FROM payloads WHERE source = 'pool_yield' AND status = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), h AS (
  SELECT request['pool'] AS pool, unnest(json_extract(body, '$.data[*]')) AS r FROM chosen
  WHERE json_type(json_extract(body, '$.data')) = 'ARRAY'
)
SELECT s.rank::INTEGER AS screen_rank, h.pool, TRY_CAST(r->>'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS timestamp,
       TRY_CAST(r->>'apy' AS DOUBLE) AS apy
FROM h JOIN screen s ON s.pool = h.pool WHERE s.rank <= $k_screen
"""

POOL_YIELD_SUMMARY_SQL = """
WITH chosen AS (
  SELECT * FROM payloads WHERE source = 'pool_yield' AND status = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), e AS (
  SELECT request['pool'] AS pool, request_id, fetched_at,
         unnest(json_extract(body, '$.data[*]')) AS r, generate_subscripts(json_extract(body, '$.data[*]'), 1) AS pos
  FROM chosen WHERE json_type(json_extract(body, '$.data')) = 'ARRAY'
), d AS (
  SELECT pool, TRY_CAST(r->>'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts,
         TRY_CAST(r->>'apy' AS DOUBLE) AS apy, TRY_CAST(r->>'tvlUsd' AS DOUBLE) AS tvl, fetched_at, request_id, pos
  FROM e
  WHERE TRY_CAST(r->>'timestamp' AS TIMESTAMPTZ) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pool, ts ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1
), lastday AS (
  SELECT pool, tvl FROM d QUALIFY row_number() OVER (PARTITION BY pool ORDER BY ts DESC) = 1
)
SELECT d.pool, min(ts) AS first_day, max(ts) AS last_day, count(*) AS days, avg(apy) AS apy_mean,
       min(apy) AS apy_min, max(apy) AS apy_max, any_value(l.tvl) AS last_tvl_usd
FROM d JOIN lastday l ON l.pool = d.pool GROUP BY d.pool
"""

POOL_YIELD_OVER_RATE_SQL = """
WITH chosen AS (
  SELECT * FROM payloads WHERE source IN ('pool_yield', 'macro_series') AND status = 200 AND json_valid(body)
    AND (source = 'pool_yield' OR json_type(json_extract(body, '$.observations')) = 'ARRAY')
  QUALIFY row_number() OVER (PARTITION BY source, request_id ORDER BY fetched_at DESC) = 1
), e AS (
  SELECT request, request_id, fetched_at, unnest(json_extract(body, '$.data[*]')) AS r, generate_subscripts(json_extract(body, '$.data[*]'), 1) AS pos
  FROM chosen WHERE source = 'pool_yield' AND json_type(json_extract(body, '$.data')) = 'ARRAY'
), y AS (
  SELECT request['pool'] AS pool, TRY_CAST(r->>'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS timestamp,
         TRY_CAST(r->>'apy' AS DOUBLE) AS apy
  FROM e WHERE timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pool, timestamp ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1
), o AS (
  SELECT request, request_id, fetched_at, unnest(json_extract(body, '$.observations[*]')) AS r,
         generate_subscripts(json_extract(body, '$.observations[*]'), 1) AS pos
  FROM chosen WHERE source = 'macro_series' AND request['series'] = '$series'
), v AS (
  SELECT *, TRY_CAST(r->>'date' AS DATE) AS day,
         CASE WHEN regexp_full_match(trim(r->>'value'), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r->>'value') AS DOUBLE) END AS rate
  FROM o
), rates AS (
  SELECT day::TIMESTAMP AS rate_date, rate FROM v
  WHERE day IS NOT NULL AND rate IS NOT NULL
    AND (request['start_date'] IS NULL OR request['end_date'] IS NULL OR day BETWEEN request['start_date']::DATE AND request['end_date']::DATE)
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1
)
SELECT pool, timestamp, apy, rate_date, rate, apy - rate AS excess_apy
FROM y ASOF LEFT JOIN rates ON rates.rate_date <= date_trunc('day', y.timestamp)
"""
