"""Holdings, balance series and pool value locked (TVL).

``balance_deltas`` holds balance *levels* after each change, so balances are
averaged within a period and carried forward between changes, never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.time import (
    period_step,
    period_unit,
    resolve_start,
    scan_bounds,
    spine_column,
    time_bucket,
    time_spine,
    to_ts,
)
from ledgerframe.sources.tables import address_list, on_network, restrict

SLICES = 16  # tasks that share one token's holders when prices meet them


def top_holdings(balances: DataFrame, network: str | None = None, k: int = 2,
                 holders=None) -> DataFrame:
    """Each holder's ``k`` largest holdings by current USD value.

    Rows with a NULL ``usd_value_now`` are left out; ties are broken by
    ``contract_address`` ascending.  The rank filter is planned as a partial
    per-task limit before the shuffle, so a holder of very many tokens sends
    at most ``k`` rows per task.
    """
    b = on_network(balances, network).where(F.col("usd_value_now").isNotNull())
    if holders is not None:
        b = restrict(b, "user_address", holders)
    w = Window.partitionBy("user_address").orderBy(
        F.col("usd_value_now").desc(), F.col("contract_address").asc()
    )
    return (
        b.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_address", "rank", "contract_address", "symbol", "current_bal", "usd_value_now")
    )


def bucket_balance(balance_deltas: DataFrame, network: str | None = None, freq: str = "h") -> DataFrame:
    """Mean balance and largest decimals per holder, symbol and period."""
    return (
        on_network(balance_deltas, network)
        .groupBy("user_address", "symbol", time_bucket("block_timestamp", freq).alias("dt"))
        .agg(F.avg("current_bal").alias("current_bal"), F.max("decimals").alias("decimals"))
    )


def balance_forward_fill(balance_deltas: DataFrame, network: str | None, start, as_of=None,
                         freq: str = "h", align: bool = False) -> DataFrame:
    """Balance of every holder and token at every spine period, carried forward.

    Each (holder, token) pair starts at the first spine period in which it has
    a non-NULL balance; history before ``start`` is not carried in.  A period's
    value is the mean of the pair's balances in it, else the latest earlier
    mean.  Instead of joining a full grid, each observed period generates the
    periods up to the pair's next observation, so only the output is produced
    and no grid is shuffled.
    """
    start = resolve_start(start, freq, align)
    spark = balance_deltas.sparkSession
    means = (
        on_network(balance_deltas, network)
        .where(scan_bounds("block_timestamp", start, as_of, freq))
        .where(F.col("current_bal").isNotNull())
        .groupBy("user_address", "contract_address", time_bucket("block_timestamp", freq).alias("dt"))
        .agg(F.avg("current_bal").alias("current_bal"))
        .join(F.broadcast(time_spine(spark, start, as_of, freq)), "dt", "left_semi")
    )
    last_dt = F.element_at(spine_column(start, as_of, freq), -1)
    nxt = F.lead("dt").over(Window.partitionBy("user_address", "contract_address").orderBy("dt"))
    steps = means.select("user_address", "contract_address", "current_bal", "dt", nxt.alias("_next"))
    periods = F.filter(
        F.sequence(F.col("dt"), F.coalesce(F.col("_next"), last_dt), period_step(freq)),
        lambda x: F.col("_next").isNull() | (x < F.col("_next")),
    )
    return steps.select(
        "user_address", "contract_address", F.explode(periods).alias("dt"), "current_bal"
    )


def _price_key(key: str) -> str:
    if key not in ("symbol", "contract"):
        raise ValueError("key must be 'symbol' or 'contract'")
    return "symbol" if key == "symbol" else "contract_address"


def pool_tvl(current_balances: DataFrame, balance_deltas: DataFrame, prices: DataFrame,
             network: str, pool, start, as_of=None, freq: str = "h", *,
             key: str = "symbol", seed: bool = False, align: bool = False,
             period_price: bool = False) -> DataFrame:
    """Balance and value locked of a pool's two largest holdings per period.

    1. The holdings are the pool's two rows of ``current_balances`` with the
       largest non-NULL ``usd_value_now`` (ties by contract); today's top two
       apply to all of history.
    2. The grid is the spine times their distinct non-NULL symbols (or, with
       ``key='contract'``, their two contracts).
    3. A cell's balance is the mean non-NULL balance of the pool in those
       contracts during the period, else the latest earlier value of the same
       key; leading cells stay NULL unless ``seed=True``, which carries in the
       mean of the last period before ``start`` that has one.
    4. Cells are kept where the network has a price for that hour and key
       (``hour = dt``, so a daily row takes the midnight price); with
       ``key='symbol'`` several price rows multiply cells.  With
       ``period_price=True`` the price is instead the mean over the period of
       the holdings' own contracts, so a missing midnight price loses no day.
    5. ``tvl = current_bal * price`` and ``total_tvl`` sums the non-NULL ``tvl``
       of the period.

    ``pool`` is one address (columns ``dt, symbol|contract_address,
    current_bal, tvl, total_tvl`` ordered by ``dt`` descending), a list or
    one-column DataFrame of addresses, or ``None`` for every holder with a
    valued holding; the last three add a leading ``address`` column.  ``align=True`` moves an off-boundary
    start back to the start of its period.
    """
    start = resolve_start(start, freq, align)
    single = isinstance(pool, str)
    pools = pool if pool is None or isinstance(pool, DataFrame) else address_list(pool)
    out = _pool_tvl(current_balances, balance_deltas, prices, network, pools, start, as_of, freq, key, seed,
                    period_price)
    if single:
        kc = _price_key(key)
        return out.select("dt", kc, "current_bal", "tvl", "total_tvl").orderBy(
            F.col("dt").desc(), F.col(kc).asc()
        )
    return out


def _pool_tvl(current_balances, balance_deltas, prices, network, pools, start, as_of, freq,
              key, seed, period_price):
    kc = _price_key(key)
    listed = pools is not None and not isinstance(pools, DataFrame)
    hold = top_holdings(current_balances, network, k=2, holders=pools).select(
        F.col("user_address").alias("address"), "contract_address", "symbol"
    )
    if listed:
        # At most two rows per listed pool: a size bound set by the call.
        hold = F.broadcast(hold)
    grid_keys = hold.where(F.col(kc).isNotNull()).select("address", kc).distinct()
    contracts = hold.select("address", "contract_address")

    bd = on_network(balance_deltas, network)
    if pools is not None:
        bd = restrict(bd, "user_address", pools)

    def bucket_means(rows: DataFrame) -> DataFrame:
        # Pre-aggregate per holder, contract and period before any join, so a
        # busy pool contributes one row per period and contract, not one per change.
        pre = (
            rows.withColumn("dt", time_bucket("block_timestamp", freq))
            .groupBy(F.col("user_address").alias("address"), "contract_address", "symbol", "dt")
            .agg(F.sum("current_bal").alias("_s"), F.count("current_bal").alias("_n"))
            .join(contracts, ["address", "contract_address"], "left_semi")
        )
        return pre.groupBy("address", kc, "dt").agg(
            F.try_divide(F.sum("_s"), F.sum("_n")).alias("_bal")
        )

    spark = balance_deltas.sparkSession
    spine = F.broadcast(time_spine(spark, start, as_of, freq))
    # Observed means count only on spine periods (an off-spine bucket matches no cell).
    observed = bucket_means(bd.where(scan_bounds("block_timestamp", start, as_of, freq))).join(
        spine, "dt", "left_semi"
    )
    grid = grid_keys.select(
        "address", kc, F.explode(spine_column(start, as_of, freq)).alias("dt"),
        F.lit(None).cast("double").alias("_bal"),
    )
    parts = [grid.withColumn("_cell", F.lit(True)), observed.withColumn("_cell", F.lit(False))]
    if seed:
        unit = period_unit(freq)
        s = to_ts(start)
        earlier = bd.where(F.col("block_timestamp") < F.date_trunc(unit, s) + period_step(freq))
        earlier = bucket_means(earlier).where((F.col("dt") < s) & F.col("_bal").isNotNull())
        seeds = earlier.groupBy("address", kc).agg(F.max_by(F.struct("dt", "_bal"), "dt").alias("_x"))
        parts.append(seeds.select("address", kc, "_x.dt", "_x._bal", F.lit(False).alias("_cell")))
    # Grid cells and observations meet in one window instead of a join: within
    # a key, an observation sorts just before the cell of its period, and each
    # cell takes the latest non-NULL value up to itself.  One shuffle, on
    # (address, key); each group holds at most a few rows per period.
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    w = (
        Window.partitionBy("address", kc)
        .orderBy("dt", "_cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = (
        rows.withColumn("current_bal", F.last("_bal", ignorenulls=True).over(w))
        .where(F.col("_cell"))
        .select("address", kc, "dt", "current_bal")
    )

    px = on_network(prices, network).where(scan_bounds("hour", start, as_of, freq))
    on = ["dt", kc]
    if period_price:
        px = px.withColumn("dt", time_bucket("hour", freq)).withColumnRenamed("token_address", "contract_address")
        sums = px.groupBy("contract_address", "symbol", "dt").agg(F.sum("price").alias("_s"), F.count("price").alias("_n"))
        on = ["address", "dt", kc]
        px = sums.join(contracts, "contract_address").groupBy(*on).agg(F.try_divide(F.sum("_s"), F.sum("_n")).alias("price"))
        px = px.where(F.col("price").isNotNull())
    elif key == "symbol":
        px = px.select(F.col("hour").alias("dt"), "symbol", "price")
    else:
        px = px.dropDuplicates(["hour", "token_address"]).select(
            F.col("hour").alias("dt"), F.col("token_address").alias("contract_address"), "price"
        )
    if not period_price:
        px = px.join(spine, "dt", "left_semi")  # a daily series needs one hour in 24
    if listed:
        px = px.join(F.broadcast(grid_keys.select(kc).distinct()), kc, "left_semi")
    elif not period_price:
        # Most holders may have the same token: its prices meet them in many tasks.
        filled = filled.withColumn("_slice", F.pmod(F.hash("address"), F.lit(SLICES)))
        px = px.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
        on = [*on, "_slice"]
    priced = filled.join(px, on, "inner").withColumn("tvl", F.col("current_bal") * F.col("price"))
    total = F.sum("tvl").over(Window.partitionBy("address", "dt"))
    return priced.select("address", "dt", kc, "current_bal", "tvl", total.alias("total_tvl"))


# DuckDB statements of the holdings and balance operators, for testing them.
TOP_HOLDINGS_SQL = """
SELECT user_address, rank::INTEGER AS rank, contract_address, symbol, current_bal, usd_value_now FROM (
  SELECT *, row_number() OVER (PARTITION BY user_address ORDER BY usd_value_now DESC, contract_address) AS rank
  FROM current_balances WHERE network = '$network' AND usd_value_now IS NOT NULL
) WHERE rank <= $k
"""

BUCKET_BALANCE_SQL = """
SELECT user_address, symbol, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt,
       avg(current_bal) AS current_bal, max(decimals) AS decimals
FROM balance_deltas WHERE network = '$network' GROUP BY 1, 2, 3
"""

BALANCE_FORWARD_FILL_SQL = """
WITH spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
), means AS (
  SELECT user_address, contract_address, date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt,
         avg(current_bal) AS b
  FROM balance_deltas WHERE network = '$network' AND current_bal IS NOT NULL GROUP BY 1, 2, 3
), m AS (SELECT * FROM means WHERE dt IN (SELECT dt FROM spine)),
firsts AS (SELECT user_address, contract_address, min(dt) AS first_dt FROM m GROUP BY 1, 2),
grid AS (SELECT f.user_address, f.contract_address, s.dt FROM firsts f JOIN spine s ON s.dt >= f.first_dt)
SELECT g.user_address, g.contract_address, g.dt,
       last_value(m.b IGNORE NULLS) OVER (
         PARTITION BY g.user_address, g.contract_address ORDER BY g.dt
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current_bal
FROM grid g LEFT JOIN m ON m.user_address = g.user_address AND m.contract_address = g.contract_address AND m.dt = g.dt
"""

POOL_TVL_SQL = """
WITH hold AS (
  SELECT contract_address, symbol FROM current_balances
  WHERE network = '$network' AND user_address = lower('$pool') AND usd_value_now IS NOT NULL
  ORDER BY usd_value_now DESC, contract_address LIMIT 2
), spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
), grid AS (
  SELECT s.dt, h.symbol FROM spine s CROSS JOIN (SELECT DISTINCT symbol FROM hold WHERE symbol IS NOT NULL) h
), bal AS (
  SELECT date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt, symbol, avg(current_bal) AS b
  FROM balance_deltas
  WHERE network = '$network' AND user_address = lower('$pool') AND contract_address IN (SELECT contract_address FROM hold)
  GROUP BY 1, 2
), filled AS (
  SELECT g.dt, g.symbol,
         last_value(bal.b IGNORE NULLS) OVER (
           PARTITION BY g.symbol ORDER BY g.dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current_bal
  FROM grid g LEFT JOIN bal ON bal.dt = g.dt AND bal.symbol = g.symbol
), priced AS (
  SELECT f.dt, f.symbol, f.current_bal, f.current_bal * p.price AS tvl
  FROM filled f JOIN prices_hourly p
    ON p.network = '$network' AND p.hour AT TIME ZONE 'UTC' = f.dt AND p.symbol = f.symbol
)
SELECT dt, symbol, current_bal, tvl, sum(tvl) OVER (PARTITION BY dt) AS total_tvl FROM priced ORDER BY dt DESC
"""

POOL_TVL_PERIOD_PRICE_SQL = POOL_TVL_SQL.split("priced AS (")[0] + """px AS (
  SELECT date_trunc('$unit', hour AT TIME ZONE 'UTC') AS dt, symbol, avg(price) AS price
  FROM prices_hourly
  WHERE network = '$network' AND price IS NOT NULL AND token_address IN (SELECT contract_address FROM hold)
  GROUP BY 1, 2
)
SELECT f.dt, f.symbol, f.current_bal, f.current_bal * px.price AS tvl,
       sum(f.current_bal * px.price) OVER (PARTITION BY f.dt) AS total_tvl
FROM filled f JOIN px ON px.dt = f.dt AND px.symbol = f.symbol ORDER BY f.dt DESC
"""

POOL_TVL_SEEDED_SQL = """
WITH hold AS (
  SELECT contract_address, symbol FROM current_balances
  WHERE network = '$network' AND user_address = lower('$pool') AND usd_value_now IS NOT NULL
  ORDER BY usd_value_now DESC, contract_address LIMIT 2
), spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
), grid AS (
  SELECT s.dt, h.symbol FROM spine s CROSS JOIN (SELECT DISTINCT symbol FROM hold WHERE symbol IS NOT NULL) h
), allbal AS (
  SELECT date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt, symbol, avg(current_bal) AS b
  FROM balance_deltas
  WHERE network = '$network' AND user_address = lower('$pool') AND contract_address IN (SELECT contract_address FROM hold)
  GROUP BY 1, 2
), seed AS (
  SELECT symbol, arg_max(b, dt) AS seed FROM allbal WHERE dt < TIMESTAMP '$start' AND b IS NOT NULL GROUP BY symbol
), filled AS (
  SELECT g.dt, g.symbol,
         coalesce(last_value(allbal.b IGNORE NULLS) OVER (
           PARTITION BY g.symbol ORDER BY g.dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), seed.seed) AS current_bal
  FROM grid g LEFT JOIN allbal ON allbal.dt = g.dt AND allbal.symbol = g.symbol
  LEFT JOIN seed ON seed.symbol = g.symbol
), priced AS (
  SELECT f.dt, f.symbol, f.current_bal, f.current_bal * p.price AS tvl
  FROM filled f JOIN prices_hourly p
    ON p.network = '$network' AND p.hour AT TIME ZONE 'UTC' = f.dt AND p.symbol = f.symbol
)
SELECT dt, symbol, current_bal, tvl, sum(tvl) OVER (PARTITION BY dt) AS total_tvl FROM priced ORDER BY dt DESC
"""

POOL_TVL_BY_CONTRACT_SQL = """
WITH hold AS (
  SELECT contract_address FROM current_balances
  WHERE network = '$network' AND user_address = lower('$pool') AND usd_value_now IS NOT NULL
  ORDER BY usd_value_now DESC, contract_address LIMIT 2
), spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
), grid AS (SELECT s.dt, h.contract_address FROM spine s CROSS JOIN hold h),
bal AS (
  SELECT date_trunc('$unit', block_timestamp AT TIME ZONE 'UTC') AS dt, contract_address, avg(current_bal) AS b
  FROM balance_deltas WHERE network = '$network' AND user_address = lower('$pool') GROUP BY 1, 2
), filled AS (
  SELECT g.dt, g.contract_address,
         last_value(bal.b IGNORE NULLS) OVER (
           PARTITION BY g.contract_address ORDER BY g.dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current_bal
  FROM grid g LEFT JOIN bal ON bal.dt = g.dt AND bal.contract_address = g.contract_address
), px AS (
  SELECT DISTINCT hour AT TIME ZONE 'UTC' AS hour, token_address, price FROM prices_hourly WHERE network = '$network'
), priced AS (
  SELECT f.dt, f.contract_address, f.current_bal, f.current_bal * px.price AS tvl
  FROM filled f JOIN px ON px.hour = f.dt AND px.token_address = f.contract_address
)
SELECT dt, contract_address, current_bal, tvl, sum(tvl) OVER (PARTITION BY dt) AS total_tvl
FROM priced ORDER BY dt DESC
"""

POOL_TVL_ALL_POOLS_SQL = """
WITH hold AS (
  SELECT user_address AS address, contract_address, symbol FROM (
    SELECT *, row_number() OVER (PARTITION BY user_address ORDER BY usd_value_now DESC, contract_address) AS r
    FROM current_balances WHERE network = '$network' AND usd_value_now IS NOT NULL
  ) WHERE r <= 2
), spine AS (
  SELECT unnest(generate_series(TIMESTAMP '$start', greatest(TIMESTAMP '$start', TIMESTAMP '$as_of'), $step)) AS dt
), grid AS (
  SELECT k.address, k.symbol, s.dt FROM (SELECT DISTINCT address, symbol FROM hold WHERE symbol IS NOT NULL) k
  CROSS JOIN spine s
), bal AS (
  SELECT b.user_address AS address, date_trunc('$unit', b.block_timestamp AT TIME ZONE 'UTC') AS dt, b.symbol,
         avg(b.current_bal) AS v
  FROM balance_deltas b JOIN hold h ON h.address = b.user_address AND h.contract_address = b.contract_address
  WHERE b.network = '$network' GROUP BY 1, 2, 3
), filled AS (
  SELECT g.address, g.dt, g.symbol,
         last_value(bal.v IGNORE NULLS) OVER (
           PARTITION BY g.address, g.symbol ORDER BY g.dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current_bal
  FROM grid g LEFT JOIN bal ON bal.address = g.address AND bal.dt = g.dt AND bal.symbol = g.symbol
), priced AS (
  SELECT f.address, f.dt, f.symbol, f.current_bal, f.current_bal * p.price AS tvl
  FROM filled f JOIN prices_hourly p
    ON p.network = '$network' AND p.hour AT TIME ZONE 'UTC' = f.dt AND p.symbol = f.symbol
)
SELECT address, dt, symbol, current_bal, tvl, sum(tvl) OVER (PARTITION BY address, dt) AS total_tvl FROM priced
"""
