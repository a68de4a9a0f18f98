"""Decoders: typed tables out of stored provider responses.

Each decoder reads the response log, keeps the attempts its source's rules
allow, and turns each response's list of records into rows, carrying the
request's arguments as columns.  All parsing is done with built-in JSON and
variant functions, so decoding runs inside Spark's generated code and any
number of requests is handled in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.values import lenient_number
from ledgerframe.sources.payloads import (
    contiguous_pages,
    latest,
    of_source,
    parsed,
    typed,
)

# Record types of each source, as Spark DDL.  Unknown extra fields are ignored.
WAREHOUSE_ROW = "struct<DT: string, BUYING_VOLUME: double, SELLING_VOLUME: double, BUY_ORDERS: bigint, SELL_ORDERS: bigint>"
POOL_RECORD = (
    "struct<pool: string, chain: string, project: string, symbol: string, stablecoin: boolean, "
    "volumeUsd7d: double, apyPct7D: double, apy: double, tvlUsd: double>"
)
YIELD_RECORD = "struct<timestamp: string, apy: double, tvlUsd: double>"
MARKET_ROW = (
    "struct<id: string, symbol: string, current_price: double, market_cap: double, "
    "fully_diluted_valuation: double, total_volume: double>"
)
COIN_ENTRY = "struct<id: string, symbol: string, name: string, platforms: map<string, string>>"
PLATFORM_ENTRY = "struct<id: string, chain_identifier: bigint, name: string, shortname: string>"
SAVED_ROW = "struct<day: string, protocol: string, volume_usd: double, note: string>"
VAULT_POINT = "struct<timestamp: bigint, apy: double>"
OBSERVATION = "struct<date: string, value: string>"

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _records(df: DataFrame, path: str, record_ddl: str) -> DataFrame:
    return df.withColumn("_items", typed(F.col("_v"), path, f"array<{record_ddl}>"))


def _parsing(df: DataFrame) -> DataFrame:
    return df.withColumn("_v", parsed()).where(F.col("_v").isNotNull())


def query_result_rows(payloads: DataFrame) -> DataFrame:
    """Rows of every stored warehouse query run, page by page up to the first empty page.

    Per page, the latest successful attempt whose body has ``result.rows``
    counts.  Pages count from 1 and stop before the first page that is
    empty, lacks rows or is missing; later pages are ignored.
    """
    p = _records(_parsing(of_source(payloads, "warehouse_query")), "$.result.rows", WAREHOUSE_ROW)
    p = p.where(F.col("_items").isNotNull()).select(
        "request_id", "page", "fetched_at", F.col("request")["query_run_id"].alias("query_run_id"), "_items"
    )
    pages = latest(p, ["request_id", "page"], ["fetched_at"])
    counted = contiguous_pages(pages.where(F.size("_items") > 0), 1)
    rows = counted.select("query_run_id", "page", F.posexplode("_items").alias("_pos", "r"))
    return rows.select(
        "query_run_id",
        "page",
        (F.col("_pos") + 1).alias("row_number"),
        F.try_to_timestamp(F.col("r.DT")).alias("dt"),
        F.col("r.BUYING_VOLUME").alias("buying_volume"),
        F.col("r.SELLING_VOLUME").alias("selling_volume"),
        F.col("r.BUY_ORDERS").alias("buy_orders"),
        F.col("r.SELL_ORDERS").alias("sell_orders"),
    )


def pool_snapshot(payloads: DataFrame) -> DataFrame:
    """One typed row per pool in every successful, parseable pool snapshot."""
    p = _records(_parsing(of_source(payloads, "pool_snapshot")), "$.data", POOL_RECORD)
    return p.select("request_id", "fetched_at", F.inline("_items")).select(
        "request_id", "fetched_at", "pool", "chain", "project", "symbol", "stablecoin",
        "volumeUsd7d", "apyPct7D", "apy", "tvlUsd",
    )


def pool_yield_records(payloads: DataFrame, pools=None, answers: bool = False) -> DataFrame:
    """Yield records of each pool request's latest successful parseable attempt.

    Columns: ``request_id, fetched_at, pool, pos, timestamp, apy, tvlUsd``;
    ``pool`` comes from the request and overrides any pool in the record, and
    ``pos`` is the record's position in its response.  ``pools`` is a list or a
    one-column DataFrame of pools; other responses are not parsed.  With
    ``answers``, a response without records gives one row without a position.
    """
    p, asked = of_source(payloads, "pool_yield"), F.col("request")["pool"]
    if isinstance(pools, DataFrame):
        p = p.join(pools.toDF("_pool"), asked == F.col("_pool"), "left_semi")
    elif pools is not None:
        p = p.where(asked.isin(list(pools)))
    p = _records(_parsing(p), "$.data", YIELD_RECORD)
    p = p.select("request_id", "fetched_at", F.col("request")["pool"].alias("pool"), "_items")
    chosen = latest(p, ["request_id"], ["fetched_at"])
    every = F.posexplode_outer if answers else F.posexplode
    rows = chosen.select("request_id", "fetched_at", "pool", every("_items").alias("pos", "r"))
    return rows.select(
        "request_id",
        "fetched_at",
        "pool",
        "pos",
        F.try_to_timestamp(F.col("r.timestamp")).alias("timestamp"),
        F.col("r.apy").alias("apy"),
        F.col("r.tvlUsd").alias("tvlUsd"),
    )


def newest_pool_yields(rows: DataFrame) -> DataFrame:
    """One row per (pool, timestamp): the newest response wins, then the greatest
    ``request_id``, then the last record."""
    order = F.struct("fetched_at", "request_id", "pos")
    return (
        rows.groupBy("pool", "timestamp")
        .agg(F.max_by(F.struct("apy", "tvlUsd", "fetched_at", "request_id", "pos"), order).alias("_w"))
        .select("pool", "timestamp", "_w.*")
    )


def pool_yield_history(payloads: DataFrame) -> DataFrame:
    """Stacked daily yield history of every stored pool request, tagged with its pool."""
    return pool_yield_records(payloads).select("pool", "timestamp", "apy", "tvlUsd")


def token_spot_price(payloads: DataFrame) -> DataFrame:
    """A token's price in each requested quote currency.

    The latest successful attempt of each request counts.  The price is
    ``body[token][currency]``, looking the token up as given and, when that key
    is absent, lower-cased; NULL when the body does not parse, is ``{}`` or
    lacks the token or currency.
    """
    p = of_source(payloads, "spot_price")
    chosen = latest(
        p.select("request_id", "request", "fetched_at", "body"), ["request_id"], ["fetched_at", "body"]
    )
    prices = F.from_json(F.col("body"), "map<string, map<string, string>>")  # other fields may hold text
    token = F.col("request")["token"]
    by_token = F.when(F.map_contains_key(prices, token), F.try_element_at(prices, token)).otherwise(
        F.try_element_at(prices, F.lower(token))
    )
    currencies = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("request")["quote_currency"], ","), lambda c: F.lower(F.trim(c))),
            lambda c: c != F.lit(""),
        )
    )
    return chosen.select(
        "request_id",
        F.col("request")["network"].alias("network"),
        token.alias("token"),
        "fetched_at",
        by_token.alias("_quotes"),
        F.explode(currencies).alias("currency"),
    ).select(
        "request_id", "network", "token", "currency", "fetched_at",
        F.try_element_at(F.col("_quotes"), F.col("currency")).try_cast("double").alias("price"),
    )


def coin_price_records(payloads: DataFrame) -> DataFrame:
    """``[epoch ms, price]`` pairs of each price-range request's latest usable attempt."""
    p = _parsing(of_source(payloads, "coin_prices")).withColumn(
        "_items", typed(F.col("_v"), "$.prices", "array<array<double>>")
    )
    p = p.where(F.col("_items").isNotNull()).select(
        "request_id",
        "fetched_at",
        F.col("request")["coin"].alias("coin"),
        F.col("request")["quote_currency"].alias("quote_currency"),
        "_items",
    )
    chosen = latest(p, ["request_id"], ["fetched_at", "_items"])
    pairs = chosen.select("request_id", "fetched_at", "coin", "quote_currency", F.explode("_items").alias("_p"))
    return pairs.select(
        "request_id",
        "fetched_at",
        "coin",
        "quote_currency",
        F.timestamp_millis(F.get("_p", F.lit(0)).cast("bigint")).alias("timestamp"),
        F.get("_p", F.lit(1)).alias("price"),
    )


def coin_price_history(payloads: DataFrame) -> DataFrame:
    """Timestamped prices of every stored coin price-range response."""
    return coin_price_records(payloads).select("coin", "quote_currency", "timestamp", "price")


def coin_price_daily_close(payloads: DataFrame) -> DataFrame:
    """Daily last price per coin and quote currency, merging overlapping requests.

    The close is the price with the latest timestamp of the day; pairs sharing
    that timestamp are decided by the newest response, then the highest price.
    ``points`` counts distinct timestamps in the day.
    """
    r = coin_price_records(payloads).withColumn("day", F.date_trunc("day", "timestamp"))
    return r.groupBy("coin", "quote_currency", "day").agg(
        F.max_by("price", F.struct("timestamp", "fetched_at", "price")).alias("close"),
        F.count_distinct("timestamp").alias("points"),
    )


def _market_pages(payloads: DataFrame) -> DataFrame:
    """Pages of each market listing up to the first unusable one, with their rows in ``_items``."""
    p = of_source(payloads, "coin_markets")
    chosen = latest(p.select("request_id", "page", "request", "fetched_at", "body"), ["request_id", "page"], ["fetched_at", "body"])
    chosen = chosen.withColumn("_v", parsed()).withColumn("_items", typed(F.col("_v"), "$", f"array<{MARKET_ROW}>"))
    return contiguous_pages(chosen.where(F.size("_items") > 0), 1)


def coin_market_latest(payloads: DataFrame, ids=None, category: str | None = None) -> DataFrame:
    """Newest market figures of each coin over all stored listings.

    ``ids`` keeps the listed coins, from any listing; ``category`` keeps the
    listings requested for it.  The page fetched last counts (ties: greatest
    ``request_id``, highest page, last row), with its NULLs.
    """
    if ids is not None and category is not None:
        raise ValueError("give ids or a category, not both")
    if category is not None:
        payloads = payloads.where(F.col("request")["category"] == F.lit(category))
    rows = _market_pages(payloads).select("request_id", "page", "fetched_at", F.posexplode("_items").alias("pos", "r"))
    rows = rows.select(F.col("r.id").alias("id"), "*").where(F.col("id").isNotNull())
    if ids is not None:
        rows = rows.where(F.col("id").isin(list(ids)))
    return latest(rows, ["id"], ["fetched_at", "request_id", "page", "pos"]).select(
        "id", "r.symbol", "r.current_price", "r.market_cap", "r.fully_diluted_valuation", "r.total_volume", "fetched_at"
    )


def query_result_fields(payloads: DataFrame) -> DataFrame:
    """Every field of every stored warehouse and saved query result, whatever columns the query returned.

    Warehouse results take the pages that :func:`query_result_rows` counts,
    saved queries the execution that :func:`saved_query_latest` picks.  A field
    is one row with its name as stored, its JSON type, and its value as ``text``
    (strings, booleans, and the JSON of objects and arrays) or ``number``.
    """

    def pages(source: str, argument: str) -> DataFrame:
        p = _parsing(of_source(payloads, source)).withColumn("_items", typed(F.col("_v"), "$.result.rows", "array<variant>"))
        return p.where(F.col("_items").isNotNull()).select(
            "source", "request_id", F.col("request")[argument].alias("query"), "page", "fetched_at", "_items"
        )

    warehouse = latest(pages("warehouse_query", "query_run_id"), ["request_id", "page"], ["fetched_at"])
    saved = latest(pages("saved_query", "query_num"), ["query"], ["fetched_at", "request_id"])
    counted = contiguous_pages(warehouse.where(F.size("_items") > 0), 1).unionByName(saved)
    rows = counted.select("source", "request_id", "query", "page", F.posexplode("_items").alias("_pos", "_row"))
    fields = rows.select(
        "source", "request_id", "query", "page", (F.col("_pos") + 1).alias("row_number"),
        F.explode(typed(F.col("_row"), "$", "map<string, variant>")).alias("field", "_value"),
    )
    stored = F.regexp_extract(F.schema_of_variant("_value"), "^[A-Z]+", 0)
    kind = (
        F.when(F.col("_value").isNull() | (stored == "VOID"), "null")
        .when(stored.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(stored))
        .otherwise("number")
    )
    return fields.withColumn("type", kind).select(
        "source", "request_id", "query", "page", "row_number", "field", "type",
        F.when(~F.col("type").isin("null", "number"), typed(F.col("_value"), "$", "string")).alias("text"),
        F.when(F.col("type") == "number", typed(F.col("_value"), "$", "double")).alias("number"),
    )


def coin_markets(payloads: DataFrame) -> DataFrame:
    """USD market rows of every stored market listing, page by page.

    Per page the latest successful attempt counts; pages count from 1 up to
    the first page that is missing, failed, not an array or empty.  ``mode``
    is ``all`` for a request without arguments, ``ids`` for an id list and
    ``category`` otherwise.  No valuation is computed.
    """
    mode = (
        F.when(F.map_contains_key("request", F.lit("ids")), F.lit("ids"))
        .when(F.size("request") == 0, F.lit("all"))
        .otherwise(F.lit("category"))
    )
    return _market_pages(payloads).select("request_id", mode.alias("mode"), "page", F.inline("_items")).select(
        "request_id", "mode", "page", "id", "symbol", "current_price", "market_cap",
        "fully_diluted_valuation", "total_volume",
    )


def _array_bodies(payloads: DataFrame, source: str, entry_ddl: str) -> DataFrame:
    p = _parsing(of_source(payloads, source))
    return p.withColumn("_items", typed(F.col("_v"), "$", f"array<{entry_ddl}>")).where(F.col("_items").isNotNull())


def coin_list(payloads: DataFrame) -> DataFrame:
    """The coin directory with each coin's platform addresses."""
    p = _array_bodies(payloads, "coin_list", COIN_ENTRY)
    return p.select("request_id", F.inline("_items")).select("request_id", "id", "symbol", "name", "platforms")


def asset_platforms(payloads: DataFrame) -> DataFrame:
    """The directory of chains known to the market data provider."""
    p = _array_bodies(payloads, "asset_platforms", PLATFORM_ENTRY)
    return p.select("request_id", F.inline("_items")).select("request_id", "id", "chain_identifier", "name", "shortname")


def saved_query_latest(payloads: DataFrame) -> DataFrame:
    """Rows of the latest stored execution of each saved query.

    Among successful responses that carry ``result.rows``, the latest per
    ``query_num`` counts (ties: greatest ``request_id``).
    """
    p = _records(_parsing(of_source(payloads, "saved_query")), "$.result.rows", SAVED_ROW)
    p = p.where(F.col("_items").isNotNull()).select(
        F.col("request")["query_num"].alias("query_num"),
        "fetched_at",
        "request_id",
        typed(F.col("_v"), "$.execution_id", "string").alias("execution_id"),
        "_items",
    )
    chosen = latest(p, ["query_num"], ["fetched_at", "request_id"])
    rows = chosen.select("query_num", "execution_id", F.posexplode("_items").alias("_pos", "r"))
    return rows.select(
        "query_num",
        "execution_id",
        (F.col("_pos") + 1).alias("row_number"),
        F.try_to_timestamp(F.col("r.day"), F.lit("yyyy-MM-dd")).cast("date").alias("day"),
        F.col("r.protocol").alias("protocol"),
        F.col("r.volume_usd").alias("volume_usd"),
        F.col("r.note").alias("note"),
    )


def vault_apy_history(payloads: DataFrame) -> DataFrame:
    """Vault APY history of every stored vault request, following page links from page 0.

    Per page the latest successful parseable attempt counts.  Pages are taken
    in turn from 0; a page whose ``next_page`` is absent, null or 0 is the last
    one, and a missing page stops the history before it.
    """
    p = _parsing(of_source(payloads, "vault_apy"))
    p = p.select(
        "request_id",
        "page",
        "fetched_at",
        "request",
        typed(F.col("_v"), "$.data", f"array<{VAULT_POINT}>").alias("_items"),
        typed(F.col("_v"), "$.next_page", "bigint").alias("_next"),
    )
    pages = latest(p, ["request_id", "page"], ["fetched_at"])
    pages = pages.withColumn("_terminal", F.col("_next").isNull() | (F.col("_next") == F.lit(0)))
    counted = contiguous_pages(pages, 0, terminal="_terminal")
    req = F.col("request")
    return counted.select(
        req["network"].alias("network"),
        req["address"].alias("address"),
        req["interval"].alias("interval"),
        req["granularity"].alias("granularity"),
        "page",
        F.explode("_items").alias("r"),
    ).select(
        "network", "address", "interval", "granularity", "page",
        F.timestamp_seconds(F.col("r.timestamp")).alias("timestamp"),
        F.col("r.apy").alias("apy"),
    )


def parse_date(col) -> "F.Column":
    """A ``yyyy-MM-dd`` date at 00:00 UTC; NULL for other text or impossible dates."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def _observations(payloads: DataFrame) -> DataFrame:
    """Observations of each macro request's latest usable attempt, with the range test."""
    p = _records(_parsing(of_source(payloads, "macro_series")), "$.observations", OBSERVATION)
    p = p.where(F.col("_items").isNotNull()).select("request_id", "fetched_at", "request", "_items")
    chosen = latest(p, ["request_id"], ["fetched_at"])
    req = F.col("request")
    obs = chosen.select(
        "request_id",
        req["series"].alias("series"),
        parse_date(req["start_date"]).alias("_lo"),
        parse_date(req["end_date"]).alias("_hi"),
        (F.map_contains_key(req, F.lit("start_date")) & F.map_contains_key(req, F.lit("end_date"))).alias("_ranged"),
        "fetched_at",
        F.posexplode("_items").alias("pos", "o"),
    )
    d = parse_date(F.col("o.date"))
    in_range = F.coalesce(d.between(F.col("_lo"), F.col("_hi")), F.lit(False))
    return obs.select(
        "request_id",
        "fetched_at",
        "pos",
        "series",
        F.col("o.date").alias("date"),
        F.col("o.value").alias("value"),
        d.alias("_date"),
        (~F.col("_ranged") | in_range).alias("_kept"),
    )


def macro_observations(payloads: DataFrame) -> DataFrame:
    """Raw observations of every stored macro series, text as stored.

    When the request names both ``start_date`` and ``end_date``, only
    observations whose date lies between them (inclusive) are kept, and
    unparseable dates are dropped; otherwise all are kept.
    """
    return _observations(payloads).where("_kept").select("series", "date", "value")


def macro_series(payloads: DataFrame) -> DataFrame:
    """Typed macro series: ``yyyy-MM-dd`` dates and plain decimal values.

    An observation whose date does not parse is dropped (see
    :func:`macro_series_rejects`); a value that is not a plain decimal number
    (``'.'``, ``''``, ``'n/a'``, ``'NaN'``) becomes NULL.
    """
    o = _observations(payloads).where(F.col("_kept") & F.col("_date").isNotNull())
    return o.select("series", F.col("_date").alias("date"), lenient_number("value").alias("value"))


def macro_rates(payloads: DataFrame, series: str) -> DataFrame:
    """(series, date, rate): one macro series without missing values, one row a date.

    The newest response counts, then the greatest ``request_id``, then the last observation.
    """
    value = lenient_number("value")
    o = _observations(payloads).where((F.col("series") == F.lit(series)) & F.col("_kept") & F.col("_date").isNotNull() & value.isNotNull())
    newest = F.max_by(value, F.struct("fetched_at", "request_id", "pos"))
    return o.groupBy("series", F.col("_date").alias("date")).agg(newest.alias("rate"))


def macro_series_rejects(payloads: DataFrame) -> DataFrame:
    """Observations :func:`macro_series` drops, with the reason (``bad_date`` or ``out_of_range``)."""
    o = _observations(payloads)
    reason = F.when(F.col("_date").isNull(), F.lit("bad_date")).when(~F.col("_kept"), F.lit("out_of_range"))
    return o.select("request_id", "series", "date", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def coin_documents(payloads: DataFrame) -> DataFrame:
    """The latest successful, parseable coin document per requested coin."""
    p = _parsing(of_source(payloads, "coin_detail"))
    p = p.select(F.col("request")["coin"].alias("coin"), "fetched_at", "request_id", "body")
    return latest(p, ["coin"], ["fetched_at", "request_id"])


# DuckDB statements of some decoders, for testing them.
POOL_SNAPSHOT_SQL = """
WITH p AS (
  SELECT request_id, fetched_at, unnest(json_extract(body, '$.data[*]')) AS e
  FROM payloads
  WHERE source = 'pool_snapshot' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.data')) = 'ARRAY'
)
SELECT request_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, e->>'pool' AS pool, e->>'chain' AS chain,
       e->>'project' AS project, e->>'symbol' AS symbol, TRY_CAST(e->>'stablecoin' AS BOOLEAN) AS stablecoin,
       TRY_CAST(e->>'volumeUsd7d' AS DOUBLE) AS volumeUsd7d, TRY_CAST(e->>'apyPct7D' AS DOUBLE) AS apyPct7D,
       TRY_CAST(e->>'apy' AS DOUBLE) AS apy, TRY_CAST(e->>'tvlUsd' AS DOUBLE) AS tvlUsd
FROM p
"""

POOL_YIELD_HISTORY_SQL = """
WITH chosen AS (
  SELECT * FROM payloads
  WHERE source = 'pool_yield' AND status = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), e AS (
  SELECT request['pool'] AS pool, unnest(json_extract(body, '$.data[*]')) AS r FROM chosen
  WHERE json_type(json_extract(body, '$.data')) = 'ARRAY'
)
SELECT pool, TRY_CAST(r->>'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS timestamp,
       TRY_CAST(r->>'apy' AS DOUBLE) AS apy, TRY_CAST(r->>'tvlUsd' AS DOUBLE) AS tvlUsd
FROM e
"""

COIN_PRICE_HISTORY_SQL = """
WITH chosen AS (
  SELECT * FROM payloads
  WHERE source = 'coin_prices' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.prices')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), pairs AS (
  SELECT request['coin'] AS coin, request['quote_currency'] AS quote_currency,
         unnest(json_extract(body, '$.prices[*]')) AS pr FROM chosen
)
SELECT coin, quote_currency,
       make_timestamp(CAST(CAST(pr->>0 AS DOUBLE) AS BIGINT) * 1000) AS timestamp,
       CAST(pr->>1 AS DOUBLE) AS price
FROM pairs
"""

ASSET_PLATFORMS_SQL = """
WITH p AS (
  SELECT request_id, unnest(json_extract(body, '$[*]')) AS e FROM payloads
  WHERE source = 'asset_platforms' AND status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
)
SELECT request_id, e->>'id' AS id, TRY_CAST(e->>'chain_identifier' AS BIGINT) AS chain_identifier,
       e->>'name' AS name, e->>'shortname' AS shortname
FROM p
"""

SAVED_QUERY_LATEST_SQL = """
WITH c AS (
  SELECT request['query_num'] AS query_num, request_id, fetched_at, body FROM payloads
  WHERE source = 'saved_query' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.result.rows')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY request['query_num'] ORDER BY fetched_at DESC, request_id DESC) = 1
), r AS (
  SELECT query_num, json_extract_string(body, '$.execution_id') AS execution_id,
         unnest(json_extract(body, '$.result.rows[*]')) AS e,
         generate_subscripts(json_extract(body, '$.result.rows[*]'), 1) AS i
  FROM c
)
SELECT query_num, execution_id, i::INTEGER AS row_number, TRY_CAST(e->>'day' AS DATE) AS day,
       e->>'protocol' AS protocol, TRY_CAST(e->>'volume_usd' AS DOUBLE) AS volume_usd, e->>'note' AS note
FROM r
"""

QUERY_RESULT_ROWS_SQL = """
WITH c AS (
  SELECT * FROM payloads
  WHERE source = 'warehouse_query' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.result.rows')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC) = 1
), g AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS k FROM c
  WHERE page >= 1 AND json_array_length(json_extract(body, '$.result.rows')) > 0
), r AS (
  SELECT request['query_run_id'] AS query_run_id, page,
         unnest(json_extract(body, '$.result.rows[*]')) AS e,
         generate_subscripts(json_extract(body, '$.result.rows[*]'), 1) AS i
  FROM g WHERE page = k
)
SELECT query_run_id, page, i::INTEGER AS row_number, TRY_CAST(e->>'DT' AS TIMESTAMP) AS dt,
       TRY_CAST(e->>'BUYING_VOLUME' AS DOUBLE) AS buying_volume, TRY_CAST(e->>'SELLING_VOLUME' AS DOUBLE) AS selling_volume,
       TRY_CAST(e->>'BUY_ORDERS' AS BIGINT) AS buy_orders, TRY_CAST(e->>'SELL_ORDERS' AS BIGINT) AS sell_orders
FROM r
"""

COIN_MARKETS_SQL = """
WITH c AS (
  SELECT * FROM payloads WHERE source = 'coin_markets' AND status = 200
  QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC, body DESC) = 1
), g AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) AS k FROM c
  WHERE page >= 1 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY' AND json_array_length(body::JSON) > 0
), r AS (
  SELECT request_id, request, page, unnest(json_extract(body, '$[*]')) AS e FROM g WHERE page = k
)
SELECT request_id,
       CASE WHEN request['ids'] IS NOT NULL THEN 'ids' WHEN cardinality(request) = 0 THEN 'all' ELSE 'category' END AS mode,
       page, e->>'id' AS id, e->>'symbol' AS symbol, TRY_CAST(e->>'current_price' AS DOUBLE) AS current_price,
       TRY_CAST(e->>'market_cap' AS DOUBLE) AS market_cap,
       TRY_CAST(e->>'fully_diluted_valuation' AS DOUBLE) AS fully_diluted_valuation,
       TRY_CAST(e->>'total_volume' AS DOUBLE) AS total_volume
FROM r
"""

VAULT_APY_HISTORY_SQL = """
WITH c AS (
  SELECT * FROM payloads WHERE source = 'vault_apy' AND status = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC) = 1
), p AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) - 1 AS k,
         coalesce(TRY_CAST(json_extract_string(body, '$.next_page') AS BIGINT), 0) = 0 AS term
  FROM c WHERE page >= 0
), q AS (
  SELECT *, min(CASE WHEN term THEN page END) OVER (PARTITION BY request_id) AS last_page FROM p WHERE page = k
), r AS (
  SELECT request, page, unnest(json_extract(body, '$.data[*]')) AS e FROM q
  WHERE (last_page IS NULL OR page <= last_page) AND json_type(json_extract(body, '$.data')) = 'ARRAY'
)
SELECT request['network'] AS network, request['address'] AS address, request['interval'] AS interval,
       request['granularity'] AS granularity, page,
       to_timestamp(TRY_CAST(e->>'timestamp' AS BIGINT)) AT TIME ZONE 'UTC' AS timestamp,
       TRY_CAST(e->>'apy' AS DOUBLE) AS apy
FROM r
"""

_MACRO_ROWS = """
WITH c AS (
  SELECT * FROM payloads
  WHERE source = 'macro_series' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.observations')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), o AS (SELECT request_id, request, unnest(json_extract(body, '$.observations[*]')) AS e FROM c),
x AS (
  SELECT request_id, request['series'] AS series, e->>'date' AS date, e->>'value' AS value,
         CASE WHEN regexp_full_match(coalesce(e->>'date', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(e->>'date' AS DATE) END AS d,
         TRY_CAST(request['start_date'] AS DATE) AS lo, TRY_CAST(request['end_date'] AS DATE) AS hi,
         request['start_date'] IS NOT NULL AND request['end_date'] IS NOT NULL AS ranged
  FROM o
), kept AS (SELECT * FROM x WHERE NOT ranged OR coalesce(d BETWEEN lo AND hi, FALSE))
"""

MACRO_OBSERVATIONS_SQL = _MACRO_ROWS + """
SELECT series, date, value FROM kept
"""

MACRO_SERIES_SQL = _MACRO_ROWS + """
SELECT series, CAST(d AS TIMESTAMP) AS date,
       CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(trim(value) AS DOUBLE) END AS value
FROM kept WHERE d IS NOT NULL
"""

COIN_PRICE_DAILY_CLOSE_SQL = """
WITH chosen AS (
  SELECT * FROM payloads
  WHERE source = 'coin_prices' AND status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.prices')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), pairs AS (
  SELECT request['coin'] AS coin, request['quote_currency'] AS quote_currency, fetched_at,
         unnest(json_extract(body, '$.prices[*]')) AS pr FROM chosen
), x AS (
  SELECT coin, quote_currency, fetched_at, make_timestamp(CAST(CAST(pr->>0 AS DOUBLE) AS BIGINT) * 1000) AS ts,
         CAST(pr->>1 AS DOUBLE) AS price FROM pairs
), closes AS (
  SELECT coin, quote_currency, date_trunc('day', ts) AS day, price FROM x
  QUALIFY row_number() OVER (PARTITION BY coin, quote_currency, date_trunc('day', ts)
                             ORDER BY ts DESC, fetched_at DESC, price DESC) = 1
), points AS (
  SELECT coin, quote_currency, date_trunc('day', ts) AS day, count(DISTINCT ts) AS n FROM x GROUP BY 1, 2, 3
)
SELECT c.coin, c.quote_currency, c.day, c.price AS close, p.n AS points
FROM closes c JOIN points p USING (coin, quote_currency, day)
"""

TOKEN_SPOT_PRICE_SQL = """
WITH c AS (
  SELECT * FROM payloads WHERE source = 'spot_price' AND status = 200
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, body DESC) = 1
), m AS (
  SELECT request_id, request, fetched_at,
         CASE WHEN json_valid(body) THEN TRY_CAST(body::JSON AS MAP(VARCHAR, MAP(VARCHAR, DOUBLE))) END AS prices
  FROM c
), q AS (
  SELECT request_id, request['network'] AS network, request['token'] AS token, fetched_at,
         CASE WHEN map_contains(prices, request['token']) THEN prices[request['token']]
              ELSE prices[lower(request['token'])] END AS quotes,
         unnest(list_distinct(list_filter(list_transform(string_split(request['quote_currency'], ','),
                                                          lambda x: lower(trim(x))), lambda x: x <> ''))) AS currency
  FROM m
)
SELECT request_id, network, token, currency, fetched_at AT TIME ZONE 'UTC' AS fetched_at, quotes[currency] AS price
FROM q
"""

MACRO_SERIES_REJECTS_SQL = _MACRO_ROWS + """
SELECT request_id, series, date, value,
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'out_of_range' END AS reason
FROM x WHERE d IS NULL OR NOT (NOT ranged OR coalesce(d BETWEEN lo AND hi, FALSE))
"""
