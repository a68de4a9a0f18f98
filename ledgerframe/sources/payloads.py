"""The response log: one row per stored provider response.

``payloads(source, request_id, request, page, status, fetched_at, body)`` holds
every attempt of every page of every call.  ``request_id`` groups the pages
and attempts of one call and ``request`` holds its arguments.  This module
picks the attempt that counts, lists unusable responses, and applies each
source's page-stopping rule.  Bodies are parsed once, on the executors, with
``try_parse_json``; a body that does not parse gives NULL instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# JSON path of the list each source delivers its records in ("$" is the body itself).
CONTAINERS = {
    "warehouse_query": "$.result.rows",
    "pool_snapshot": "$.data",
    "pool_yield": "$.data",
    "coin_prices": "$.prices",
    "vault_apy": "$.data",
    "macro_series": "$.observations",
    "saved_query": "$.result.rows",
    "coin_markets": "$",
    "coin_list": "$",
    "asset_platforms": "$",
}

# First page number of each paged source.
FIRST_PAGE = {"warehouse_query": 1, "coin_markets": 1, "vault_apy": 0}

OK = 200
LARGE = 16 << 20  # bytes from which a valid body may be more than a variant holds


def parsed(col: str = "body") -> Column:
    """The body as a variant, NULL when it is not valid JSON.

    The parser stops behind the first value, so text after an object or array
    is told by the last character.
    """
    text = F.btrim(F.col(col), F.lit(" \t\r\n"))
    first, last = F.left(text, F.lit(1)), F.right(text, F.lit(1))
    whole = F.when(first == "{", last == "}").when(first == "[", last == "]").otherwise(True)
    return F.when(whole, F.try_parse_json(F.col(col)))


def typed(v: Column, path: str, type_ddl: str) -> Column:
    """``try_variant_get`` with a path and a Spark type; NULL when absent or of another shape."""
    return F.try_variant_get(v, path, type_ddl)


def latest(df: DataFrame, keys, order) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Planned as a ``max_by`` aggregation, whose partial step keeps a single
    candidate per key and task before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_col = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), order_col).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in rest])
    )


def of_source(payloads: DataFrame, source: str, ok_only: bool = True) -> DataFrame:
    p = payloads.where(F.col("source") == F.lit(source))
    return p.where(F.col("status") == F.lit(OK)) if ok_only else p


def latest_attempts(payloads: DataFrame) -> DataFrame:
    """The response that counts for each (request_id, page): its latest status-200 attempt.

    Ties on ``fetched_at`` go to the greatest body text, then the greatest
    source name, so the choice never depends on row order.  ``attempts`` counts
    every stored attempt of the page, whatever its status.  Pages whose
    attempts all failed give no row.
    """
    ok = F.col("status") == F.lit(OK)
    winner = F.max_by(
        F.struct("source", "request", "fetched_at", "body"),
        F.when(ok, F.struct("fetched_at", "body", "source")),
    )
    return (
        payloads.groupBy("request_id", "page")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("_ok"), winner.alias("_w"))
        .where(F.col("_ok") > 0)
        .select(
            F.col("_w.source").alias("source"),
            "request_id",
            F.col("_w.request").alias("request"),
            "page",
            F.col("_w.fetched_at").alias("fetched_at"),
            "attempts",
            F.col("_w.body").alias("body"),
        )
    )


def _container_missing(v: Column, source: Column) -> Column:
    """Whether the source's list is absent or null; False for sources whose body is the list."""
    paths = {source: path for source, path in CONTAINERS.items() if path != "$"}
    missing = F.lit(False)
    for path in sorted(set(paths.values())):
        got = typed(v, path, "variant")
        of_path = source.isin([name for name in paths if paths[name] == path])
        missing = F.when(of_path, got.isNull() | F.is_variant_null(got)).otherwise(missing)
    return missing


def rejects(payloads: DataFrame) -> DataFrame:
    """Every stored response that yields no data, with the reason.

    Reasons, in order: ``status`` (not 200), ``too_large`` (valid JSON, but more
    than a variant holds, 128 MB), ``unparseable`` (not valid JSON), ``error``
    (the body carries an ``error`` object), ``missing_key`` (the source's
    container is absent or null) and ``empty`` (a ``{}`` spot price).  An empty
    array is not a reject.
    """
    src = F.col("source")
    too_large = (F.octet_length("body") >= F.lit(LARGE)) & F.get_json_object("body", "$").isNotNull()

    def reason(v: Column) -> Column:
        error_obj = typed(v, "$.error", "map<string,variant>").isNotNull()
        empty_obj = (src == F.lit("spot_price")) & (F.size(typed(v, "$", "map<string,variant>")) == 0)
        return (
            F.when(F.col("status") != F.lit(OK), F.lit("status"))
            .when(v.isNull() & too_large, F.lit("too_large"))
            .when(v.isNull(), F.lit("unparseable"))
            .when(error_obj, F.lit("error"))
            .when(_container_missing(v, src), F.lit("missing_key"))
            .when(empty_obj, F.lit("empty"))
        )

    # An array of one body hands it to all conditions, so it is parsed once.
    reasons = F.array_compact(F.transform(F.array(parsed()), reason))
    return payloads.select("source", "request_id", "page", "status", "fetched_at", F.explode(reasons).alias("reason"))


def contiguous_pages(pages: DataFrame, first, terminal: str | None = None) -> DataFrame:
    """Pages that form each request's result under a stop-at-first-gap rule.

    ``pages`` has one row per usable page (``request_id``, ``page`` and
    optionally a boolean ``terminal`` column).  Pages count from ``first`` (a
    number, or the name of a column holding each request's first page) up
    to, but excluding, the first page number that is absent; with
    ``terminal``, counting also stops after the first terminal page.  Until a
    page is absent, a page's number tells its place among the request's pages.
    """
    first_col = F.col(first) if isinstance(first, str) else F.lit(first)
    in_turn = Window.partitionBy("request_id").orderBy("page")
    counted = pages.where(F.col("page") >= first_col).withColumn("_place", F.row_number().over(in_turn) - 1 + first_col)
    keep = F.col("page") == F.col("_place")
    if terminal:
        before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
        counted = counted.withColumn("_over", F.coalesce(F.bool_or(terminal).over(before), F.lit(False)))
        keep = keep & ~F.col("_over")
    return counted.where(keep).drop("_place", "_over")


def concat_pages(payloads: DataFrame) -> DataFrame:
    """Which pages form each paged request's result, with element counts.

    Over the latest successful attempt of each page: warehouse results and
    market listings count from page 1 up to the first empty or missing page
    (empty: does not parse, lacks its list, or the list is empty); vault
    histories count from page 0, include a page whose ``next_page`` is absent,
    null or 0 and stop after it, and stop before a missing or unparseable page.
    All three sources go through one pass, with each source's first page and
    stopping flags as columns.
    """
    la = latest_attempts(payloads.where(F.col("source").isin(list(FIRST_PAGE))))
    src = F.col("source")
    vault = src == F.lit("vault_apy")
    first = F.when(vault, F.lit(FIRST_PAGE["vault_apy"])).otherwise(F.lit(FIRST_PAGE["warehouse_query"]))

    def facts(v: Column) -> Column:
        items = None
        for source in FIRST_PAGE:
            got = typed(v, CONTAINERS[source], "array<variant>")
            items = F.when(src == F.lit(source), got) if items is None else items.when(src == F.lit(source), got)
        elements, nxt = F.coalesce(F.size(items), F.lit(0)).cast("bigint"), typed(v, "$.next_page", "bigint")
        return F.struct(
            elements.alias("elements"),
            F.when(vault, v.isNotNull()).otherwise(elements > 0).alias("_usable"),
            (vault & (nxt.isNull() | (nxt == F.lit(0)))).alias("_terminal"),
        )

    # An array of one body hands it to all facts, so it is parsed once.
    pages = la.select("source", "request_id", "page", first.alias("_first"), F.inline(F.transform(F.array(parsed()), facts)))
    counted = contiguous_pages(pages.where("_usable"), "_first", terminal="_terminal")
    total = F.sum("elements").over(Window.partitionBy("request_id"))
    return counted.select("source", "request_id", "page", "elements", total.alias("request_elements"))


# DuckDB statements of the response-log checks, for testing them.
PAYLOAD_REJECTS_SQL = """
WITH x AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM payloads
), r AS (
  SELECT source, request_id, page, status, fetched_at,
    CASE
      WHEN status <> 200 THEN 'status'
      WHEN doc IS NULL THEN 'unparseable'
      WHEN coalesce(json_type(json_extract(doc, '$.error')), '') = 'OBJECT' THEN 'error'
      WHEN source IN ('warehouse_query', 'saved_query')
           AND coalesce(json_type(json_extract(doc, '$.result.rows')), 'NULL') = 'NULL' THEN 'missing_key'
      WHEN source IN ('pool_snapshot', 'pool_yield', 'vault_apy')
           AND coalesce(json_type(json_extract(doc, '$.data')), 'NULL') = 'NULL' THEN 'missing_key'
      WHEN source = 'coin_prices' AND coalesce(json_type(json_extract(doc, '$.prices')), 'NULL') = 'NULL' THEN 'missing_key'
      WHEN source = 'macro_series'
           AND coalesce(json_type(json_extract(doc, '$.observations')), 'NULL') = 'NULL' THEN 'missing_key'
      WHEN source = 'spot_price' AND json_type(doc::JSON) = 'OBJECT' AND len(json_keys(doc::JSON)) = 0 THEN 'empty'
    END AS reason
  FROM x
)
SELECT source, request_id, page, status, fetched_at AT TIME ZONE 'UTC' AS fetched_at, reason FROM r
WHERE reason IS NOT NULL
"""

CONCAT_PAGES_SQL = """
WITH la AS (
  SELECT * FROM payloads
  WHERE source IN ('warehouse_query', 'coin_markets', 'vault_apy') AND status = 200
  QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC, body DESC, source DESC) = 1
), x AS (
  SELECT source, request_id, page, CASE WHEN json_valid(body) THEN body END AS doc,
         CASE WHEN source = 'vault_apy' THEN 0 ELSE 1 END AS first_page
  FROM la
), y AS (
  SELECT *,
    coalesce(CASE
      WHEN source = 'warehouse_query' AND json_type(json_extract(doc, '$.result.rows')) = 'ARRAY'
        THEN json_array_length(json_extract(doc, '$.result.rows'))
      WHEN source = 'coin_markets' AND json_type(json_extract(doc, '$')) = 'ARRAY'
        THEN json_array_length(json_extract(doc, '$'))
      WHEN source = 'vault_apy' AND json_type(json_extract(doc, '$.data')) = 'ARRAY'
        THEN json_array_length(json_extract(doc, '$.data'))
    END, 0) AS elements,
    source = 'vault_apy' AND coalesce(TRY_CAST(json_extract_string(doc, '$.next_page') AS BIGINT), 0) = 0 AS term
  FROM x
), u AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page) - 1 + first_page AS k FROM y
  WHERE page >= first_page AND CASE WHEN source = 'vault_apy' THEN doc IS NOT NULL ELSE elements > 0 END
), v AS (
  SELECT *, min(CASE WHEN term THEN page END) OVER (PARTITION BY request_id) AS last_page FROM u WHERE page = k
), w AS (SELECT * FROM v WHERE last_page IS NULL OR page <= last_page)
SELECT source, request_id, page, elements::BIGINT AS elements,
       sum(elements) OVER (PARTITION BY request_id)::BIGINT AS request_elements
FROM w
"""
