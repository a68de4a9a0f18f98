"""Token metadata out of stored coin documents and the coin directory.

The chain map (``platform, network``) says which provider platform names
stand for which network.  It is a fixed lookup of a handful of rows that does
not grow with the data, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.sources.decoders import COIN_ENTRY, coin_documents
from ledgerframe.sources.payloads import latest, of_source, parsed, typed

DEFAULT_DECIMALS = 6
DEFAULT_USD_PRICE = 1.0


def _mapped(entries: DataFrame, chain_map: DataFrame) -> DataFrame:
    """Entries whose platform key exactly equals a mapped platform, with their network."""
    return entries.join(
        F.broadcast(chain_map.select(F.col("platform").alias("key"), "network")), "key", "inner"
    )


def token_contracts(payloads: DataFrame, chain_map: DataFrame) -> DataFrame:
    """Each coin's contract address on every mapped network.

    The latest document per coin counts.  Platform keys must equal a mapped
    platform exactly (case and hyphens matter).  When two platforms map to one
    network, the later one in the document wins.
    """
    docs = coin_documents(payloads)
    platforms = F.from_json("body", "struct<platforms: map<string, string>>")["platforms"]
    entries = docs.select("coin", F.posexplode(platforms).alias("pos", "key", "value"))
    return (
        _mapped(entries, chain_map)
        .groupBy("coin", "network")
        .agg(F.max_by("value", "pos").alias("contract_address"))
    )


def token_decimals(payloads: DataFrame, chain_map: DataFrame) -> DataFrame:
    """Each coin's token decimals on every mapped network, 6 by default.

    A document without ``detail_platforms`` (absent, null or empty) gives 6 on
    every mapped network.  Otherwise each mapped entry gives its
    ``decimal_place`` (an explicit null stays NULL), or 6 when that key is
    absent; when two platforms map to one network the later one wins.
    """
    docs = coin_documents(payloads)
    details = F.from_json("body", "struct<detail_platforms: map<string, map<string, string>>>")["detail_platforms"]
    docs = docs.select("coin", details.alias("_d"))
    has_details = F.coalesce(F.size("_d") > 0, F.lit(False))

    entries = docs.where(has_details).select("coin", F.posexplode("_d").alias("pos", "key", "value"))
    decimals = F.when(
        F.map_contains_key("value", F.lit("decimal_place")),
        F.try_element_at("value", F.lit("decimal_place")).try_cast("int"),
    ).otherwise(F.lit(DEFAULT_DECIMALS))
    listed = (
        _mapped(entries, chain_map)
        .groupBy("coin", "network")
        .agg(F.max_by(decimals, "pos").alias("decimals"))
    )
    networks = chain_map.select(F.array_sort(F.collect_set("network"))).scalar()
    defaults = docs.where(~has_details).select(
        "coin", F.explode(networks).alias("network"), F.lit(DEFAULT_DECIMALS).alias("decimals")
    )
    return listed.unionByName(defaults)


def token_usd_price(payloads: DataFrame) -> DataFrame:
    """Each coin's current USD price, 1 when the document has none.

    ``market_data.current_price.usd``; when any of those keys is absent the
    price is 1, while an explicit null stays NULL.
    """
    docs = coin_documents(payloads).withColumn("_v", parsed())
    usd = typed(F.col("_v"), "$.market_data.current_price.usd", "variant")
    price = (
        F.when(usd.isNull(), F.lit(DEFAULT_USD_PRICE))
        .when(F.is_variant_null(usd), F.lit(None).cast("double"))
        .otherwise(F.try_variant_get(usd, "$", "double"))
    )
    return docs.select("coin", price.alias("usd_price"))


def coin_list_contracts(payloads: DataFrame, chain_map: DataFrame) -> DataFrame:
    """Every coin's contract address on each mapped network, from the coin directory.

    The latest successful array response per request counts; addresses are
    lower-cased and trimmed, an empty one becomes NULL, and identical rows are
    kept once.
    """
    p = of_source(payloads, "coin_list").withColumn("_v", parsed())
    p = p.withColumn("_items", typed(F.col("_v"), "$", f"array<{COIN_ENTRY}>")).where(F.col("_items").isNotNull())
    chosen = latest(p.select("request_id", "fetched_at", "_items"), ["request_id"], ["fetched_at"])
    coins = chosen.select(F.inline("_items")).where(F.col("platforms").isNotNull())
    entries = coins.select(
        F.col("id").alias("coin"), "symbol", F.explode("platforms").alias("key", "value")
    ).where(F.col("key") != F.lit(""))
    address = F.lower(F.trim(F.col("value")))
    return (
        _mapped(entries, chain_map)
        .select("coin", "symbol", "network", F.when(address != F.lit(""), address).alias("contract_address"))
        .distinct()
    )


# DuckDB statements of the coin document lookups, for testing them.
_COIN_DOCS = """
WITH c AS (
  SELECT request['coin'] AS coin, body FROM payloads
  WHERE source = 'coin_detail' AND status = 200 AND json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY request['coin'] ORDER BY fetched_at DESC, request_id DESC) = 1
)"""

TOKEN_USD_PRICE_SQL = _COIN_DOCS + """
SELECT coin,
       CASE WHEN json_extract(body, '$.market_data.current_price.usd') IS NULL THEN 1.0
            WHEN json_type(json_extract(body, '$.market_data.current_price.usd')) = 'NULL' THEN NULL
            ELSE TRY_CAST(json_extract_string(body, '$.market_data.current_price.usd') AS DOUBLE) END AS usd_price
FROM c
"""

TOKEN_CONTRACTS_SQL = _COIN_DOCS + """
, p AS (
  SELECT coin, TRY_CAST(json_extract(body, '$.platforms') AS MAP(VARCHAR, VARCHAR)) AS pl FROM c
  WHERE json_type(json_extract(body, '$.platforms')) = 'OBJECT'
), k AS (
  SELECT coin, unnest(map_keys(pl)) AS k, unnest(map_values(pl)) AS v, generate_subscripts(map_keys(pl), 1) AS pos
  FROM p
), m AS (SELECT coin, network, v AS contract_address, pos FROM k JOIN chain_map ON platform = k)
SELECT coin, network, contract_address FROM m
QUALIFY row_number() OVER (PARTITION BY coin, network ORDER BY pos DESC) = 1
"""

COIN_LIST_CONTRACTS_SQL = """
WITH c AS (
  SELECT * FROM payloads
  WHERE source = 'coin_list' AND status = 200 AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1
), e AS (SELECT unnest(json_extract(body, '$[*]')) AS e FROM c),
p AS (
  SELECT e->>'id' AS coin, e->>'symbol' AS symbol, TRY_CAST(e->'platforms' AS MAP(VARCHAR, VARCHAR)) AS pl FROM e
  WHERE json_type(e->'platforms') = 'OBJECT'
), k AS (SELECT coin, symbol, unnest(map_keys(pl)) AS k, unnest(map_values(pl)) AS v FROM p)
SELECT DISTINCT coin, symbol, network, nullif(lower(trim(v)), '') AS contract_address
FROM k JOIN chain_map ON platform = k WHERE k <> ''
"""

TOKEN_DECIMALS_SQL = _COIN_DOCS + """
, d AS (
  SELECT coin, CASE WHEN json_type(json_extract(body, '$.detail_platforms')) = 'OBJECT'
                    THEN TRY_CAST(json_extract(body, '$.detail_platforms') AS MAP(VARCHAR, JSON)) END AS dp
  FROM c
), listed AS (
  SELECT coin, unnest(map_keys(dp)) AS k, unnest(map_values(dp)) AS v, generate_subscripts(map_keys(dp), 1) AS pos
  FROM d WHERE cardinality(dp) > 0
), chosen AS (
  SELECT coin, network,
         CASE WHEN json_exists(v, '$.decimal_place') THEN TRY_CAST(json_extract_string(v, '$.decimal_place') AS INTEGER)
              ELSE 6 END AS decimals
  FROM listed JOIN chain_map ON platform = k
  QUALIFY row_number() OVER (PARTITION BY coin, network ORDER BY pos DESC) = 1
)
SELECT coin, network, decimals FROM chosen
UNION ALL
SELECT d.coin, n.network, 6 AS decimals FROM d CROSS JOIN (SELECT DISTINCT network FROM chain_map) n
WHERE coalesce(cardinality(d.dp), 0) = 0
"""
