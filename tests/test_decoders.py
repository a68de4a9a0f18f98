"""Decoders of stored responses: worked cases, faulty bodies and round trips.

Every body below is made up for the test.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.operators import tokens, yields
from ledgerframe.sources import decoders, payloads as plog
from tests.builders import frame, payloads, ts

T0 = ts("2024-01-01 00:00:00")


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _rows_page(n, start=0):
    return json.dumps({"result": {"rows": [{"DT": "2024-01-01 00:00:00.000", "BUYING_VOLUME": float(i),
                                             "SELLING_VOLUME": 1.0, "BUY_ORDERS": i, "SELL_ORDERS": 2,
                                             "EXTRA": "ignored"} for i in range(start, start + n)]}})


def test_warehouse_pages_stop_at_first_empty_page(spark):
    req = {"query_run_id": "run1"}
    p = payloads(spark, [
        dict(source="warehouse_query", request_id="r1", request=req, page=1, body=_rows_page(2), fetched_at=_at(1)),
        dict(source="warehouse_query", request_id="r1", request=req, page=1, body=_rows_page(2), fetched_at=_at(2)),
        dict(source="warehouse_query", request_id="r1", request=req, page=2, status=500, body="<html>", fetched_at=_at(3)),
        dict(source="warehouse_query", request_id="r1", request=req, page=2, body=_rows_page(1, 10), fetched_at=_at(4)),
        dict(source="warehouse_query", request_id="r1", request=req, page=3, body=_rows_page(0), fetched_at=_at(5)),
        dict(source="warehouse_query", request_id="r1", request=req, page=4, body=_rows_page(5), fetched_at=_at(6)),
        # A request whose page 2 is missing stops after page 1.
        dict(source="warehouse_query", request_id="r2", request={"query_run_id": "run2"}, page=1, body=_rows_page(1)),
        dict(source="warehouse_query", request_id="r2", request={"query_run_id": "run2"}, page=3, body=_rows_page(1)),
    ])
    out = decoders.query_result_rows(p).collect()
    got = sorted((r.query_run_id, r.page, r.row_number, r.buy_orders) for r in out)
    assert got == [("run1", 1, 1, 0), ("run1", 1, 2, 1), ("run1", 2, 1, 10), ("run2", 1, 1, 0)]
    assert all(r.dt == T0 for r in out)


def test_vault_pages_follow_next_page(spark):
    req = {"network": "base", "address": "0xv", "interval": "1day", "granularity": "1"}
    body = lambda n, nxt: json.dumps({"data": [{"timestamp": 1704067200 + i, "apy": 1.5} for i in range(n)], **nxt})
    p = payloads(spark, [
        dict(source="vault_apy", request_id="v", request=req, page=0, body=body(2, {"next_page": 1})),
        dict(source="vault_apy", request_id="v", request=req, page=1, body=body(1, {"next_page": None})),
        dict(source="vault_apy", request_id="v", request=req, page=2, body=body(7, {"next_page": 3})),
        dict(source="vault_apy", request_id="w", request=req, page=0, body=body(1, {"next_page": 1})),
        dict(source="vault_apy", request_id="w", request=req, page=1, body='{"data": [', fetched_at=_at(5)),
    ])
    out = decoders.vault_apy_history(p)
    assert out.count() == 4
    assert out.where(F.col("page") == 2).count() == 0
    assert out.first().timestamp.year == 2024


def test_market_pages_count_until_empty(spark):
    page = lambda n: json.dumps([{"id": f"c{i}", "symbol": "s", "current_price": 1.0, "extra": 1} for i in range(n)])
    p = payloads(spark, [
        dict(source="coin_markets", request_id="m", request={}, page=1, body=page(2)),
        dict(source="coin_markets", request_id="m", request={}, page=2, body=page(1)),
        dict(source="coin_markets", request_id="m", request={}, page=3, body=page(0)),
        dict(source="coin_markets", request_id="m", request={}, page=4, body=page(5)),
        dict(source="coin_markets", request_id="n", request={"category": "defi"}, page=1, status=429, body="{}"),
        dict(source="coin_markets", request_id="n", request={"category": "defi"}, page=1, body=page(1), fetched_at=_at(9)),
    ])
    out = decoders.coin_markets(p).collect()
    assert sorted((r.request_id, r.mode, r.page) for r in out) == [("m", "all", 1), ("m", "all", 1), ("m", "all", 2), ("n", "category", 1)]
    pages = {(r.request_id, r.page): (r.elements, r.request_elements) for r in plog.concat_pages(p).collect()}
    assert pages == {("m", 1): (2, 3), ("m", 2): (1, 3), ("n", 1): (1, 1)}


def test_coin_prices_millisecond_pairs(spark):
    p = payloads(spark, [
        dict(source="coin_prices", request_id="c", request={"coin": "x", "quote_currency": "usd"},
             body=json.dumps({"prices": [[1704067200123, 42.5]], "market_caps": [[1, 2]]})),
    ])
    (r,) = decoders.coin_price_history(p).collect()
    assert r.timestamp == dt.datetime(2024, 1, 1, 0, 0, 0, 123000) and r.price == 42.5


def test_macro_range_and_lenient_values(spark):
    obs = [{"date": "2024-01-01", "value": "4.5"}, {"date": "2024-01-02", "value": "."},
           {"date": "2024-01-03", "value": ""}, {"date": "2024-02-30", "value": "1"},
           {"date": "2024-01-04", "value": "NaN"}, {"date": "2024-01-05", "value": "1d"}]
    p = payloads(spark, [
        dict(source="macro_series", request_id="a", request={"series": "A", "start_date": "2024-01-02"},
             body=json.dumps({"observations": obs})),
        dict(source="macro_series", request_id="b", request={"series": "B", "start_date": "2024-01-02", "end_date": "2024-01-03"},
             body=json.dumps({"observations": obs})),
    ])
    raw = decoders.macro_observations(p)
    assert raw.where("series = 'A'").count() == 6
    assert sorted(r.date for r in raw.where("series = 'B'").collect()) == ["2024-01-02", "2024-01-03"]
    typed = {r.date.day: r.value for r in decoders.macro_series(p).where("series = 'A'").collect()}
    assert typed == {1: 4.5, 2: None, 3: None, 4: None, 5: None}
    rej = decoders.macro_series_rejects(p).where("series = 'A'").collect()
    assert [(r.date, r.reason) for r in rej] == [("2024-02-30", "bad_date")]


def test_rejects_reasons(spark):
    p = payloads(spark, [
        dict(source="pool_yield", request_id="a", status=429, body='{"status": {"error_code": 429}}'),
        dict(source="pool_yield", request_id="b", body='{"data": [{"timest'),
        dict(source="warehouse_query", request_id="c", body='{"error": {"message": "not yet completed"}}'),
        dict(source="pool_yield", request_id="d", body='{"status": "error"}'),
        dict(source="spot_price", request_id="e", body="{}"),
        dict(source="pool_yield", request_id="f", body='{"data": []}'),
    ])
    got = {r.request_id: r.reason for r in plog.rejects(p).collect()}
    assert got == {"a": "status", "b": "unparseable", "c": "error", "d": "missing_key", "e": "empty"}


def test_latest_attempt_per_page(spark):
    p = payloads(spark, [
        dict(source="pool_yield", request_id="a", status=429, body="x", fetched_at=_at(1)),
        dict(source="pool_yield", request_id="a", body="first", fetched_at=_at(2)),
        dict(source="pool_yield", request_id="a", body="second", fetched_at=_at(3)),
        dict(source="pool_yield", request_id="a", status=500, body="late failure", fetched_at=_at(4)),
        dict(source="pool_yield", request_id="b", status=500, body="only failure"),
    ])
    (r,) = plog.latest_attempts(p).collect()
    assert (r.request_id, r.body, r.attempts) == ("a", "second", 4)


def test_pool_yield_request_pool_overrides_record(spark):
    body = json.dumps({"data": [{"timestamp": "2024-01-05T00:00:00.000Z", "apy": 1.0, "tvlUsd": 5, "pool": "other"},
                                {"timestamp": "not a time", "apy": None}]})
    p = payloads(spark, [
        dict(source="pool_yield", request_id="y", request={"pool": "p1"}, body=body, fetched_at=_at(1)),
        dict(source="pool_yield", request_id="y", request={"pool": "p1"}, body=body[:30], fetched_at=_at(2)),
    ])
    out = sorted(decoders.pool_yield_history(p).collect(), key=lambda r: r.timestamp is None)
    assert [(r.pool, r.timestamp, r.apy, r.tvlUsd) for r in out] == [
        ("p1", ts("2024-01-05 00:00:00"), 1.0, 5.0), ("p1", None, None, None)]
    assert [tuple(r) for r in yields.filter_pools(p, "p1").collect()] == [(ts("2024-01-05 00:00:00"), 1.0), (None, None)]


def test_spot_price_lookup_and_currencies(spark):
    p = payloads(spark, [
        dict(source="spot_price", request_id="a", request={"network": "eth", "token": "0xAB", "quote_currency": "USD, eur"},
             body=json.dumps({"0xab": {"usd": 2.0, "eur": 1.5}})),
        dict(source="spot_price", request_id="b", request={"network": "eth", "token": "0xcd", "quote_currency": "usd"}, body="{}"),
        dict(source="spot_price", request_id="c", request={"network": "eth", "token": "0xef", "quote_currency": "usd"}, body='{"0xef": {"us'),
    ])
    got = sorted((r.request_id, r.currency, r.price) for r in decoders.token_spot_price(p).collect())
    assert got == [("a", "eur", 1.5), ("a", "usd", 2.0), ("b", "usd", None), ("c", "usd", None)]


def test_pool_screen_threshold_and_order(spark):
    data = [
        {"pool": "p1", "stablecoin": True, "volumeUsd7d": 1_000_000.0, "apyPct7D": 9.0},
        {"pool": "p2", "stablecoin": True, "volumeUsd7d": 2_000_000.0, "apyPct7D": None},
        {"pool": "p3", "stablecoin": True, "volumeUsd7d": 2_000_000.0, "apyPct7D": 1.0},
        {"pool": "p0", "stablecoin": True, "volumeUsd7d": 2_000_000.0, "apyPct7D": 1.0},
        {"pool": "p4", "stablecoin": False, "volumeUsd7d": 9_000_000.0, "apyPct7D": 50.0},
    ]
    p = payloads(spark, [dict(source="pool_snapshot", request_id="s", body=json.dumps({"data": data}))])
    got = [(r.rank, r.pool) for r in yields.pool_screen(p, k=5).orderBy("rank").collect()]
    assert got == [(1, "p0"), (2, "p3"), (3, "p2")]


def test_coin_documents_decimals_contracts_and_price(spark):
    cm = frame(spark, schemas.CHAIN_MAP, [
        dict(platform="ethereum", network="ethereum"), dict(platform="optimistic-ethereum", network="optimism"),
        dict(platform="optimism", network="optimism"),
    ])
    doc = {"platforms": {"ethereum": "0xE", "optimistic-ethereum": "0xO1", "optimism": "0xO2", "solana": "0xS"},
           "detail_platforms": {"ethereum": {"decimal_place": 18}, "optimistic-ethereum": {"contract_address": "0xO1"},
                                "optimism": {"decimal_place": None}},
           "market_data": {"current_price": {"usd": None}}}
    p = payloads(spark, [
        dict(source="coin_detail", request_id="1", request={"coin": "a"}, body=json.dumps(doc)),
        dict(source="coin_detail", request_id="2", request={"coin": "b"}, body=json.dumps({"detail_platforms": {}})),
        dict(source="coin_detail", request_id="3", request={"coin": "c"}, body=json.dumps({"market_data": {"current_price": {"usd": 2.5}}})),
    ])
    contracts = sorted(tuple(r) for r in tokens.token_contracts(p, cm).collect())
    assert contracts == [("a", "ethereum", "0xE"), ("a", "optimism", "0xO2")]
    decimals = sorted(tuple(r) for r in tokens.token_decimals(p, cm).collect())
    assert ("a", "ethereum", 18) in decimals and ("a", "optimism", None) in decimals
    assert ("b", "ethereum", 6) in decimals and ("b", "optimism", 6) in decimals
    assert not [d for d in decimals if d[0] == "c" and d[2] != 6]
    prices = {r.coin: r.usd_price for r in tokens.token_usd_price(p).collect()}
    assert prices == {"a": None, "b": 1.0, "c": 2.5}


def test_round_trip_pool_snapshot(spark):
    """Rows encoded as pages with to_json decode back to the same rows."""
    rows = [("p%d" % i, "Ethereum", "proto", "A-B", i % 2 == 0, 1e6 * i, 0.5 * i, 2.0, 10.0 * i) for i in range(50)]
    cols = ["pool", "chain", "project", "symbol", "stablecoin", "volumeUsd7d", "apyPct7D", "apy", "tvlUsd"]
    src = spark.createDataFrame(rows, cols).withColumn("page", (F.col("tvlUsd") / 100).cast("int"))
    bodies = src.groupBy("page").agg(F.to_json(F.struct(F.collect_list(F.struct(*cols)).alias("data"))).alias("body"))
    p = bodies.select(
        F.lit("pool_snapshot").alias("source"), F.concat(F.lit("r"), F.col("page").cast("string")).alias("request_id"),
        F.create_map().cast("map<string,string>").alias("request"), F.col("page").cast("int").alias("page"),
        F.lit(200).alias("status"), F.lit(T0).alias("fetched_at"), "body",
    )
    back = decoders.pool_snapshot(p).select(*cols)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_faulty_bodies(spark):
    from pyspark.sql import functions as F

    from ledgerframe.sources.payloads import parsed

    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    bodies = ['{"a":1} x', '{"a":1,"a":2}', '[1]', '{"a":', ' {"a":1} \n']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(parsed().isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [False, True, True, False, True]


def test_spot_price_beside_text(spark):
    row = dict(source="spot_price", request_id="r", request={"token": "0xab", "quote_currency": "usd"}, body='{"0xab":{"note":"x","usd":2.0}}')
    assert decoders.token_spot_price(payloads(spark, [row])).first().price == 2.0


def test_short_price_pair(spark):
    row = dict(source="coin_prices", request_id="r", request={"coin": "c", "quote_currency": "usd"}, body='{"prices":[[1000],[2000,3.0]]}')
    assert sorted(r.price or 0 for r in decoders.coin_price_history(payloads(spark, [row])).collect()) == [0, 3.0]
