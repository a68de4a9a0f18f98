"""Hand-worked cases of token values, period prices and open query results."""

import json

import pytest

from ledgerframe import schemas
from ledgerframe.operators import pools, valuation
from ledgerframe.sources import decoders
from tests.builders import frame, payloads, swaps, transfers, ts


def prices(spark, rows):
    return frame(spark, schemas.PRICES_HOURLY, [{"network": "eth", "symbol": "X", **r} for r in rows])


def test_day_without_a_midnight_price_is_valued_at_its_mean(spark):
    held = {"network": "eth", "user_address": "0xp", "contract_address": "0xx", "symbol": "X", "current_bal": 2.0}
    balances = frame(spark, schemas.CURRENT_BALANCES, [{**held, "usd_value_now": 1.0}])
    deltas = frame(spark, schemas.BALANCE_DELTAS, [{**held, "block_timestamp": ts("2024-01-01 05:00:00")}])
    px = prices(spark, [
        {"hour": ts("2024-01-01 01:00:00"), "token_address": "0xx", "price": 10.0},
        {"hour": ts("2024-01-01 02:00:00"), "token_address": "0xx", "price": 14.0},
        {"hour": ts("2024-01-01 02:00:00"), "token_address": "0xother", "price": 900.0},
    ])
    args = (balances, deltas, px, "eth", "0xP", "2024-01-01 00:00:00", "2024-01-01 00:00:00", "d")
    assert pools.pool_tvl(*args).count() == 0
    (row,) = pools.pool_tvl(*args, period_price=True).collect()
    assert (row.symbol, row.tvl, row.total_tvl) == ("X", 24.0, 24.0)


def test_unpriced_transfers_take_the_price_of_their_hour(spark):
    at = {"block_timestamp": ts("2024-01-01 10:59:00"), "contract_address": "0xAB"}
    t = transfers(spark, [
        {"tx_hash": "a", **at}, {"tx_hash": "a", **at}, {"tx_hash": "b", **at}, {"tx_hash": "c", **at, "amount_usd": 5.0},
        {"tx_hash": "d", "block_timestamp": ts("2024-01-01 11:00:00"), "contract_address": "0xab"},
    ])
    units = frame(spark, schemas.TRANSFER_AMOUNTS, [{"tx_hash": h, "event_index": 0, "amount": 3.0} for h in "aacd"])
    px = prices(spark, [{"hour": ts("2024-01-01 10:00:00"), "token_address": "0xab", "price": p} for p in (1.0, 3.0, 3.0, None)])
    got = valuation.unpriced_transfer_values(t, units, px)
    assert {r.tx_hash: (r.amount, r.price, r.amount_usd) for r in got.collect()} == {
        "a": (3.0, 2.0, 6.0), "b": (None, 2.0, None), "d": (3.0, None, None)
    }
    assert got.count() == 3


def test_swaps_price_a_token_by_the_other_side(spark):
    at = {"block_timestamp": ts("2024-01-01 10:30:00"), "token_in": "0xX", "token_out": "0xy"}
    s = swaps(spark, [
        {**at, "ez_dex_swaps_id": "1", "amount_in": 10.0, "amount_out": 4.0},
        {**at, "ez_dex_swaps_id": "1", "amount_in": 10.0, "amount_out": 4.0},
        {**at, "amount_in": 0.0, "amount_out": 4.0},
        {**at, "token_out": "0xx", "amount_in": 1.0, "amount_out": 1.0},
    ])
    px = prices(spark, [{"hour": ts("2024-01-01 10:00:00"), "token_address": "0xY", "price": 5.0}])
    (row,) = valuation.swap_implied_prices(s, px).collect()
    assert (row.token, row.implied_price, row.usd_volume, row.swaps, row.listed_price) == ("0xx", 2.0, 20.0, 1, None)


def test_query_results_keep_fields_of_any_name_and_type(spark):
    rows = [{"DAY": "2024-01-01", "n": 3, "x": None, " o ": {"a": [1]}, "b": True}, {}]
    p = payloads(spark, [
        {"source": "saved_query", "request_id": "r", "request": {"query_num": "7"}, "body": json.dumps({"result": {"rows": rows}})}
    ])
    got = {r.field: (r.type, r.text, r.number) for r in decoders.query_result_fields(p).collect()}
    assert got == {
        "DAY": ("string", "2024-01-01", None), "n": ("number", None, 3.0), "x": ("null", None, None),
        " o ": ("object", '{"a":[1]}', None), "b": ("boolean", "true", None),
    }


def test_newest_market_row_of_each_coin(spark):
    def listing(request_id, day, request, *coins):
        at = {"source": "coin_markets", "request_id": request_id, "request": request, "fetched_at": ts(f"2024-01-0{day} 00:00:00")}
        return {**at, "body": json.dumps([{"id": c, "current_price": p} for c, p in coins])}

    p = payloads(spark, [
        listing("r1", 1, {}, ("a", 1.0), ("b", 2.0)),
        listing("r2", 2, {"category": "k"}, ("a", None)),
        listing("r3", 1, {"category": "k"}, ("a", 9.0), ("c", 3.0)),
    ])

    def found(**chosen):
        return {r.id: r.current_price for r in decoders.coin_market_latest(p, **chosen).collect()}

    assert found() == {"a": None, "b": 2.0, "c": 3.0}
    assert found(ids=["b"]) == {"b": 2.0}
    assert found(ids=[]) == {}
    assert found(category="k") == {"a": None, "c": 3.0}
    with pytest.raises(ValueError):
        found(ids=["a"], category="k")


def test_only_chosen_pools_are_parsed(spark):
    body = json.dumps({"data": [{"timestamp": "2024-01-01T00:00:00Z", "apy": 1.0}]})
    p = payloads(spark, [{"source": "pool_yield", "request_id": x, "request": {"pool": x}, "body": body} for x in "abc"])
    wanted = spark.createDataFrame([("a",), ("c",)], "name string")
    for pools_ in (["a", "c"], wanted):
        assert {r.pool for r in decoders.pool_yield_records(p, pools_).collect()} == {"a", "c"}
