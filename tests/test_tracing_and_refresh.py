"""Traced funds, candles, risk and refreshed daily tables, also against plain Python versions. Rows built here are made up for the tests."""

from collections import defaultdict

import pytest

from ledgerframe.operators import dex, prices, tracing
from ledgerframe.plans import jobs
from ledgerframe.schemas import PRICES_HOURLY
from ledgerframe.sources.snapshots import versions
from tests.builders import frame, swaps, transfers, ts
from tests.conftest import data_dir
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows


def plain_trace(rows, wallet, start, stop=()):
    """(address, reached_at, senders, received_usd) for rows of key, time, sender, receiver and USD value."""
    reached, changed = {wallet: start}, True

    def carrying():
        for key, time, sender, receiver, usd in rows:
            if sender != receiver and sender in reached and reached[sender] <= time and (sender == wallet or sender not in stop):
                yield key, time, sender, receiver, usd

    while changed:
        changed = False
        for _, time, _, receiver, _ in carrying():
            if receiver not in reached or time < reached[receiver]:
                reached[receiver], changed = time, True
    senders, usd = defaultdict(set), defaultdict(dict)
    for key, _, sender, receiver, value in carrying():
        senders[receiver].add(sender)
        usd[receiver][key] = value or 0.0
    return [(a, t, len(senders[a]), float(sum(usd[a].values()))) for a, t in reached.items() if a != wallet]


def test_funds_flow_forward_in_time(spark):
    hops = [
        ("0xA", "0xB", "01", 5.0), ("0xw", "0xa", "02", 10.0), ("0xa", "0xB", "03", None), ("0xa", "0xb", "04", 2.0),
        ("0xb", "0xx", "04", 1.0), ("0xx", "0xc", "05", 9.0), ("0xb", "0xw", "06", 9.0), ("0xb", "0xb", "06", 3.0), ("0xq", "0xa", "07", 4.0),
    ]
    rows = [
        dict(from_address=a, to_address=b, block_timestamp=ts(f"2024-01-{day} 00:00:00"), amount_usd=usd, tx_hash=f"0x{i}", contract_address="0xt")
        for i, (a, b, day, usd) in enumerate(hops)
    ]
    got = tracing.funds_trace(transfers(spark, rows + rows[:4]), "eth", "0xW", "2024-01-01 00:00:00", stop=["0xX", "0xw"])
    at = lambda day: ts(f"2024-01-{day} 00:00:00")
    assert_same_bag(spark_rows(got), [("0xa", at("02"), 1, 10.0), ("0xb", at("03"), 1, 2.0), ("0xx", at("04"), 1, 1.0)])
    assert tracing.funds_trace(transfers(spark, rows), "eth", "0xnobody", "2024-01-01 00:00:00").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_funds_of_stored_transfers(spark, scale):
    rows = duckdb_rows(data_dir(scale), f"""
        SELECT (tx_hash, event_index)::VARCHAR, block_timestamp::TIMESTAMP, lower(from_address), lower(to_address), amount_usd
        FROM token_transfers WHERE network = '{jobs.NETWORK}' AND from_address IS NOT NULL AND to_address IS NOT NULL
    """)
    got = spark_rows(jobs.funds_trace(spark, data_dir(scale)))
    assert len(got) > 10
    assert_same_bag(got, plain_trace(rows, jobs.WALLET, ts(jobs.START)))


def test_candles_price_both_directions_alike(spark):
    at = lambda minute: ts(f"2024-01-01 00:{minute:02}:00")
    rows = [
        dict(token_in="0xA", token_out="0xb", amount_in=10.0, amount_out=5.0, block_timestamp=at(1)),
        dict(token_in="0xB", token_out="0xa", amount_in=8.0, amount_out=4.0, block_timestamp=at(3)),
        dict(token_in="0xb", token_out="0xa", amount_in=1.0, amount_out=1.0, block_timestamp=at(3)),
        dict(token_in="0xa", token_out="0xA", amount_in=1.0, amount_out=9.0, block_timestamp=at(4)),
        dict(token_in="0xa", token_out="0xb", amount_in=0.0, amount_out=9.0, block_timestamp=at(4)),
        dict(token_in="0xa", token_out="0xb", amount_in=None, amount_out=9.0, block_timestamp=at(4)),
    ]
    rows = [dict(r, ez_dex_swaps_id=f"s{i}") for i, r in enumerate(rows)]
    got = spark_rows(dex.pair_candles(swaps(spark, rows + rows[:2])))
    assert_same_bag(got, [("eth", "0xa", "0xb", at(0), 0.5, 2.0, 0.5, 1.0, 15.0, 14.0, 3)])
    with pytest.raises(ValueError):
        dex.pair_candles(swaps(spark, rows), "x")


def test_risk_of_short_flat_and_broken_series(spark):
    series = {"0xm": {1: 1.0, 2: 2.0, 3: 1.0}, "0xflat": {1: 5.0, 2: 5.0, 3: 5.0}, "0xgap": {1: 4.0, 3: 1.0}, "0xDouble": {1: 1.0, 2: 3.0, 3: 0.0, 4: 7.0}}
    rows = [
        dict(network="eth", token_address=token, hour=ts(f"2024-01-{day:02} 05:00:00"), price=price)
        for token, closes in series.items() for day, price in closes.items()
    ]
    rows.append(dict(network="eth", token_address="0xM", hour=ts("2024-01-02 04:00:00"), price=50.0))
    got = {r.token: tuple(r)[2:] for r in prices.token_risk_metrics(frame(spark, PRICES_HOURLY, rows + rows), "eth", "0xM").collect()}
    assert got["0xm"] == pytest.approx((2, 1.125**0.5, 0.5, 1.0, 1.0))
    assert got["0xflat"] == (2, 0.0, 0.0, 0.0, None)
    assert got["0xgap"] == (0, None, 0.75, None, None)
    assert got["0xdouble"] == (1, None, 0.0, None, None)


def test_refresh_writes_only_touched_days(spark, scratch):
    tables, root = data_dir("sf0.01"), f"{scratch}/daily"
    first = jobs.token_metrics_refresh(spark, tables, output=root)
    start, late = [spark.read.parquet(v) for v in versions(spark, root)]
    assert 0 < late.select("day").distinct().count() < start.select("day").distinct().count()
    assert first.where("refreshed").count() == late.count()
    whole = spark_rows(jobs.token_daily_metrics(spark, tables))
    assert_same_bag(spark_rows(first.drop("refreshed")), whole)

    again = jobs.token_metrics_refresh(spark, tables, output=root, loaded_until="2025-01-01 00:00:00")
    assert again.where("refreshed").count() == 0
    assert_same_bag(spark_rows(again.drop("refreshed")), whole)
