"""Lots, sessions, transfer sizes and caller-named series against plain Python versions. All rows are made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from ledgerframe.operators import conduct, prices, valuation, yields
from ledgerframe.plans import ingest, jobs, upsert
from ledgerframe.schemas import PRICES_HOURLY, TRANSFER_AMOUNTS
from ledgerframe.sources import decoders, series
from ledgerframe.sources.payloads import concat_pages, rejects
from tests.builders import frame, payloads, swaps, transfers, ts
from tests.conftest import data_dir
from tests.helpers import assert_same_bag, duckdb_rows


def plain_cost_basis(rows):
    """(tx_hash, event_index) to covered amount and cost, for rows of key, time, token, sender, receiver, amount and USD value."""
    lots, out = defaultdict(list), {}
    for (tx, index), time, token, sender, receiver, amount, usd in sorted(rows, key=lambda r: (r[1], r[0])):
        left, covered, cost = amount, 0.0, 0.0
        mine = lots[sender, token]
        while mine and left > 0:
            part = min(left, mine[0][0])
            if mine[0][1] is not None:
                covered, cost = covered + part, cost + part * mine[0][1]
            left -= part
            mine[0][0] -= part
            if mine[0][0] <= 1e-12:
                mine.pop(0)
        lots[receiver, token].append([amount, None if usd is None else usd / amount])
        out[tx, index] = covered, cost
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cost_basis_of_stored_tables(spark, scale):
    rows = duckdb_rows(data_dir(scale), """
        SELECT t.tx_hash, t.event_index, any_value(t.block_timestamp::TIMESTAMP), any_value(t.network || lower(contract_address)), any_value(lower(from_address)),
               any_value(lower(to_address)), max(amount), any_value(amount_usd)
        FROM token_transfers t JOIN transfer_amounts a ON t.tx_hash = a.tx_hash AND t.event_index = a.event_index
        WHERE amount > 0 AND lower(from_address) <> lower(to_address) GROUP BY 1, 2""")
    want = plain_cost_basis([((r[0], r[1]), *r[2:]) for r in rows])
    got = jobs.wallet_cost_basis(spark, data_dir(scale)).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.covered_amount, r.cost_usd) == pytest.approx(want[r.tx_hash, r.event_index], rel=1e-6, abs=1e-5)


def test_sessions_end_at_pauses(spark):
    times = ["2024-01-01 10:00:00", "2024-01-01 10:29:00", "2024-01-01 10:59:00", "2024-01-01 23:50:00", "2024-01-02 00:10:00", "2024-01-02 00:39:59", "2024-01-04 00:00:00"]
    rows = [dict(origin_from_address="0xW", contract_address=token, block_timestamp=ts(t), tx_hash=t) for t in times for token in ("0xa", "0xA")]
    got = {(str(r.session_start)[8:16], str(r.session_end)[8:16], r.transactions, r.tokens) for r in conduct.wallet_sessions(transfers(spark, rows)).collect()}
    assert got == {("01 10:00", "01 10:29", 2, 1), ("01 10:59", "01 10:59", 1, 1), ("01 23:50", "02 00:39", 3, 1), ("04 00:00", "04 00:00", 1, 1)}
    # A pause longer than a day.
    assert conduct.wallet_sessions(transfers(spark, rows), 3000).count() == 1


def test_swaps_back_within_minutes(spark):
    at = lambda minute: ts("2024-01-01 00:59:00") + dt.timedelta(minutes=minute)
    rows = [("a", "0xx", "0xy", 0), ("b", "0xY", "0xx", 0), ("c", "0xy", "0xx", 60), ("d", "0xy", "0xx", 61), ("e", "0xx", "0xx", 1), ("f", "0xy", "0xz", 1)]
    rows = [dict(ez_dex_swaps_id=i, tx_hash=i, token_in=sold, token_out=bought, block_timestamp=at(m)) for i, sold, bought, m in rows]
    sent = [dict(tx_hash=r["tx_hash"], origin_from_address="0xS", contract_address="0xx", block_timestamp=r["block_timestamp"]) for r in rows]
    pairs = lambda minutes: {(r.first_id, r.second_id) for r in conduct.round_trip_swaps(swaps(spark, rows + rows), transfers(spark, sent), minutes).collect()}
    assert pairs(60) == {("a", "b"), ("a", "c")} and pairs(0) == {("a", "b")} and pairs(61) == {("a", "b"), ("a", "c"), ("a", "d")}


def test_price_outliers_by_time(spark):
    def outliers(hours):
        rows = [dict(hour=ts("2024-01-01 00:00:00") + dt.timedelta(hours=h), token_address="0xT", price=float(p), network="eth") for h, p in hours]
        return [(r.price, r.median_price, r.spread, r.prices, r.outlier) for r in prices.price_outliers(frame(spark, PRICES_HOURLY, rows)).orderBy("hour").collect()]

    assert outliers(zip(range(5), [1, 2, 3, 4, 90]))[-1] == (90.0, 3.0, 1.0, 5, True)
    assert outliers([(0, 1), (12, 2), (13, 9)]) == [(1.0, 1.5, 0.5, 2, False), (2.0, 2.0, 1.0, 3, False), (9.0, 5.5, 3.5, 2, False)]


def test_merged_transfer_sizes_are_near_the_exact_ones(spark):
    rng = random.Random(2)
    start = ts("2024-01-01 00:00:00")
    sizes = [rng.choice([5.0, rng.lognormvariate(3, 2)]) for _ in range(20_000)]
    rows = [dict(tx_hash=str(i), contract_address="0xT", block_timestamp=start + dt.timedelta(minutes=i % 10_000), amount_usd=s) for i, s in enumerate(sizes)]
    r = valuation.transfer_size_quantiles(valuation.transfer_size_summaries(transfers(spark, rows + rows[:500]))).first()
    assert (r.transfers, r.week) == (20_000, start)
    for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
        below, upto = sum(s < value for s in sizes), sum(s <= value for s in sizes)
        assert value in sizes and below - 200 <= share * 20_000 <= upto + 200


ELEMENTS = [
    {"When": "2024-01-02", "V": "1.5e1", "x": 1, "y": None}, {"When": "2024-01-02T03:04:05+02:00", "V": -2}, {"When": "2024-01-02", "V": "."},
    {"When": "2024-02-30", "V": "1"}, {"when": "2024-01-02", "V": "1"}, 7, {"When": "2024-01-02\n", "V": "1"}, {"When": "2024-01-02", "V": " 3 "},
]


def test_record_series(spark):
    log = payloads(spark, [
        dict(source="s", request_id="r", body=json.dumps({"C": ELEMENTS}), fetched_at=ts("2024-01-02 00:00:00")),
        dict(source="s", request_id="r", body=json.dumps({"C": ELEMENTS[:1]}), fetched_at=ts("2024-01-01 00:00:00")),
        dict(source="s", request_id="r", body=json.dumps({"c": []}), fetched_at=ts("2024-01-03 00:00:00")),
        dict(source="s", request_id="r", body='{"C": [', fetched_at=ts("2024-01-04 00:00:00")),
        dict(source="t", request_id="q", body=json.dumps({"C": ELEMENTS})),
    ])
    got = series.record_series(log, "s", "C", "When", "V").orderBy("position").collect()
    day = ts("2024-01-02 00:00:00")
    assert [(r.position, r.date, r.value, r.other) for r in got] == [
        (1, day, 15.0, {"x": "1", "y": None}), (2, ts("2024-01-02 01:04:05"), -2.0, {}), (3, day, None, {}), (8, day, 3.0, {}),
    ]
    left = series.record_series_rejects(log, "s", "C", "When").orderBy("position").collect()
    assert [(r.position, r.reason) for r in left] == [(4, "bad_date"), (5, "no_date"), (6, "not_an_object"), (7, "bad_date")]
    assert json.loads(left[0].element) == ELEMENTS[3]


@pytest.mark.parametrize("source, container, date, value", [("macro_series", "observations", "date", "value"), ("pool_yield", "data", "timestamp", "apy")])
def test_record_series_of_stored_responses(spark, source, container, date, value):
    got = jobs.record_series(spark, data_dir("sf0.1"), source=source, container=container, date_field=date, value_field=value)
    left = jobs.record_series_rejects(spark, data_dir("sf0.1"), source=source, container=container, date_field=date)
    total = duckdb_rows(data_dir("sf0.1"), f"""
        SELECT sum(json_array_length(json_extract(body, '$.{container}'))) FROM (
          SELECT * FROM payloads WHERE source = '{source}' AND status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.{container}')) = 'ARRAY'
          QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC) = 1)""")[0][0]
    assert got.count() + left.count() == total and got.where("value IS NOT NULL").count() > 100


def test_yields_beside_earlier_rates(spark):
    day = lambda d: ts(f"2024-01-{d:02} 09:00:00")
    apy = spark.createDataFrame([("p", day(4), 5.0), ("p", day(7), 5.0), ("q", day(7), None), ("p", day(20), 6.0), ("p", day(8), 6.0)], "pool string, timestamp timestamp, apy double")
    rates = spark.createDataFrame([("M", ts("2024-01-05 00:00:00"), 4.0), ("M", ts("2024-01-08 00:00:00"), 3.0)], "series string, date timestamp, rate double")
    got = {(r.pool, r.timestamp.day): (r.rate_date and r.rate_date.day, r.rate, r.excess_apy) for r in yields.yield_over_rate(apy, rates).collect()}
    assert got == {("p", 4): (None, None, None), ("p", 7): (5, 4.0, 1.0), ("q", 7): (5, 4.0, None), ("p", 8): (8, 3.0, 3.0), ("p", 20): (8, 3.0, 3.0)}
    assert yields.yield_over_rate(apy, rates.limit(0)).where("rate IS NULL").count() == 5


def test_newest_rate_of_a_date(spark):
    body = lambda *values: json.dumps({"observations": [{"date": "2024-01-01", "value": v} for v in values]})
    log = payloads(spark, [
        dict(source="macro_series", request_id="a", request={"series": "M"}, body=body("1", "2")),
        dict(source="macro_series", request_id="b", request={"series": "M"}, body=body("3", "4", ".")),
        dict(source="macro_series", request_id="c", request={"series": "N"}, body=body("5")),
    ])
    assert [r.rate for r in decoders.macro_rates(log, "M").collect()] == [4.0]


def test_pools_listed_for_yields(spark):
    every = jobs.pool_yield_over_rate(spark, data_dir("sf0.01"))
    pool = every.first().pool
    assert jobs.pool_yield_over_rate(spark, data_dir("sf0.01"), pool_list=[pool, pool]).count() == every.where(every.pool == pool).count()
    assert jobs.pool_yield_over_rate(spark, data_dir("sf0.01"), pool_list=[]).count() == 0


def test_empty_answer_takes_back_yields_in_any_number_of_merges(spark, scratch):
    answer = lambda day, data: dict(source="pool_yield", request_id="r", request={"pool": "p"}, body=json.dumps({"data": data}), fetched_at=ts(f"2024-01-0{day} 00:00:00"))
    old, new = answer(1, [{"timestamp": "2024-01-01T00:00:00.000Z", "apy": 1.0}]), answer(2, [])
    assert upsert.upsert_pool_yields(spark, f"{scratch}/one", payloads(spark, [old, new])).count() == 0
    for rows in ([old], [new], [old]):
        table = upsert.upsert_pool_yields(spark, f"{scratch}/many", payloads(spark, rows))
    assert table.count() == 0


def test_hash_with_a_line_feed_is_bad(spark):
    row = dict(event_index=0, block_timestamp=ts("2024-01-01 01:00:00"), contract_address="0xt")
    good, bad = ingest.clean_transfers(transfers(spark, [dict(row, tx_hash="0x" + "a" * 64 + "\n")]))
    assert (good.count(), bad.count()) == (0, 1)


def test_repeated_json_keys_count_in_a_new_session(spark, scratch):
    new = spark.newSession()
    assert jobs.token_contracts(new, data_dir("sf0.001")).count() >= 0
    assert new.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


@pytest.mark.parametrize("read", [concat_pages, rejects])
def test_responses_are_scanned_and_parsed_once(spark, read):
    plan = read(spark.read.parquet(data_dir("sf0.001") + "/payloads.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("parseJson") == 1
