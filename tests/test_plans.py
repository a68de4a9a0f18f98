"""Loads, merges, exports and the shape of the physical plans."""

import datetime as dt
import json
import re

import pytest

from ledgerframe import schemas
from ledgerframe.plans import ingest, jobs, upsert
from ledgerframe.sources import csv_sink, snapshots
from tests.builders import frame, payloads, ts, transfers
from tests.conftest import data_dir
from tests.helpers import as_bag, spark_rows

GOOD = "0x" + "a" * 64


def test_transfer_load_quarantines_and_dedupes(spark, scratch):
    raw = transfers(spark, [
        dict(tx_hash=GOOD, event_index=0, block_timestamp=ts("2024-01-01 01:00:00"), contract_address="0xt",
             inserted_timestamp=ts("2024-01-01 02:00:00")),
        dict(tx_hash=GOOD, event_index=0, block_timestamp=ts("2024-01-01 01:00:00"), contract_address="0xt",
             inserted_timestamp=ts("2024-01-01 02:00:00")),
        dict(tx_hash="0xABC", event_index=0, block_timestamp=ts("2024-01-01 01:00:00"), contract_address="0xt"),
        dict(tx_hash=GOOD, event_index=1, block_timestamp=None, contract_address="0xt"),
        dict(tx_hash=GOOD, event_index=2, block_timestamp=ts("2024-01-02 01:00:00"), contract_address=None),
    ])
    good, bad = ingest.clean_transfers(raw)
    assert good.count() == 1 and good.first().day == dt.date(2024, 1, 1)
    assert sorted(r.reason for r in bad.collect()) == ["bad_tx_hash", "null_block_timestamp", "null_contract_address"]
    first = ingest.ingest(spark, raw, "token_transfers", f"{scratch}/clean", f"{scratch}/q")
    rows1 = as_bag(spark_rows(first))
    second = ingest.ingest(spark, raw, "token_transfers", f"{scratch}/clean", f"{scratch}/q")
    assert as_bag(spark_rows(second)) == rows1
    assert len(snapshots.versions(spark, f"{scratch}/clean")) == 2


def test_balance_merge_is_idempotent(spark, scratch):
    snap = frame(spark, schemas.CURRENT_BALANCES, [
        dict(user_address="u", contract_address="c", symbol="A", current_bal=1.0, decimals=6, usd_value_now=9.0, network="eth"),
        dict(user_address="v", contract_address="c", symbol="A", current_bal=2.0, decimals=6, usd_value_now=8.0, network="eth"),
    ])
    deltas = frame(spark, schemas.BALANCE_DELTAS, [
        dict(block_timestamp=ts("2024-01-01 00:00:00"), user_address="u", contract_address="c", symbol="A2", current_bal=5.0, decimals=18, network="eth"),
        dict(block_timestamp=ts("2024-01-02 00:00:00"), user_address="u", contract_address="c", symbol="A3", current_bal=3.0, decimals=18, network="eth"),
        dict(block_timestamp=ts("2024-01-02 00:00:00"), user_address="u", contract_address="c", symbol="A4", current_bal=4.0, decimals=18, network="eth"),
        dict(block_timestamp=ts("2024-01-03 00:00:00"), user_address="u", contract_address="c", symbol="A5", current_bal=None, network="eth"),
        dict(block_timestamp=ts("2024-01-02 00:00:00"), user_address="w", contract_address="c", symbol="B", current_bal=7.0, decimals=6, network="eth"),
    ])
    once = upsert.upsert_current_balances(spark, f"{scratch}/cb", deltas, initial=snap)
    got = {r.user_address: (r.symbol, r.current_bal, r.decimals, r.usd_value_now) for r in once.collect()}
    assert got == {"u": ("A4", 4.0, 18, 9.0), "v": ("A", 2.0, 6, 8.0), "w": ("B", 7.0, 6, None)}
    twice = upsert.upsert_current_balances(spark, f"{scratch}/cb", deltas)
    assert as_bag(spark_rows(twice)) == as_bag(spark_rows(once))


def test_old_balance_changes_merged_again_change_nothing(spark, scratch):
    change = lambda day, bal: frame(spark, schemas.BALANCE_DELTAS, [dict(
        block_timestamp=ts(f"2024-01-0{day} 00:00:00"), user_address="u", contract_address="c", current_bal=bal, network="eth")])
    for day, bal in ((1, 5.0), (2, 3.0), (1, 5.0)):
        table = upsert.upsert_current_balances(spark, f"{scratch}/cb", change(day, bal))
    assert table.first().current_bal == 3.0


def test_newer_yield_answer_takes_back_older_rows(spark, scratch):
    rec = lambda day: {"timestamp": f"2024-01-0{day}T00:00:00.000Z", "apy": 1.0, "tvlUsd": 1}
    for n, days in enumerate(([1, 2], [2], [1, 2])):
        answer = _yield_payload("a", (1, 2, 1)[n], [rec(d) for d in days])
        table = upsert.upsert_pool_yields(spark, f"{scratch}/y", payloads(spark, [answer]))
        assert table.count() == (2, 1, 1)[n]


def _yield_payload(rid, minute, records):
    return dict(source="pool_yield", request_id=rid, request={"pool": "p"},
                fetched_at=ts("2024-01-01 00:00:00") + dt.timedelta(minutes=minute),
                body=json.dumps({"data": records}))


def test_pool_yield_merge_in_batches_equals_one_run(spark, scratch):
    rec = lambda day, apy: {"timestamp": f"2024-01-0{day}T00:00:00.000Z", "apy": apy, "tvlUsd": 1}
    rows = [
        _yield_payload("a", 1, [rec(1, 1.0), rec(2, 2.0)]),
        _yield_payload("b", 2, [rec(2, 20.0), rec(3, 30.0), rec(3, 31.0)]),
        _yield_payload("c", 3, [rec(1, 100.0)]),
    ]
    whole = upsert.upsert_pool_yields(spark, f"{scratch}/one", payloads(spark, rows))
    for r in rows:
        batched = upsert.upsert_pool_yields(spark, f"{scratch}/many", payloads(spark, [r]))
    again = upsert.upsert_pool_yields(spark, f"{scratch}/many", payloads(spark, rows[-1:]))
    assert as_bag(spark_rows(batched)) == as_bag(spark_rows(whole)) == as_bag(spark_rows(again))
    got = {r.timestamp.day: r.apy for r in whole.collect()}
    assert got == {1: 100.0, 2: 20.0, 3: 31.0}


def test_csv_export_round_trip(spark, scratch):
    schema = "query_num string, execution_id string, row_number int, day date, protocol string, volume_usd double, note string"
    # Made-up text with commas, quotes and line breaks.
    rows = [("q", "e", 1, dt.date(2024, 1, 1), "p, with comma", 1.5, 'row "0", quoted'),
            ("q", "e", 2, dt.date(2024, 1, 2), "line\nbreak", None, None),
            ("q", "e", 3, None, "", 0.0, "plain"),
            ("q", "e", 4, None, " outer\t", 0.0, " ")]
    df = spark.createDataFrame(rows, schema)
    csv_sink.export_csv(df, f"{scratch}/out")
    csv_sink.export_csv(df, f"{scratch}/out")
    back = csv_sink.read_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    first_line = open([p for p in __import__("glob").glob(snapshots.latest_version(spark, f"{scratch}/out").replace("file:", "") + "/*.csv")][0]).readline()
    assert first_line.strip() == "query_num,execution_id,row_number,day,protocol,volume_usd,note"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_token_series_scans_once_with_pushed_filters(spark):
    from ledgerframe.operators import activity, dex
    from ledgerframe.sources.tables import read_table

    tables = data_dir("sf0.001")
    swaps = read_table(spark, tables, "dex_swaps")
    transfers = read_table(spark, tables, "token_transfers")
    args = (jobs.TOKEN, jobs.START, jobs.AS_OF, "d")
    for name, table, df in (
        ("token_dex_stats", "dex_swaps", dex.token_dex_stats(swaps, *args, network="ethereum")),
        ("active_addresses", "token_transfers", activity.active_addresses(transfers, *args, network="ethereum")),
        ("transactions_overtime", "token_transfers", activity.transactions_overtime(transfers, *args, network="ethereum")),
    ):
        df.collect()
        text = df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert text.count(f"{table}.parquet") == 1, name
        assert "PushedFilters" in text and "EqualTo(network,ethereum)" in text, name
        assert jobs.TOKEN in text.split("PushedFilters", 1)[1].split("\n", 1)[0], name
        assert "GreaterThanOrEqual(block_timestamp" in text and "LessThan(block_timestamp" in text, name


@pytest.mark.parametrize("name", sorted(n for n in dir(jobs) if n in jobs.REFERENCE_SQL or n in (
    "active_addresses_approx", "token_price_quantiles_approx", "token_spot_price", "coin_list",
    "coin_list_contracts", "token_decimals", "payload_latest_attempts", "macro_series_rejects")))
def test_no_python_or_cartesian_nodes(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"
    # A window without partition keys would gather every row into one task.
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    windows = [n for n in nodes if n["class"].endswith(("WindowExec", "WindowGroupLimitExec"))]
    assert all(n.get("partitionSpec") for n in windows), name


def test_token_series_is_written_as_a_table(spark, scratch):
    from ledgerframe.sources.snapshots import versions

    out = jobs.token_dex_stats(spark, data_dir("sf0.001"), output=f"{scratch}/series")
    rows = out.collect()
    assert len(versions(spark, f"{scratch}/series")) == 1
    assert [r.dt for r in rows] == sorted((r.dt for r in rows), reverse=True)
    with pytest.raises(ValueError):
        jobs.token_dex_stats(spark, data_dir("sf0.001"), freq="minute", output=f"{scratch}/bad")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quartiles_are_within_one_rank(spark, scale):
    import math

    import pyarrow.parquet as pq

    est = {(r.token_address, r.day): (r.p25, r.p50, r.p75)
           for r in jobs.token_price_quantiles_approx(spark, data_dir(scale)).collect()}
    groups = {}
    for r in pq.read_table(f"{data_dir(scale)}/prices_hourly.parquet").to_pylist():
        if r["network"] == jobs.NETWORK and r["price"] is not None:
            day = r["hour"].astimezone(dt.timezone.utc).replace(tzinfo=None, hour=0, minute=0, second=0, microsecond=0)
            groups.setdefault((r["token_address"], day), []).append(r["price"])
    assert set(est) == set(groups)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        slack = max(1, math.ceil(0.01 * n))
        for q, got in zip((0.25, 0.5, 0.75), est[key]):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, p in enumerate(prices) if p == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack, (key, q, got)


def test_command_line_runs_a_job(spark, scratch):
    from ledgerframe.__main__ import job_names, main, parse_params
    from ledgerframe.sources.snapshots import latest_version

    assert "pool_tvl" in job_names() and "reference_sql" not in job_names()
    assert parse_params(jobs.wallet_flows, ["token_list=0xa,0xb", "freq=h"]) == {"token_list": ("0xa", "0xb"), "freq": "h"}
    with pytest.raises(SystemExit):
        parse_params(jobs.wallet_flows, ["nope=1"])
    main(["top_holdings", "--tables", data_dir("sf0.001"), "--output", f"{scratch}/top", "--param", "k=1"])
    out = spark.read.parquet(latest_version(spark, f"{scratch}/top"))
    assert out.columns[:2] == ["user_address", "rank"] and {r.rank for r in out.collect()} <= {1}


def test_approximate_addresses_within_ten_percent(spark):
    tables = data_dir("sf0.1")
    approx = {(r.address, r.dt): r.active_addresses for r in jobs.active_addresses_approx(spark, tables).collect()}
    exact = {(r.address, r.dt): r.active_addresses for r in jobs.active_addresses_all_tokens(spark, tables).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n <= 1:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.1 * n, (key, n, approx[key])


@pytest.mark.parametrize("name", ["token_dex_stats_all_tokens", "active_addresses_approx", "pool_tvl_all_pools",
                                  "wallet_daily_net_flows", "query_result_rows", "coin_markets", "token_decimals",
                                  "balance_forward_fill", "macro_series", "pool_yield_summary"])
def test_schema_is_the_same_at_every_scale(spark, name):
    schemas_seen = {getattr(jobs, name)(spark, data_dir(s)).schema.simpleString() for s in ("sf0.001", "sf0.01", "odd")}
    assert len(schemas_seen) == 1, schemas_seen


@pytest.mark.parametrize("name", ["token_dex_stats_all_tokens", "active_addresses_all_tokens", "active_addresses_approx",
                                  "network_daily_activity", "wallet_daily_net_flows", "token_dex_usd_volume",
                                  "pool_tvl_all_pools", "bucket_balance", "address_case_audit", "distinct_keys"])
def test_aggregations_reduce_before_they_shuffle(spark, name):
    text = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # A partial (map-side) aggregate below the exchange means a hot key sends
    # at most one row per task and group to the shuffle.
    assert re.search(r"HashAggregate\(keys=\[[^\]]+\], functions=\[partial_", text) or "ObjectHashAggregate" in text, name
