"""Streaming jobs on small built batches: dedup across batches, late rows, restarts."""

import json

import datetime as dt

from ledgerframe import schemas
from ledgerframe.operators import dex
from ledgerframe.streaming import jobs as stream
from tests.builders import payloads, swaps, transfers, ts

H = "0x" + "b" * 64


def _land(df, folder, k):
    df.write.parquet(f"{folder}/batch={k:04d}")


def _with_batch(schema):
    from pyspark.sql import types as T

    return T.StructType(list(schema.fields) + [T.StructField("batch", T.IntegerType())])


def test_transfer_stream_dedupes_across_batches_and_restarts(spark, scratch):
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    row = dict(tx_hash=H, event_index=0, block_timestamp=ts("2024-01-01 01:00:00"), contract_address="0xt")
    _land(transfers(spark, [row, dict(row, event_index=1)]), land, 0)
    src = lambda: stream.read_stream(spark, land, _with_batch(schemas.TOKEN_TRANSFERS))
    stream.start_transfers_ingest(src(), out, ck, available_now=True, state_partitions=2).awaitTermination()
    # The same transfer loaded again later, plus a new one.
    _land(transfers(spark, [row, dict(row, event_index=2)]), land, 1)
    stream.start_transfers_ingest(src(), out, ck, available_now=True, state_partitions=2).awaitTermination()
    stream.start_transfers_ingest(src(), out, ck, available_now=True, state_partitions=2).awaitTermination()
    got = sorted(r.event_index for r in spark.read.schema(schemas.TOKEN_TRANSFERS).parquet(out).collect())
    assert got == [0, 1, 2]


def test_dex_volume_counts_late_swaps_once(spark, scratch):
    land, changes, ck = f"{scratch}/land", f"{scratch}/changes", f"{scratch}/ck"
    first = swaps(spark, [
        dict(ez_dex_swaps_id="a", block_timestamp=ts("2024-01-10 05:10:00"), token_in="u", token_out="t", amount_in=1.0, amount_out=2.0),
        dict(ez_dex_swaps_id="b", block_timestamp=ts("2024-01-10 05:20:00"), token_in="t", token_out="u", amount_in=3.0, amount_out=None),
    ])
    _land(first, land, 0)
    src = lambda: stream.read_stream(spark, land, _with_batch(schemas.DEX_SWAPS))
    stream.start_dex_volume(src(), changes, ck, available_now=True, state_partitions=2).awaitTermination()
    # A repeat of "a" and a swap five days late for an hour already reported.
    late = swaps(spark, [
        dict(ez_dex_swaps_id="a", block_timestamp=ts("2024-01-10 05:10:00"), token_in="u", token_out="t", amount_in=1.0, amount_out=2.0),
        dict(ez_dex_swaps_id="c", block_timestamp=ts("2024-01-05 07:00:00"), token_in="u", token_out="t", amount_in=4.0, amount_out=8.0),
        dict(ez_dex_swaps_id="d", block_timestamp=ts("2024-01-10 05:50:00"), token_in="u", token_out="t", amount_in=1.0, amount_out=5.0),
    ])
    _land(late, land, 1)
    stream.start_dex_volume(src(), changes, ck, available_now=True, state_partitions=2).awaitTermination()
    got = {(r.token, r.hour): tuple(r)[3:] for r in stream.hourly_dex_volume(spark, changes).collect()}
    assert got[("t", ts("2024-01-10 05:00:00"))] == (7.0, 3.0, 2, 1)
    assert got[("t", ts("2024-01-05 07:00:00"))] == (8.0, 0.0, 1, 0)
    assert got[("u", ts("2024-01-10 05:00:00"))] == (0.0, 2.0, 1, 2)


def test_active_address_stream_counts_each_address_once(spark, scratch):
    land, changes, ck = f"{scratch}/land", f"{scratch}/changes", f"{scratch}/ck"
    row = dict(tx_hash=H, block_timestamp=ts("2024-01-01 01:00:00"), contract_address="0xt",
               origin_from_address="a", origin_to_address="b")
    _land(transfers(spark, [row, dict(row, event_index=1, origin_to_address="a")]), land, 0)
    src = lambda: stream.read_stream(spark, land, _with_batch(schemas.TOKEN_TRANSFERS))
    stream.start_active_addresses(src(), changes, ck, available_now=True, state_partitions=2).awaitTermination()
    _land(transfers(spark, [dict(row, event_index=2, origin_from_address="c", origin_to_address=None)]), land, 1)
    stream.start_active_addresses(src(), changes, ck, available_now=True, state_partitions=2).awaitTermination()
    (r,) = stream.daily_active_addresses(spark, changes).collect()
    assert (r.contract_address, r.day, r.active_addresses) == ("0xt", ts("2024-01-01 00:00:00"), 3)


def test_payload_stream_decodes_each_row_once(spark, scratch):
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    body = json.dumps({"data": [{"timestamp": "2024-01-02T00:00:00.000Z", "apy": 1.5}, {"timestamp": "bad", "apy": 2.0}]})
    _land(payloads(spark, [dict(source="pool_yield", request_id="r1", request={"pool": "p"}, body=body),
                           dict(source="pool_yield", request_id="r2", request={"pool": "p"}, status=500, body="x")]), land, 0)
    src = lambda: stream.read_stream(spark, land, _with_batch(schemas.PAYLOADS))
    stream.start_payload_decode(src(), out, ck, available_now=True).awaitTermination()
    _land(payloads(spark, [dict(source="spot_price", request_id="r3", body="{}"),
                           dict(source="pool_yield", request_id="r4", request={"pool": "q"}, body='{"data": [')]), land, 1)
    stream.start_payload_decode(src(), out, ck, available_now=True).awaitTermination()
    got = sorted(((r.request_id, r.pool, r.timestamp, r.apy) for r in spark.read.parquet(out).collect()),
                 key=lambda x: x[3])
    assert got == [("r1", "p", ts("2024-01-02 00:00:00"), 1.5), ("r1", "p", None, 2.0)]


def test_batch_log_skips_a_batch_written_before(spark, scratch):
    from ledgerframe.streaming.batch_log import complete_attempts, read_batches, write_batch

    df = spark.createDataFrame([(1,)], "x int")
    write_batch(df, f"{scratch}/log", 0)
    write_batch(df, f"{scratch}/log", 0)
    write_batch(df, f"{scratch}/log", 1)
    assert len(complete_attempts(spark, f"{scratch}/log")) == 2
    assert read_batches(spark, f"{scratch}/log", "x int").count() == 2


def test_compaction_keeps_totals_and_reads_only_new_batches(spark, scratch):
    from ledgerframe.streaming.batch_log import complete_attempts, write_batch

    schema = stream.VOLUME_CHANGES
    row = lambda v: ("eth", "t", ts("2024-01-01 01:00:00"), v, 0.0, 1, 0)
    log, snap = f"{scratch}/log", f"{scratch}/snap"
    write_batch(spark.createDataFrame([row(1.0)], schema), log, 0)
    write_batch(spark.createDataFrame([row(2.0)], schema), log, 1)
    stream.compact_dex_volume(spark, log, snap)
    write_batch(spark.createDataFrame([row(4.0)], schema), log, 2)
    (a,) = stream.hourly_dex_volume(spark, log, compacted=snap).collect()
    (b,) = stream.hourly_dex_volume(spark, log).collect()
    assert tuple(a) == tuple(b) and a.buying_volume == 7.0 and a.buy_orders == 3
    assert len(complete_attempts(spark, log, after=1)) == 1
    stream.compact_dex_volume(spark, log, snap)
    (c,) = stream.hourly_dex_volume(spark, log, compacted=snap).collect()
    assert tuple(c) == tuple(a)


def test_wallet_flows_follow_late_swaps(spark, scratch):
    W, T, t0 = "0xw", "0xt", ts("2024-01-01 01:00:00")
    moved = [
        dict(tx_hash="0xswap", to_address=W, from_address="a", contract_address=T, amount_usd=5.0, block_timestamp=t0),
        dict(tx_hash="0xplain", to_address="a", from_address=W, contract_address=T, amount_usd=3.0, block_timestamp=t0),
    ]

    def flows(n, transfer_rows, swap_rows):
        _land(transfers(spark, transfer_rows), f"{scratch}/t", n)
        _land(swaps(spark, swap_rows), f"{scratch}/s", n)
        stream.start_wallet_transfers(
            stream.read_stream(spark, f"{scratch}/t", _with_batch(schemas.TOKEN_TRANSFERS)), [W], [T],
            f"{scratch}/moved", f"{scratch}/ck1", available_now=True, state_partitions=2).awaitTermination()
        stream.start_swap_hashes(
            stream.read_stream(spark, f"{scratch}/s", _with_batch(schemas.DEX_SWAPS)),
            f"{scratch}/hashes", f"{scratch}/ck2", available_now=True).awaitTermination()
        read = stream.streamed_wallet_flows(spark, f"{scratch}/moved", f"{scratch}/hashes", [W], [T])
        return sorted(r.amount_usd for r in read.collect())

    swap = dict(block_timestamp=t0, token_in="x", token_out="y", network="eth")
    assert flows(0, moved, [dict(swap, tx_hash="0xother")]) == [-3.0, 5.0]
    # The first transfer's swap comes later, with a repeat of the other and one 20 days late.
    late = dict(moved[1], tx_hash="0xlate", amount_usd=1.0, block_timestamp=t0 - dt.timedelta(days=20))
    assert flows(1, [moved[1], late], [dict(swap, tx_hash="0xswap")]) == [-3.0, -1.0]


def test_batch_landing_during_compaction_counts_once(spark, scratch, monkeypatch):
    from ledgerframe.streaming import batch_log

    log, schema = f"{scratch}/log", "k string, n long"
    write = lambda n: batch_log.write_batch(spark.createDataFrame([("a", 1)], schema), log, n)
    write(0)
    last = batch_log.last_batch

    def then_land(*args):
        found = last(*args)
        write(1)
        return found

    monkeypatch.setattr(batch_log, "last_batch", then_land)
    from pyspark.sql import types as T

    typed = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    batch_log.compact(spark, log, f"{scratch}/snap", typed, ["k"], ["n"])
    assert batch_log.rollup(spark, log, typed, ["k"], ["n"], f"{scratch}/snap").first().n == 2


def test_repartitioning_changes_nothing(spark):
    from tests.test_series import AS_OF, START, _dex_case

    s = _dex_case(spark)
    one = dex.token_dex_stats_all_tokens(s.repartition(1), "eth", START, AS_OF, "h").collect()
    many = dex.token_dex_stats_all_tokens(s.repartition(7, "token_in"), "eth", START, AS_OF, "h").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_sketch_stream_counts_without_state(spark, scratch):
    land, changes, ck = f"{scratch}/land", f"{scratch}/changes", f"{scratch}/ck"
    row = dict(tx_hash=H, block_timestamp=ts("2024-01-01 01:00:00"), contract_address="0xt",
               origin_from_address="a", origin_to_address="b")
    _land(transfers(spark, [row, dict(row, event_index=1, origin_to_address="a")]), land, 0)
    src = lambda: stream.read_stream(spark, land, _with_batch(schemas.TOKEN_TRANSFERS))
    stream.start_active_addresses_sketch(src(), changes, ck, available_now=True).awaitTermination()
    # A repeat, a new address, and a transfer 40 days late for the same day.
    _land(transfers(spark, [row, dict(row, event_index=2, origin_from_address="c", origin_to_address=None),
                            dict(row, event_index=3, origin_from_address="d", origin_to_address="a",
                                 inserted_timestamp=ts("2024-02-10 00:00:00"))]), land, 1)
    stream.start_active_addresses_sketch(src(), changes, ck, available_now=True).awaitTermination()
    (r,) = stream.daily_active_addresses_sketch(spark, changes).collect()
    assert (r.contract_address, r.day, r.active_addresses) == ("0xt", ts("2024-01-01 00:00:00"), 4)
