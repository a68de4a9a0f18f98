"""Hand-worked cases of the time-series operators."""

import pytest
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.functions.time import period_unit, time_spine
from ledgerframe.operators import activity, dex, pools, prices, wallets
from tests.builders import frame, swaps, transfers, ts

D1, D2, D3 = ts("2024-01-01 00:00:00"), ts("2024-01-02 00:00:00"), ts("2024-01-03 00:00:00")
START, AS_OF = "2024-01-01 00:00:00", "2024-01-03 00:00:00"


def test_unknown_frequency_is_rejected():
    with pytest.raises(ValueError):
        period_unit("x")
    assert period_unit("D") == "day" and period_unit("q") == "quarter"


@pytest.mark.parametrize(
    "freq,n",
    [("h", 817), ("d", 35), ("w", 5), ("m", 2), ("q", 1), ("y", 1)],
)
def test_spine_lengths(spark, freq, n):
    rows = time_spine(spark, "2024-01-01 00:00:00", "2024-02-04 00:00:00", freq).collect()
    assert len(rows) == n
    dts = [r.dt for r in rows]
    assert dts == sorted(set(dts)) and dts[0] == D1


def test_spine_after_as_of_is_only_the_start(spark):
    assert [r.dt for r in time_spine(spark, "2024-02-01 00:00:00", AS_OF, "d").collect()] == [ts("2024-02-01 00:00:00")]


def test_quarter_spine_steps_three_months(spark):
    rows = time_spine(spark, "1995-01-01 00:00:00", "1996-01-01 00:00:00", "q").collect()
    assert [r.dt.month for r in rows] == [1, 4, 7, 10, 1]


def _dex_case(spark):
    U, T = "0xu", "0xt"
    return swaps(spark, [
        dict(block_timestamp=ts("2024-01-01 01:00:00"), token_in=U, token_out=T, amount_in=100.0, amount_out=10.0),
        dict(block_timestamp=ts("2024-01-01 02:00:00"), token_in=U, token_out=T, amount_in=300.0, amount_out=30.0),
        dict(block_timestamp=ts("2024-01-01 03:00:00"), token_in=U, token_out=T, amount_in=5.0, amount_out=None),
        dict(block_timestamp=ts("2024-01-01 04:00:00"), token_in=T, token_out=U, amount_in=4.0, amount_out=40.0),
        dict(block_timestamp=ts("2024-01-03 05:00:00"), token_in=T, token_out=U, amount_in=6.0, amount_out=60.0),
        # Another network: never counted.
        dict(block_timestamp=ts("2024-01-01 05:00:00"), token_in=U, token_out=T, amount_in=1.0, amount_out=1.0, network="arb"),
    ])


def test_token_dex_stats_worked_case(spark):
    out = dex.token_dex_stats(_dex_case(spark), "0xT", START, AS_OF, "d", network="eth").collect()
    assert [tuple(r) for r in out] == [
        (D3, 0.0, 6.0, 0, 1, 0.0, 6.0),
        (D2, 0.0, 0.0, 0, 0, 0.0, 0.0),
        (D1, 40.0, 4.0, 3, 1, 20.0, 4.0),
    ]


def test_token_dex_stats_unaligned_start_gives_zero_rows(spark):
    with pytest.warns(UserWarning):
        out = dex.token_dex_stats(_dex_case(spark), "0xt", "2024-01-01 06:00:00", AS_OF, "d", network="eth").collect()
    assert len(out) == 2 and all(r.buy_orders == 0 and r.sell_orders == 0 for r in out)


def test_token_dex_stats_list_equals_single_runs(spark):
    s = _dex_case(spark)
    many = dex.token_dex_stats(s, ["0xt", "0xu"], START, AS_OF, "d", network="eth")
    for tok in ("0xt", "0xu"):
        one = dex.token_dex_stats(s, tok, START, AS_OF, "d", network="eth").collect()
        part = many.where(F.col("address") == tok).drop("address").orderBy(F.col("dt").desc()).collect()
        assert [tuple(r) for r in part] == [tuple(r) for r in one]


def test_all_tokens_matches_single_token(spark):
    s = _dex_case(spark)
    allt = dex.token_dex_stats_all_tokens(s, "eth", START, AS_OF, "d")
    assert {r.address for r in allt.select("address").distinct().collect()} == {"0xt", "0xu"}
    one = dex.token_dex_stats(s, "0xt", START, AS_OF, "d", network="eth").collect()
    part = allt.where(F.col("address") == "0xt").drop("address").orderBy(F.col("dt").desc()).collect()
    assert [tuple(r) for r in part] == [tuple(r) for r in one]


def _origin_case(spark):
    rows = [
        dict(block_timestamp=ts("2024-01-01 01:00:00"), origin_from_address="a", origin_to_address="b"),
        dict(block_timestamp=ts("2024-01-01 02:00:00"), origin_from_address="a", origin_to_address="c"),
        dict(block_timestamp=ts("2024-01-01 03:00:00"), origin_from_address="b", origin_to_address=None),
        dict(block_timestamp=ts("2024-01-03 01:00:00"), origin_from_address="a", origin_to_address="b"),
        dict(block_timestamp=ts("2024-01-03 02:00:00"), origin_from_address="a", origin_to_address="c"),
    ]
    for i, r in enumerate(rows):
        r["contract_address"] = "0xt"
        r["tx_hash"] = f"0xh{i}"
    # A repeated row changes nothing.
    rows.append(dict(rows[0]))
    return transfers(spark, rows)


def test_active_addresses_and_transactions_overtime(spark):
    t = _origin_case(spark)
    a2 = activity.active_addresses(t, "0xT", START, AS_OF, "d", network="eth").collect()
    assert [(r.dt, r.active_addresses) for r in a2] == [(D1, 3), (D2, 0), (D3, 3)]
    a3 = activity.transactions_overtime(t, "0xT", START, AS_OF, "d", network="eth").collect()
    assert [(r.dt, r.active_addresses) for r in a3] == [(D1, 1), (D2, 0), (D3, 2)]
    tx = activity.transactions_per_period(t, "0xt", START, AS_OF, "d", network="eth").collect()
    assert [(r.dt, r.transactions) for r in tx] == [(D1, 3), (D2, 0), (D3, 2)]


def test_approximate_counts_are_exact_when_small(spark):
    t = _origin_case(spark)
    approx = activity.active_addresses_all_tokens(t, "eth", START, AS_OF, "d", approximate=True)
    assert sorted((r.dt, r.active_addresses) for r in approx.collect()) == [(D1, 3), (D2, 0), (D3, 3)]


def _price_case(spark):
    rows = [
        dict(hour=ts("2024-01-01 00:00:00"), token_address="0xt", symbol="T", price=1.0, network="eth"),
        dict(hour=ts("2024-01-01 01:00:00"), token_address="0xt", symbol="T", price=2.0, network="eth"),
        dict(hour=ts("2024-01-01 13:00:00"), token_address="0xt", symbol="T", price=9.0, network="eth"),
        dict(hour=ts("2024-01-01 14:00:00"), token_address="0xt", symbol="T", price=None, network="eth"),
    ]
    return frame(spark, schemas.PRICES_HOURLY, rows)


def test_token_prices_mean_and_median(spark):
    p = _price_case(spark)
    mean = prices.token_prices(p, ["0xT", "0xt"], "2024-01-01 12:00:00", "d", "eth").collect()
    assert [(r.time_period, r.symbol, r.median_price) for r in mean] == [(D1, "T", 4.0)]
    med = prices.token_prices(p, ["0xT"], "2024-01-01 12:00:00", "d", "eth", stat="median").collect()
    assert med[0].median_price == 2.0
    assert prices.token_prices(p, [], "2024-01-01 12:00:00", "d", "eth").count() == 0
    with pytest.raises(ValueError):
        prices.token_prices(p, ["0xt"], "2024-01-01", "d", "eth")


def _pool_case(spark, shared_symbol=False):
    P = "0xpool"
    if shared_symbol:
        cb = [
            dict(user_address=P, contract_address="0xx1", symbol="X", usd_value_now=900.0, network="eth"),
            dict(user_address=P, contract_address="0xx2", symbol="X", usd_value_now=500.0, network="eth"),
        ]
        bd = [
            dict(block_timestamp=ts("2024-01-01 01:00:00"), user_address=P, contract_address="0xx1", symbol="X", current_bal=10.0, network="eth"),
            dict(block_timestamp=ts("2024-01-01 02:00:00"), user_address=P, contract_address="0xx2", symbol="X", current_bal=30.0, network="eth"),
        ]
        px = [
            dict(hour=D1, token_address="0xx1", symbol="X", price=1.0, network="eth"),
            dict(hour=D1, token_address="0xx2", symbol="X", price=2.0, network="eth"),
        ]
    else:
        cb = [
            dict(user_address=P, contract_address="0xx", symbol="X", usd_value_now=900.0, network="eth"),
            dict(user_address=P, contract_address="0xy", symbol="Y", usd_value_now=500.0, network="eth"),
            dict(user_address=P, contract_address="0xz", symbol="Z", usd_value_now=100.0, network="eth"),
            dict(user_address=P, contract_address="0xw", symbol="W", usd_value_now=None, network="eth"),
        ]
        bd = [
            dict(block_timestamp=ts("2024-01-01 01:00:00"), user_address=P, contract_address="0xx", symbol="X", current_bal=10.0, network="eth"),
            dict(block_timestamp=ts("2024-01-01 02:00:00"), user_address=P, contract_address="0xx", symbol="X", current_bal=20.0, network="eth"),
            dict(block_timestamp=ts("2023-12-31 05:00:00"), user_address=P, contract_address="0xy", symbol="Y", current_bal=7.0, network="eth"),
            dict(block_timestamp=ts("2024-01-02 05:00:00"), user_address=P, contract_address="0xy", symbol="Y", current_bal=4.0, network="eth"),
            dict(block_timestamp=ts("2024-01-02 06:00:00"), user_address=P, contract_address="0xz", symbol="Z", current_bal=99.0, network="eth"),
        ]
        px = [dict(hour=d, token_address="0xx", symbol="X", price=p, network="eth") for d, p in ((D1, 2.0), (D2, 3.0), (D3, 4.0))]
        px += [dict(hour=d, token_address="0xy", symbol="Y", price=p, network="eth") for d, p in ((D1, 5.0), (D2, 6.0))]
    return (
        frame(spark, schemas.CURRENT_BALANCES, cb),
        frame(spark, schemas.BALANCE_DELTAS, bd),
        frame(spark, schemas.PRICES_HOURLY, px),
    )


def test_pool_tvl_worked_case(spark):
    cb, bd, px = _pool_case(spark)
    out = [tuple(r) for r in pools.pool_tvl(cb, bd, px, "eth", "0xPOOL", START, AS_OF, "d").collect()]
    assert out == [
        (D3, "X", 15.0, 60.0, 60.0),
        (D2, "X", 15.0, 45.0, 69.0),
        (D2, "Y", 4.0, 24.0, 69.0),
        (D1, "X", 15.0, 30.0, 30.0),
        (D1, "Y", None, None, 30.0),
    ]


def test_pool_tvl_seeded_carries_earlier_balance(spark):
    cb, bd, px = _pool_case(spark)
    out = pools.pool_tvl(cb, bd, px, "eth", "0xpool", START, AS_OF, "d", seed=True)
    d1 = {r.symbol: r for r in out.where(F.col("dt") == D1).collect()}
    assert d1["Y"].current_bal == 7.0 and d1["Y"].tvl == 35.0 and d1["Y"].total_tvl == 65.0


def test_pool_tvl_shared_symbol_and_contract_key(spark):
    cb, bd, px = _pool_case(spark, shared_symbol=True)
    by_symbol = pools.pool_tvl(cb, bd, px, "eth", "0xpool", START, D1.isoformat(sep=" "), "d").collect()
    assert sorted((r.current_bal, r.tvl, r.total_tvl) for r in by_symbol) == [(20.0, 20.0, 60.0), (20.0, 40.0, 60.0)]
    by_contract = pools.pool_tvl(cb, bd, px, "eth", "0xpool", START, D1.isoformat(sep=" "), "d", key="contract").collect()
    assert sorted((r.contract_address, r.tvl, r.total_tvl) for r in by_contract) == [("0xx1", 10.0, 70.0), ("0xx2", 60.0, 70.0)]


def test_pool_tvl_all_pools_equals_single_runs(spark):
    cb, bd, px = _pool_case(spark)
    allp = pools.pool_tvl(cb, bd, px, "eth", None, START, AS_OF, "d")
    one = pools.pool_tvl(cb, bd, px, "eth", "0xpool", START, AS_OF, "d")
    a = sorted(tuple(r)[1:] for r in allp.where(F.col("address") == "0xpool").collect())
    assert a == sorted(tuple(r) for r in one.collect())


def test_total_tvl_is_the_period_sum(spark):
    cb, bd, px = _pool_case(spark)
    rows = pools.pool_tvl(cb, bd, px, "eth", "0xpool", START, AS_OF, "d").collect()
    for d in {r.dt for r in rows}:
        group = [r for r in rows if r.dt == d]
        assert all(r.total_tvl == sum(x.tvl for x in group if x.tvl is not None) for r in group)


def test_balance_forward_fill_carries_and_starts_at_first_value(spark):
    _, bd, _ = _pool_case(spark)
    out = pools.balance_forward_fill(bd, "eth", START, AS_OF, "d")
    got = sorted((r.contract_address, r.dt, r.current_bal) for r in out.collect())
    assert got == [
        ("0xx", D1, 15.0), ("0xx", D2, 15.0), ("0xx", D3, 15.0),
        ("0xy", D2, 4.0), ("0xy", D3, 4.0),
        ("0xz", D2, 99.0), ("0xz", D3, 99.0),
    ]


def test_top_holdings_ranks_and_ties(spark):
    cb = frame(spark, schemas.CURRENT_BALANCES, [
        dict(user_address="u", contract_address="c2", usd_value_now=5.0, network="eth"),
        dict(user_address="u", contract_address="c1", usd_value_now=5.0, network="eth"),
        dict(user_address="u", contract_address="c3", usd_value_now=1.0, network="eth"),
        dict(user_address="u", contract_address="c4", usd_value_now=None, network="eth"),
        dict(user_address="v", contract_address="c1", usd_value_now=3.0, network="eth"),
    ])
    got = sorted((r.user_address, r.rank, r.contract_address) for r in pools.top_holdings(cb, "eth", 2).collect())
    assert got == [("u", 1, "c1"), ("u", 2, "c2"), ("v", 1, "c1")]


def _wallet_case(spark, swap_hashes=("h3",)):
    W, T = "0xw", "0xt"
    t = transfers(spark, [
        dict(tx_hash="h1", from_address="a", to_address=W, contract_address=T, amount_usd=10.0, block_timestamp=D1),
        dict(tx_hash="h2", from_address=W, to_address="a", contract_address=T, amount_usd=4.0, block_timestamp=D1),
        dict(tx_hash="h3", from_address="a", to_address=W, contract_address=T, amount_usd=99.0, block_timestamp=D1),
        dict(tx_hash="h4", from_address=W, to_address=W, contract_address=T, amount_usd=1.0, block_timestamp=D2),
        dict(tx_hash="h5", from_address="a", to_address=W, contract_address=T, amount_usd=None, block_timestamp=D2),
        dict(tx_hash="h6", from_address="a", to_address=W, contract_address="0xu", amount_usd=8.0, block_timestamp=D2),
        dict(tx_hash=None, from_address="a", to_address=W, contract_address=T, amount_usd=2.0, block_timestamp=D3),
    ])
    s = swaps(spark, [dict(tx_hash=h, block_timestamp=D1, token_in="x", token_out="y") for h in swap_hashes])
    return t, s


def _flows(df):
    return sorted((r.amount_usd, r.transaction_type) for r in df.collect())


def test_wallet_flows_worked_case(spark):
    t, s = _wallet_case(spark)
    got = _flows(wallets.wallet_flows(t, s, "0xW", ["0xT"], "d", "eth"))
    assert got == sorted([(10.0, "inflow"), (-4.0, "outflow"), (1.0, "inflow"), (-1.0, "outflow")])


def test_wallet_flows_not_in_null_rules(spark):
    t, s = _wallet_case(spark, swap_hashes=("h3", None))
    assert wallets.wallet_flows(t, s, "0xw", ["0xt"], "d", "eth").count() == 0
    kept = _flows(wallets.wallet_flows(t, s, "0xw", ["0xt"], "d", "eth", null_aware=False))
    assert (2.0, "inflow") in kept and (10.0, "inflow") in kept
    t, s = _wallet_case(spark, swap_hashes=())
    assert (2.0, "inflow") in _flows(wallets.wallet_flows(t, s, "0xw", ["0xt"], "d", "eth"))


def test_wallet_flows_empty_token_list_is_typed(spark):
    t, s = _wallet_case(spark)
    out = wallets.wallet_flows(t, s, "0xw", [], "d", "eth")
    assert out.count() == 0 and out.columns == ["dt", "symbol", "amount_usd", "transaction_type"]
    with pytest.raises(ValueError):
        wallets.wallet_flows(t, s, "0xw", ["0xt"], "z", "eth")


def test_wallet_daily_net_flows_self_transfer_counts_once(spark):
    t, s = _wallet_case(spark)
    rows = {(r.address, r.contract_address, r.day): r for r in wallets.wallet_daily_net_flows(t, s, "eth").collect()}
    w2 = rows[("0xw", "0xt", D2)]
    assert (w2.inflow_usd, w2.outflow_usd, w2.net_usd, w2.transfers) == (1.0, 1.0, 0.0, 1)
    w1 = rows[("0xw", "0xt", D1)]
    assert (w1.inflow_usd, w1.outflow_usd, w1.net_usd, w1.transfers) == (10.0, 4.0, 6.0, 2)
    assert ("0xw", "0xt", D3) in rows


def test_align_moves_start_to_its_period(spark):
    s = _dex_case(spark)
    with pytest.warns(UserWarning):
        zero = dex.token_dex_stats(s, "0xt", "2024-01-01 06:00:00", AS_OF, "d", network="eth").collect()
    assert all(r.buy_orders == 0 for r in zero)
    aligned = dex.token_dex_stats(s, "0xt", "2024-01-01 06:00:00", AS_OF, "d", network="eth", align=True).collect()
    assert [tuple(r) for r in aligned] == [tuple(r) for r in dex.token_dex_stats(s, "0xt", START, AS_OF, "d", network="eth").collect()]


@pytest.mark.parametrize("freq,text,want", [
    ("h", "2024-05-08 13:45:10", "2024-05-08 13:00:00"),
    ("d", "2024-05-08 13:45:10", "2024-05-08 00:00:00"),
    ("w", "2024-05-08 13:45:10", "2024-05-06 00:00:00"),
    ("m", "2024-05-08 13:45:10", "2024-05-01 00:00:00"),
    ("q", "2024-05-08 13:45:10", "2024-04-01 00:00:00"),
    ("y", "2024-05-08 13:45:10", "2024-01-01 00:00:00"),
])
def test_start_truncation_matches_spark(spark, freq, text, want):
    from ledgerframe.functions.time import resolve_start, time_bucket, to_ts

    assert resolve_start(text, freq, align=True) == want
    got = spark.range(1).select(time_bucket(to_ts(text), freq).alias("t")).first().t
    assert got == ts(want)


def test_address_frames_equal_address_lists(spark):
    s = _dex_case(spark)
    keys = spark.createDataFrame([("0xT",), ("0xu",), (None,)], "a string")
    as_list = dex.token_dex_stats(s, ["0xt", "0xu"], START, AS_OF, "d", network="eth")
    as_frame = dex.token_dex_stats(s, keys, START, AS_OF, "d", network="eth")
    assert sorted(map(tuple, as_frame.collect())) == sorted(map(tuple, as_list.collect()))

    t = _origin_case(spark)
    one = spark.createDataFrame([("0xt",)], "a string")
    assert sorted(map(tuple, activity.active_addresses(t, one, START, AS_OF, "d", network="eth").collect())) == \
        sorted(map(tuple, activity.active_addresses(t, ["0xt"], START, AS_OF, "d", network="eth").collect()))

    cb, bd, px = _pool_case(spark)
    pf = spark.createDataFrame([("0xPOOL",)], "a string")
    assert sorted(map(tuple, pools.pool_tvl(cb, bd, px, "eth", pf, START, AS_OF, "d").collect()), key=str) == \
        sorted(map(tuple, pools.pool_tvl(cb, bd, px, "eth", ["0xpool"], START, AS_OF, "d").collect()), key=str)

    tw, sw = _wallet_case(spark)
    wf = spark.createDataFrame([("0xW",)], "a string")
    got = wallets.wallet_flows(tw, sw, wf, spark.createDataFrame([("0xt",)], "a string"), "d", "eth")
    want = wallets.wallet_flows(tw, sw, ["0xw"], ["0xt"], "d", "eth")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def _cumulative(start, months, end):
    import calendar

    out, t, day = [], start, start.day
    while t <= end:
        out.append(t)
        y, m = divmod(t.month - 1 + months, 12)
        y, m = t.year + y, m + 1
        day = min(day, calendar.monthrange(y, m)[1])
        t = t.replace(year=y, month=m, day=day)
    return out


@pytest.mark.parametrize("freq,months,start,end", [
    ("m", 1, "2024-01-31 06:30:00", "2024-07-01 00:00:00"),
    ("q", 3, "2023-11-30 00:00:00", "2025-01-01 00:00:00"),
    ("y", 12, "2020-02-29 12:00:00", "2025-03-01 00:00:00"),
    ("m", 1, "2024-01-01 00:00:00", "2024-12-01 00:00:00"),
    ("m", 1, "2024-03-15 00:00:00", "2024-03-01 00:00:00"),
])
def test_calendar_spines_step_cumulatively(spark, freq, months, start, end):
    got = [r.dt for r in time_spine(spark, start, end, freq).collect()]
    want = _cumulative(ts(start), months, ts(end)) or [ts(start)]
    assert got == want
