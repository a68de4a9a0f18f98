"""Properties on random small tables, checked against brute-force Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerframe import schemas
from ledgerframe.operators import dex, pools
from tests.builders import frame

BASE = dt.datetime(2024, 1, 1)
TOKENS = ["0xa", "0xb", "0xA"]
FREQS = {"h": dt.timedelta(hours=1), "d": dt.timedelta(days=1)}

swap_rows = st.lists(
    st.fixed_dictionaries({
        "minute": st.integers(0, 60 * 24 * 4),
        "token_in": st.sampled_from(TOKENS),
        "token_out": st.sampled_from(TOKENS),
        "amount_in": st.one_of(st.none(), st.sampled_from([0.0, 0.25, 1.5, 10.0])),
        "amount_out": st.one_of(st.none(), st.sampled_from([0.0, 0.5, 2.25, 7.0])),
        "repeat": st.booleans(),
    }),
    max_size=25,
)


def _trunc(t, freq):
    return t.replace(minute=0, second=0, microsecond=0) if freq == "h" else t.replace(hour=0, minute=0, second=0, microsecond=0)


def _brute_dex(rows, token, start, end, freq):
    step, out, t = FREQS[freq], [], start
    while t <= end:
        buys = [r["amount_out"] for r in rows if r["token_out"] == token and _trunc(r["ts"], freq) == t]
        sells = [r["amount_in"] for r in rows if r["token_in"] == token and _trunc(r["ts"], freq) == t]
        bv, sv = [x for x in buys if x is not None], [x for x in sells if x is not None]
        out.append((t, sum(bv) if bv else 0.0, sum(sv) if sv else 0.0, len(buys), len(sells),
                    sum(bv) / len(bv) if bv else 0.0, sum(sv) / len(sv) if sv else 0.0))
        t += step
    return out[::-1]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=swap_rows, freq=st.sampled_from(["h", "d"]), token=st.sampled_from(["0xa", "0xA", "0xb"]))
def test_dex_stats_equal_brute_force(spark, rows, freq, token):
    built = []
    for i, r in enumerate(rows):
        d = dict(r, ez_dex_swaps_id=f"s{i}", tx_hash=f"0x{i}", network="eth",
                 block_timestamp=BASE + dt.timedelta(minutes=r["minute"]))
        built.append(d)
        if r["repeat"]:
            built.append(dict(d))
    df = frame(spark, schemas.DEX_SWAPS, built)
    start, end = BASE, BASE + dt.timedelta(days=3)
    got = [tuple(r) for r in dex.token_dex_stats(df, token, "2024-01-01 00:00:00", "2024-01-04 00:00:00", freq,
                                                  network="eth").collect()]
    for b in built:
        b["ts"] = b["block_timestamp"]
    want = _brute_dex(built, token.lower(), start, end, freq)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[3:5] == w[3:5]
        for a, b in zip(g[1:3] + g[5:], w[1:3] + w[5:]):
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b))


balance_rows = st.lists(
    st.fixed_dictionaries({
        "hour": st.integers(-30, 24 * 5),
        "user": st.sampled_from(["u1", "u2"]),
        "contract": st.sampled_from(["c1", "c2"]),
        "bal": st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 4.0])),
    }),
    max_size=20,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=balance_rows)
def test_forward_fill_equals_brute_force(spark, rows):
    built = [dict(block_timestamp=BASE + dt.timedelta(hours=r["hour"], minutes=7), user_address=r["user"],
                  contract_address=r["contract"], symbol="S", current_bal=r["bal"], network="eth") for r in rows]
    df = frame(spark, schemas.BALANCE_DELTAS, built)
    got = sorted(tuple(r) for r in pools.balance_forward_fill(df, "eth", "2024-01-01 00:00:00", "2024-01-04 00:00:00", "d").collect())
    days = [BASE + dt.timedelta(days=i) for i in range(4)]
    want = []
    for user in ("u1", "u2"):
        for c in ("c1", "c2"):
            last = None
            for d in days:
                vals = [b["current_bal"] for b in built if b["user_address"] == user and b["contract_address"] == c
                        and b["current_bal"] is not None and _trunc(b["block_timestamp"], "d") == d]
                if vals:
                    last = sum(vals) / len(vals)
                if last is not None:
                    want.append((user, c, d, last))
    assert got == sorted(want)
