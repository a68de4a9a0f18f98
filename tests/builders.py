"""Small tables built row by row for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from ledgerframe import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def swaps(spark, rows):
    base = {"network": "eth", "inserted_timestamp": ts("2024-01-05 00:00:00")}
    out = []
    for i, r in enumerate(rows):
        d = dict(base, ez_dex_swaps_id=f"s{i}", tx_hash=f"0xs{i}")
        d.update(r)
        out.append(d)
    return frame(spark, schemas.DEX_SWAPS, out)


def transfers(spark, rows):
    base = {"network": "eth", "event_index": 0, "inserted_timestamp": ts("2024-01-05 00:00:00"),
            "from_address": "0xf", "to_address": "0xt", "origin_from_address": "0xo", "symbol": "T"}
    out = []
    for i, r in enumerate(rows):
        d = dict(base, tx_hash=f"0xh{i}")
        d.update(r)
        out.append(d)
    return frame(spark, schemas.TOKEN_TRANSFERS, out)


def payloads(spark, rows):
    base = {"page": 1, "status": 200, "request": {}, "fetched_at": ts("2024-01-01 00:00:00")}
    out = []
    for r in rows:
        d = dict(base)
        d.update(r)
        out.append(d)
    return frame(spark, schemas.PAYLOADS, out)
