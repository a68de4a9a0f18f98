"""Plain-Python versions of the response decoders' rules, for checking the Spark jobs.

They read the response log row by row with the json module and apply each
source's rules directly, without Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1)
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
CONTAINER = {
    "warehouse_query": ("result", "rows"), "pool_snapshot": ("data",), "pool_yield": ("data",),
    "coin_prices": ("prices",), "vault_apy": ("data",), "macro_series": ("observations",),
    "saved_query": ("result", "rows"),
}


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


def load(tables_dir: str, name: str = "payloads") -> list[dict]:
    rows = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    for r in rows:
        if "request" in r:
            r["request"] = dict(r["request"] or [])
        if "fetched_at" in r:
            r["fetched_at"] = _naive(r["fetched_at"])
        r["doc"] = _parse(r.get("body"))
    return rows


_MISSING = object()


def _parse(body):
    try:
        return json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (TypeError, ValueError):
        return _MISSING


def ok(doc):
    return doc is not _MISSING


def path(doc, keys):
    for k in keys:
        if not isinstance(doc, dict) or k not in doc:
            return None
        doc = doc[k]
    return doc


def num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def integer(v):
    return int(v) if isinstance(v, int) and not isinstance(v, bool) else None


def text(v):
    return v if isinstance(v, str) else None


def iso(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    return _naive(t)


def latest(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return best


def contiguous(pages: dict, first: int, terminal=None) -> list[int]:
    out, p = [], first
    while p in pages:
        out.append(p)
        if terminal and terminal(pages[p]):
            break
        p += 1
    return out


def of(rows, source, ok_status=True):
    return [r for r in rows if r["source"] == source and (not ok_status or r["status"] == 200)]


# -- decoders -------------------------------------------------------------------------

def latest_attempts(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r["request_id"], r["page"]), []).append(r)
    out = []
    for (rid, page), rs in groups.items():
        good = [r for r in rs if r["status"] == 200]
        if good:
            w = max(good, key=lambda r: (r["fetched_at"], r["body"], r["source"]))
            out.append((w["source"], rid, w["request"], page, w["fetched_at"], len(rs), w["body"]))
    return out


def rejects(rows):
    out = []
    for r in rows:
        d, reason = r["doc"], None
        if r["status"] != 200:
            reason = "status"
        elif not ok(d):
            reason = "unparseable"
        elif isinstance(d, dict) and isinstance(d.get("error"), dict):
            reason = "error"
        elif r["source"] in CONTAINER and path(d, CONTAINER[r["source"]]) is None:
            reason = "missing_key"
        elif r["source"] == "spot_price" and d == {}:
            reason = "empty"
        if reason:
            out.append((r["source"], r["request_id"], r["page"], r["status"], r["fetched_at"], reason))
    return out


def pool_snapshot(rows):
    out = []
    for r in of(rows, "pool_snapshot"):
        data = path(r["doc"], ("data",)) if ok(r["doc"]) else None
        for e in data if isinstance(data, list) else []:
            e = e if isinstance(e, dict) else {}
            sc = e.get("stablecoin")
            out.append((r["request_id"], r["fetched_at"], text(e.get("pool")), text(e.get("chain")),
                        text(e.get("project")), text(e.get("symbol")), sc if isinstance(sc, bool) else None,
                        num(e.get("volumeUsd7d")), num(e.get("apyPct7D")), num(e.get("apy")), num(e.get("tvlUsd"))))
    return out


def pool_yield_records(rows):
    cands = [r for r in of(rows, "pool_yield") if ok(r["doc"])]
    out = []
    for rid, r in latest(cands, lambda r: r["request_id"], lambda r: r["fetched_at"]).items():
        data = path(r["doc"], ("data",))
        for pos, e in enumerate(data if isinstance(data, list) else []):
            e = e if isinstance(e, dict) else {}
            out.append(dict(request_id=rid, fetched_at=r["fetched_at"], pool=r["request"].get("pool"), pos=pos,
                            timestamp=iso(e.get("timestamp")), apy=num(e.get("apy")), tvlUsd=num(e.get("tvlUsd"))))
    return out


def pool_yield_history(rows):
    return [(x["pool"], x["timestamp"], x["apy"], x["tvlUsd"]) for x in pool_yield_records(rows)]


def query_result_rows(rows):
    cands = [r for r in of(rows, "warehouse_query") if ok(r["doc"]) and isinstance(path(r["doc"], ("result", "rows")), list)]
    chosen = latest(cands, lambda r: (r["request_id"], r["page"]), lambda r: r["fetched_at"])
    by_req = {}
    for (rid, page), r in chosen.items():
        if path(r["doc"], ("result", "rows")):
            by_req.setdefault(rid, {})[page] = r
    out = []
    for rid, pages in by_req.items():
        for p in contiguous(pages, 1):
            r = pages[p]
            for i, e in enumerate(path(r["doc"], ("result", "rows"))):
                e = e if isinstance(e, dict) else {}
                t = e.get("DT")
                out.append((r["request"].get("query_run_id"), p, i + 1,
                            dt.datetime.fromisoformat(t) if isinstance(t, str) else None,
                            num(e.get("BUYING_VOLUME")), num(e.get("SELLING_VOLUME")),
                            integer(e.get("BUY_ORDERS")), integer(e.get("SELL_ORDERS"))))
    return out


def token_spot_price(rows):
    out = []
    chosen = latest(of(rows, "spot_price"), lambda r: r["request_id"], lambda r: (r["fetched_at"], r["body"]))
    for rid, r in chosen.items():
        d = r["doc"]
        m = d if ok(d) and isinstance(d, dict) and all(isinstance(v, dict) for v in d.values()) else None
        token = r["request"].get("token")
        inner = None
        if m is not None:
            inner = m[token] if token in m else m.get(token.lower() if token else None)
        cur = []
        for c in (r["request"].get("quote_currency") or "").split(","):
            c = c.strip(" ").lower()
            if c and c not in cur:
                cur.append(c)
        for c in cur:
            out.append((rid, r["request"].get("network"), token, c, r["fetched_at"],
                        num(inner.get(c)) if isinstance(inner, dict) else None))
    return out


def coin_price_records(rows):
    cands = [r for r in of(rows, "coin_prices") if ok(r["doc"]) and isinstance(path(r["doc"], ("prices",)), list)]
    out = []
    for rid, r in latest(cands, lambda r: r["request_id"], lambda r: r["fetched_at"]).items():
        for pair in path(r["doc"], ("prices",)):
            out.append(dict(coin=r["request"].get("coin"), quote_currency=r["request"].get("quote_currency"),
                            timestamp=EPOCH + dt.timedelta(milliseconds=int(pair[0])), price=num(pair[1]),
                            fetched_at=r["fetched_at"]))
    return out


def coin_price_history(rows):
    return [(x["coin"], x["quote_currency"], x["timestamp"], x["price"]) for x in coin_price_records(rows)]


def coin_price_daily_close(rows):
    groups = {}
    for x in coin_price_records(rows):
        day = x["timestamp"].replace(hour=0, minute=0, second=0, microsecond=0)
        groups.setdefault((x["coin"], x["quote_currency"], day), []).append(x)
    out = []
    for k, xs in groups.items():
        w = max(xs, key=lambda x: (x["timestamp"], x["fetched_at"], x["price"]))
        out.append((*k, w["price"], len({x["timestamp"] for x in xs})))
    return out


def coin_markets(rows):
    chosen = latest(of(rows, "coin_markets"), lambda r: (r["request_id"], r["page"]), lambda r: (r["fetched_at"], r["body"]))
    by_req = {}
    for (rid, page), r in chosen.items():
        if ok(r["doc"]) and isinstance(r["doc"], list) and r["doc"]:
            by_req.setdefault(rid, {})[page] = r
    out = []
    for rid, pages in by_req.items():
        for p in contiguous(pages, 1):
            r = pages[p]
            req = r["request"]
            mode = "ids" if "ids" in req else ("all" if not req else "category")
            for e in r["doc"]:
                e = e if isinstance(e, dict) else {}
                out.append((rid, mode, p, text(e.get("id")), text(e.get("symbol")), num(e.get("current_price")),
                            num(e.get("market_cap")), num(e.get("fully_diluted_valuation")), num(e.get("total_volume"))))
    return out


def _platforms(v):
    if not isinstance(v, dict):
        return None
    return {k: (x if isinstance(x, str) or x is None else json.dumps(x)) for k, x in v.items()}


def coin_list(rows):
    out = []
    for r in of(rows, "coin_list"):
        if ok(r["doc"]) and isinstance(r["doc"], list):
            for e in r["doc"]:
                e = e if isinstance(e, dict) else {}
                out.append((r["request_id"], text(e.get("id")), text(e.get("symbol")), text(e.get("name")),
                            _platforms(e.get("platforms"))))
    return out


def asset_platforms(rows):
    out = []
    for r in of(rows, "asset_platforms"):
        if ok(r["doc"]) and isinstance(r["doc"], list):
            for e in r["doc"]:
                e = e if isinstance(e, dict) else {}
                out.append((r["request_id"], text(e.get("id")), integer(e.get("chain_identifier")),
                            text(e.get("name")), text(e.get("shortname"))))
    return out


def saved_query_latest(rows):
    cands = [r for r in of(rows, "saved_query") if ok(r["doc"]) and isinstance(path(r["doc"], ("result", "rows")), list)]
    out = []
    for q, r in latest(cands, lambda r: r["request"].get("query_num"), lambda r: (r["fetched_at"], r["request_id"])).items():
        ex = r["doc"].get("execution_id")
        for i, e in enumerate(path(r["doc"], ("result", "rows"))):
            e = e if isinstance(e, dict) else {}
            day = e.get("day")
            day = dt.date.fromisoformat(day) if isinstance(day, str) and DATE.match(day) else None
            out.append((q, text(ex), i + 1, day, text(e.get("protocol")), num(e.get("volume_usd")), text(e.get("note"))))
    return out


def vault_apy_history(rows):
    cands = [r for r in of(rows, "vault_apy") if ok(r["doc"])]
    chosen = latest(cands, lambda r: (r["request_id"], r["page"]), lambda r: r["fetched_at"])
    by_req = {}
    for (rid, page), r in chosen.items():
        by_req.setdefault(rid, {})[page] = r

    def terminal(r):
        n = path(r["doc"], ("next_page",))
        return not isinstance(n, int) or isinstance(n, bool) or n == 0

    out = []
    for rid, pages in by_req.items():
        for p in contiguous(pages, 0, terminal):
            r = pages[p]
            q = r["request"]
            data = path(r["doc"], ("data",))
            for e in data if isinstance(data, list) else []:
                e = e if isinstance(e, dict) else {}
                t = integer(e.get("timestamp"))
                out.append((q.get("network"), q.get("address"), q.get("interval"), q.get("granularity"), p,
                            EPOCH + dt.timedelta(seconds=t) if t is not None else None, num(e.get("apy"))))
    return out


def _date(s):
    if not isinstance(s, str) or not DATE.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d")
    except ValueError:
        return None


def _observations(rows):
    cands = [r for r in of(rows, "macro_series") if ok(r["doc"]) and isinstance(path(r["doc"], ("observations",)), list)]
    out = []
    for rid, r in latest(cands, lambda r: r["request_id"], lambda r: r["fetched_at"]).items():
        q = r["request"]
        ranged = "start_date" in q and "end_date" in q
        lo, hi = _date(q.get("start_date")), _date(q.get("end_date"))
        for o in path(r["doc"], ("observations",)):
            o = o if isinstance(o, dict) else {}
            d = _date(o.get("date"))
            kept = (not ranged) or (d is not None and lo is not None and hi is not None and lo <= d <= hi)
            v = o.get("value")
            out.append((q.get("series"), text(o.get("date")), v if isinstance(v, str) else None, d, kept))
    return out


def macro_observations(rows):
    return [(s, d, v) for s, d, v, _, kept in _observations(rows) if kept]


def macro_series(rows):
    out = []
    for s, _, v, d, kept in _observations(rows):
        if kept and d is not None:
            out.append((s, d, float(v.strip(" ")) if v is not None and PLAIN.match(v.strip(" ")) else None))
    return out


def concat_pages(rows):
    sources = {"warehouse_query": 1, "coin_markets": 1, "vault_apy": 0}
    la = [x for x in latest_attempts([r for r in rows if r["source"] in sources])]
    by_req = {}
    for source, rid, req, page, fetched, attempts, body in la:
        doc = _parse(body)
        if source == "coin_markets":
            items = doc if ok(doc) and isinstance(doc, list) else None
        else:
            items = path(doc, CONTAINER[source]) if ok(doc) else None
            items = items if isinstance(items, list) else None
        n = len(items) if items is not None else 0
        usable = ok(doc) if source == "vault_apy" else n > 0
        if usable:
            nxt = path(doc, ("next_page",)) if ok(doc) else None
            term = source == "vault_apy" and (not isinstance(nxt, int) or isinstance(nxt, bool) or nxt == 0)
            by_req.setdefault((source, rid), {})[page] = (n, term)
    out = []
    for (source, rid), pages in by_req.items():
        counted = contiguous(pages, sources[source], (lambda x: x[1]) if source == "vault_apy" else None)
        total = sum(pages[p][0] for p in counted)
        out += [(source, rid, p, pages[p][0], total) for p in counted]
    return out


def pool_screen(rows, threshold=1_000_000.0, k=5):
    out = []
    for r in of(rows, "pool_snapshot"):
        data = path(r["doc"], ("data",)) if ok(r["doc"]) else None
        if not isinstance(data, list):
            continue
        picks = [e for e in data if isinstance(e, dict) and e.get("stablecoin") is True
                 and num(e.get("volumeUsd7d")) is not None and num(e.get("volumeUsd7d")) > threshold]
        picks.sort(key=lambda e: (num(e.get("apyPct7D")) is None, -(num(e.get("apyPct7D")) or 0.0),
                                  text(e.get("pool")) is not None, text(e.get("pool")) or ""))
        out += [(r["request_id"], i + 1, text(e.get("pool"))) for i, e in enumerate(picks[:k])]
    return out


def yield_research(rows, threshold=1_000_000.0, k=5):
    snaps = [r for r in of(rows, "pool_snapshot") if ok(r["doc"])]
    if not snaps:
        return []
    newest = max(snaps, key=lambda r: (r["fetched_at"], r["request_id"]))["request_id"]
    screen = {pool: rank for rid, rank, pool in pool_screen(rows, threshold, k) if rid == newest}
    return [(screen[x["pool"]], x["pool"], x["timestamp"], x["apy"]) for x in pool_yield_records(rows) if x["pool"] in screen]


def filter_pools(rows, pool):
    return [(x["timestamp"], x["apy"]) for x in pool_yield_records(rows) if x["pool"] == pool]


def _coin_docs(rows):
    cands = [r for r in of(rows, "coin_detail") if ok(r["doc"])]
    return latest(cands, lambda r: r["request"].get("coin"), lambda r: (r["fetched_at"], r["request_id"]))


def token_contracts(rows, chain_map):
    out = {}
    for coin, r in _coin_docs(rows).items():
        plats = path(r["doc"], ("platforms",))
        if isinstance(plats, dict):
            for key, value in plats.items():
                if key in chain_map:
                    out[(coin, chain_map[key])] = value if isinstance(value, str) or value is None else json.dumps(value)
    return [(c, n, v) for (c, n), v in out.items()]


def token_decimals(rows, chain_map):
    networks = sorted(set(chain_map.values()))
    out = {}
    for coin, r in _coin_docs(rows).items():
        details = path(r["doc"], ("detail_platforms",))
        if not isinstance(details, dict) or not details:
            for n in networks:
                out[(coin, n)] = 6
            continue
        for key, value in details.items():
            if key in chain_map:
                if isinstance(value, dict) and "decimal_place" in value:
                    d = value["decimal_place"]
                    out[(coin, chain_map[key])] = int(d) if isinstance(d, (int, str)) and str(d).lstrip("-").isdigit() else None
                else:
                    out[(coin, chain_map[key])] = 6
    return [(c, n, d) for (c, n), d in out.items()]


def token_usd_price(rows):
    out = []
    for coin, r in _coin_docs(rows).items():
        doc, price = r["doc"], 1.0
        node = doc
        for k in ("market_data", "current_price", "usd"):
            if not isinstance(node, dict) or k not in node:
                node = _MISSING
                break
            node = node[k]
        if node is not _MISSING:
            price = num(node) if node is not None else None
        out.append((coin, price))
    return out


def coin_list_contracts(rows, chain_map):
    cands = [r for r in of(rows, "coin_list") if ok(r["doc"]) and isinstance(r["doc"], list)]
    out = set()
    for rid, r in latest(cands, lambda r: r["request_id"], lambda r: r["fetched_at"]).items():
        for e in r["doc"]:
            if not isinstance(e, dict) or not isinstance(e.get("platforms"), dict):
                continue
            for key, value in e["platforms"].items():
                if key and key in chain_map:
                    a = value.lower().strip(" ") if isinstance(value, str) else None
                    out.add((text(e.get("id")), text(e.get("symbol")), chain_map[key], a or None))
    return list(out)
