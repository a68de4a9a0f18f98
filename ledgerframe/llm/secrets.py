"""Finds credentials in texts: by their form, and by how random they look.

A string with both letters and digits counts as random where the Shannon entropy
of a sliding window reaches the limit of its character class.  Words, numbers,
identifiers of known form and placeholders are on an allow-list.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.tokens import slices

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character class: window, least entropy in bits (a random window has about 3.4 and 4.1).
CLASSES = [(re.compile(r"[0-9a-fA-F-]+"), 20, 3.0), (re.compile(r".+"), 20, 3.7)]
ALLOWED = re.compile(
    r"[^0-9]*|[^A-Za-z]*"  # words or numbers alone
    r"|(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})"  # UUIDs
    r"|(?i:.*(example|placeholder|changeme|0123456789|abcdefgh).*)"
    r"|[A-Za-z]+([_/=-]+([A-Za-z]+|[0-9]+))*"  # names, paths and slugs
)
KINDS = ["assign", "access", "hex", "entropy"]


def random_spans(text: str, window: int, least: float) -> Iterator[tuple[int, int]]:
    """Maximal stretches of ``text`` whose windows all reach ``least`` bits, from counts kept step by step."""
    # A character joins before the oldest leaves, so one may be there window + 1 times.
    terms = [0.0] + [n * log2(n) for n in range(1, window + 2)]
    counts: dict[str, int] = {}
    total, begin = 0.0, None
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        total += terms[n + 1] - terms[n]
        counts[char] = n + 1
        if end > window:
            old = text[end - window - 1]
            n = counts[old]
            total += terms[n - 1] - terms[n]
            counts[old] = n - 1
        high = end >= window and log2(window) - total / window >= least
        if high and begin is None:
            begin = end - window
        elif not high and begin is not None:
            yield begin, end - 1
            begin = None
    if begin is not None:
        yield begin, len(text)


def secret_spans(text: str, assigned: bool, long: bool) -> list[tuple[int, int, str]]:
    """(start, end, kind) by start; the flags say whether the text can hold assignments or long strings at all."""
    spans = []
    if assigned:
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if long:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
        spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
        known = sorted(spans)
        for m in CANDIDATE.finditer(text):
            if ALLOWED.fullmatch(m[0]):
                continue
            window, least = next((w, h) for form, w, h in CLASSES if form.fullmatch(m[0]))
            for begin, end in random_spans(m[0], window, least):
                begin, end = begin + m.start(), end + m.start()
                if not any(a < end and begin < b for a, b, _ in known):
                    spans.append((begin, end, "entropy"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id and its secrets as an array of (kind, start, end).

    Offsets count code points and the end is exclusive.  A null text holds none.
    Assignments, access keys and hex keys are always reported; random strings
    only where they touch none of those.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            texts = pc.fill_null(part["text"], "")
            # Linear scans find the few texts that the patterns below can match.
            assigned = pc.match_substring_regex(texts, r"""(?i)(passw|secret|token|key)[ord]*["']? *[:=]""").to_pylist()
            long = pc.match_substring_regex(texts, CANDIDATE.pattern.removesuffix(",}") + "}").to_pylist()
            found = [
                [{"kind": kind, "start": a, "end": b} for a, b, kind in secret_spans(texts[i].as_py(), assigned[i], long[i])]
                if assigned[i] or long[i]
                else []
                for i in range(len(texts))
            ]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.list_(span))], names=["doc_id", "secrets"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document, counts of its secrets by kind, all spans as text, and a digest of those found by form."""
    found = find_secrets(docs)

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_form = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
