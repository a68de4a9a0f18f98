"""Judges texts by rules that are evaluated once and can be combined at will later.

Each text is measured once and every rule leaves one bit: whether the text fails
it.  Measurements and bits are stored as a ledger.  A policy is a set of rules,
so changing it, or asking what it would do without one of its rules, reads the
ledger's bits and never a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.tokens import INVERSE, MULTIPLIER, mixed, slices, text_bytes
from ledgerframe.llm.words import characters_before, word_bounds

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SLICE_BYTES = 2 << 20
WINDOW = 3

# A text fails a rule where the condition holds.  A rule's place is its bit in
# stored ledgers: add new ones at the end, and never change or remove one.
RULES = {
    "few words": "n_words < 50",
    "repeated words": "100 * n_repeat_words > 50 * n_words",
    "odd word length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "2 * n_dup_lines > n_lines",
}
BASE = ("few words", "repeated words")
POLICIES = {1: BASE, 2: tuple(RULES)}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span."""
    rising = np.cumprod(np.full(len(data), MULTIPLIER))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * rising)])
    falling = np.cumprod(np.full(len(data), INVERSE))
    return mixed((sums[ends] - sums[begins]) * falling[begins])


def copies(keys: np.ndarray) -> np.ndarray:
    """How many times each key occurs."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[which]


def measure(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The MEASURES of each text."""
    texts = len(starts) - 1

    def of_text(places: np.ndarray) -> np.ndarray:
        return np.searchsorted(starts, places, "right") - 1

    def in_texts(places: np.ndarray) -> np.ndarray:
        return np.bincount(of_text(places), minlength=texts)

    def own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        return mixed(hashes + text.astype(np.uint64) * MULTIPLIER)

    begins, ends = word_bounds(data)
    text, words = of_text(begins), span_hashes(data, begins, ends)
    chars = np.append(characters_before(data)[ends] - characters_before(data)[begins], 0)

    line_ends = np.flatnonzero(data == 10)
    line_begins = np.concatenate([[0], line_ends[:-1] + 1])
    filled = np.searchsorted(begins, line_begins) < np.searchsorted(begins, line_ends)
    line_begins, line_ends = line_begins[filled], line_ends[filled]
    lines = own(span_hashes(data, line_begins, line_ends), of_text(line_begins))
    first = np.unique(lines, return_index=True)[1]

    windows = words[: 1 - WINDOW].copy() if len(words) >= WINDOW else words[:0]
    for i in range(1, WINDOW):
        windows = mixed(windows * MULTIPLIER + words[i : i + len(windows)])
    whole = np.flatnonzero(text[: len(windows)] == text[len(text) - len(windows) :])
    again = whole[copies(own(windows[whole], text[whole])) > 1]
    repeated = np.zeros(len(words), bool)
    for i in range(WINDOW):
        repeated[again + i] = True

    sums = np.concatenate([[0], np.cumsum(chars)])
    first_word = np.searchsorted(begins, starts)
    n_lines = in_texts(line_begins)
    return [
        np.diff(first_word), np.diff(sums[first_word]), in_texts(np.flatnonzero(SYMBOLS[data])),
        n_lines, n_lines - in_texts(line_begins[first]), in_texts(begins[repeated]),
    ]


def rule_bits(rules: Sequence[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, its MEASURES, and ``failed``, one bit for each of RULES.

    Words are divided by ASCII white space.  Lines count if they have a word, and
    as repeated if an earlier line is the same; a word is repeated if it lies in a
    run of three words that the text has twice or more.  A null text has no words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, most=SLICE_BYTES)):
            measures = map(pa.array, measure(*text_bytes(part["text"])))
            yield pa.RecordBatch.from_arrays([part["doc_id"], *measures], names=["doc_id", *MEASURES])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = texts.mapInArrow(scan, ", ".join(f"{name} long" for name in ["doc_id", *MEASURES]))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def fails(rules: Sequence[str]) -> Column:
    """Whether a row of the ledger fails one of the rules."""
    return F.col("failed").bitwiseAND(F.lit(rule_bits(rules))) != 0


def rule_ablations(ledger: DataFrame, policies: dict[int, Sequence[str]] = POLICIES) -> DataFrame:
    """How many documents each rule of each policy rejects: policy, rule, rejected, rejected_alone.

    Those that it rejects alone would be kept without it.  Rules that reject nothing have no row.
    """
    rules = [(version, rule, rule_bits([rule]), rule_bits(rules)) for version, rules in policies.items() for rule in rules]
    names = ("policy", "rule", "bit", "mask")
    chosen = F.inline(F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)]) for row in rules]))
    # Few sets of bits occur, so everything behind the first aggregation is small.
    hit = ledger.groupBy("failed").agg(F.count("*").alias("n")).select("failed", "n", chosen).where("failed & bit <> 0")
    return hit.groupBy("policy", "rule").agg(
        F.sum("n").alias("rejected"), F.sum(F.when(F.expr("failed & mask = bit"), F.col("n")).otherwise(0)).alias("rejected_alone")
    )


def judged(ledger: DataFrame, policy: int = max(POLICIES)) -> DataFrame:
    """Adds base_failed, the policy's number, whether it keeps the document, and the rule that alone stands against it, if one does."""
    failed = F.col("failed").bitwiseAND(F.lit(rule_bits(POLICIES[policy])))
    only = F.create_map(*[F.lit(x) for rule in POLICIES[policy] for x in (rule_bits([rule]), rule)])
    return ledger.select(
        "*", fails(BASE).alias("base_failed"), F.lit(policy).alias("policy"), (failed == 0).alias("kept"), only[failed].alias("only_rule")
    )
