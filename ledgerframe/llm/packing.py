"""Packs tokenized documents into training sequences of one length.

This is the cutting-stock problem.  A document longer than a sequence is cut
into full sequences and a rest; all other documents stay whole.  Only the
histogram of piece lengths, which has a fixed size, is planned centrally:

1. A linear program picks how often to use each pattern (a set of lengths that
   fits one sequence).  New patterns come from a knapsack, priced by the program.
2. The numbers are rounded down, and what is left over is filled greedily.
3. Each piece, by its rank among those of its length, finds its sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.storage import staged
from ledgerframe.llm.tokens import encoder, slices

# Lengths are planned in steps of a sequence's 256th part, rounded up.
STEPS = 256
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size int, task int, place long"


def _pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """One row for each piece, with its size in steps and its place among its task's pieces of that size."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(STEPS + 1, np.int64)
        for part in (part for batch in batches for part in slices(batch)):
            ids, bounds = encoder(vocabulary).encode(part["text"], end_id)
            data = memoryview(ids.astype("<u4")).cast("B")
            total = np.diff(bounds)
            count = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            length = np.minimum(capacity, total[doc] - start)
            first = bounds[doc] + start
            size = -(-length * STEPS // capacity)
            place = pd.Series(size).groupby(size).cumcount().to_numpy() + seen[size]
            seen += np.bincount(size, minlength=STEPS + 1)
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            columns = [start, length, np.array(crc, np.int64), total[doc], size.astype(np.int32), np.full(len(doc), task, np.int32), place]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size", "task", "place"]
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(doc)), *map(pa.array, columns)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of sizes within the capacity, by the unbounded knapsack's dynamic program."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        with_item = value[room - sizes[:fits]] + prices[:fits]
        best = int(with_item.argmax()) if fits else -1
        if fits and with_item[best] > value[room - 1] + 1e-12:
            value[room], choice[room] = with_item[best], best
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], pattern


class _Basis:
    """The program's patterns, one in each column, and the inverse of that matrix.

    Sums are left to einsum: a threaded matrix library may hang in a process
    that has started a Java machine.
    """

    def __init__(self, n: int):
        self.columns, self.inverse = np.eye(n), np.eye(n)

    def solve(self, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", self.inverse, right)

    def replace(self, at: int, column: np.ndarray, solved: np.ndarray) -> None:
        row = self.inverse[at] / solved[at]
        self.inverse -= np.outer(solved, row)
        self.inverse[at] = row
        self.columns[:, at] = column


def _first_patterns(sizes: np.ndarray, need: np.ndarray, capacity: int) -> _Basis:
    """Patterns to start from: always the largest sizes of which any are left.

    Each uses up one more size, so they are independent and pack all items.
    """
    left, there, basis = need.copy(), np.ones(len(sizes), bool), _Basis(len(sizes))
    while there.any():
        column, room = np.zeros(len(sizes)), capacity
        for i in np.flatnonzero(there)[::-1]:
            column[i] = min(room // sizes[i], max(1, np.ceil(left[i])))
            room -= int(column[i]) * sizes[i]
        held = np.flatnonzero(column)
        ratio = left[held] / column[held]
        left[held] = np.maximum(left[held] - ratio.min() * column[held], 0)
        ended = int(held[ratio.argmin()])  # of two that end together, one stays with none left
        there[ended] = False
        basis.replace(ended, column, column)
    return basis


def plan_patterns(counts: np.ndarray, capacity: int = STEPS, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns (items of each size) and how often to use each, so that all ``counts`` items are packed.

    ``counts[s]`` is the number of items of size s.  Columns are generated until
    the program's value is within ``gap`` of a lower bound: that of the prices,
    or the number of sequences that the items would fill without any padding.
    Should that take too many steps, the patterns so far still pack everything.
    """
    sizes = np.flatnonzero(counts)
    need = counts[sizes].astype(float)
    basis = _first_patterns(sizes, need, capacity)
    bound = (need * sizes).sum() / capacity
    for _ in range(4 * len(sizes)):
        used = basis.solve(need)
        if used.sum() <= (1 + gap) * bound:
            break
        value, pattern = _best_pattern(basis.inverse.sum(axis=0), sizes, capacity)
        bound = max(bound, used.sum() / value)
        enters = basis.solve(pattern)
        ratio = np.where(enters > 1e-9, np.maximum(used, 0) / np.maximum(enters, 1e-9), np.inf)
        basis.replace(int(ratio.argmin()), pattern, enters)
    times = np.floor(np.maximum(basis.solve(need), 0) + 1e-6).astype(np.int64)
    left, plan = counts.astype(np.int64).copy(), []
    for pattern, n in sorted(zip(basis.columns.T.astype(np.int64), times), key=lambda p: -p[1]):
        n = min([int(n), *(left[sizes[pattern > 0]] // pattern[pattern > 0])])
        if n:
            items = np.zeros(len(counts), np.int64)
            items[sizes] = pattern
            left -= n * items
            plan.append((items, n))
    while left.any():
        items, room = np.zeros(len(counts), np.int64), capacity
        for size in np.flatnonzero(left)[::-1]:
            items[size] = min(left[size], room // size)
            room -= size * items[size]
        n = int((left[items > 0] // items[items > 0]).min())
        left -= n * items
        plan.append((items, n))
    return plan


def _seats(plan: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    """For each pattern and size: size, first rank served, first sequence, items in a sequence, first slot."""
    rows, sequence = [], 0
    served = np.zeros(STEPS + 1, np.int64)
    for items, n in plan:
        slot = 0
        for size in np.flatnonzero(items):
            rows.append((size, served[size], sequence, items[size], slot))
            served[size] += n * items[size]
            slot += items[size]
        sequence += n
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies among sequences of ``capacity`` tokens.

    ``vocabulary`` is the content of a ``tokenizers`` file.  A null text counts as
    empty: its document is the end id alone.  A row that is there twice is packed
    twice.  Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset; a sequence's pieces lie without gaps from 0.
    """
    pieces = staged(_pieces(docs, vocabulary, end_id, capacity), "pieces")
    tallies = pieces.groupBy("size", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(STEPS + 1, np.int64)
    for size, n in tallies.groupBy("size").agg(F.sum("n")).collect():  # at most STEPS rows
        counts[size] = n
    size_of, first, sequence, each, slot = _seats(plan_patterns(counts))

    @F.pandas_udf("sequence_id long, slot long")
    def seat(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Sizes take the high bits, so that one search finds size and rank.
        row = np.searchsorted((size_of << 48) + first, (size.to_numpy().astype(np.int64) << 48) + rank.to_numpy(), "right") - 1
        turn = rank.to_numpy() - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + turn // each[row], "slot": slot[row] + turn % each[row]})

    tasks = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = tallies.select("size", "task", F.coalesce(F.sum("n").over(tasks), F.lit(0)).alias("before"))
    seated = pieces.join(before, ["size", "task"]).withColumn("seat", seat("size", F.col("before") + F.col("place")))
    in_sequence = Window.partitionBy("seat.sequence_id").orderBy("seat.slot").rowsBetween(Window.unboundedPreceding, -1)
    return seated.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "seat.sequence_id",
        F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset"),
    )
