"""Groups documents whose texts are nearly the same.

A text is the multiset of its runs of five words; two texts are linked if their
weighted Jaccard similarity is at least 0.8.  Candidates come from DartMinHash:
each run, by its weight, receives hashed darts with random ranks, each dart hits
one coordinate, and the lowest rank there is the signature.  Long texts keep few
darts for each run, so the cost follows the text, not text times signature.
Texts that share a band of four coordinates lie in one bucket.

Exact copies count once, and so do buckets that hold the same texts.  A task gets
whole buckets and compares their texts exactly, but only as far as they are still
in different groups; it returns one link for each two groups that it joins, never
a row for each pair.  Buckets too large for a task are dealt out in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.components import components
from ledgerframe.llm.storage import staged
from ledgerframe.llm.tokens import MULTIPLIER, mixed, slices, text_bytes, word_hashes

WORDS = 5
COORDINATES, ROWS = 128, 4  # 32 bands: a pair of similarity 0.8 shares none once in 20 million times
LEAST = 0.8
BLOCK = 2 << 20  # runs of words that a task compares at once; they bound its memory


def weighted_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts, each run of words and the text it is in; also a hash of each text's words in order.

    The n-th time that a run occurs in a text it gets another hash, so a multiset
    becomes a set.  A text of fewer than five words is one run; one without words has none.
    """
    begins, words = word_hashes(data)
    begins, words = begins[words != 0], words[words != 0]
    first = np.searchsorted(begins, starts)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(first))
    place = np.arange(len(words))
    ends = first[1:][text]
    runs = np.zeros(len(words), np.uint64)
    for i in range(WORDS):
        there = place + i < ends
        runs += np.where(there, mixed(words[np.minimum(place + i, len(words) - 1)] + np.uint64(i)), np.uint64(0)) if len(words) else 0
    whole = (place + WORDS <= ends) | (place == first[:-1][text])
    in_turn = mixed(words + (place - first[:-1][text]).astype(np.uint64) * MULTIPLIER)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(in_turn, dtype=np.uint64)])
    order_hash = mixed(sums[first[1:]] - sums[first[:-1]])
    text, runs = text[whole], mixed(runs[whole])
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    group = np.flatnonzero(new)
    times = np.arange(len(runs)) - np.repeat(group, np.diff(np.append(group, len(runs))))
    return mixed(runs + times.astype(np.uint64) * MULTIPLIER), text, order_hash


def dart_signatures(runs: np.ndarray, text: np.ndarray, texts: int, reach: float = 0.0) -> np.ndarray:
    """One row of COORDINATES hashes for each text; texts without runs keep zeros.

    A dart's rank is the time of an arrival at its run.  Only ranks up to
    ``reach`` / runs are thrown; texts with an empty coordinate are thrown again, further.
    """
    reach = reach or COORDINATES * (np.log(COORDINATES) + 3)
    weight = np.bincount(text, minlength=texts)
    best, hit = np.full(texts * COORDINATES, np.inf), np.zeros(texts * COORDINATES, np.uint64)
    rank, dart = np.zeros(len(runs)), np.zeros(1, np.uint64)
    at, most = np.arange(len(runs)), (reach / np.maximum(weight, 1))[text]
    while len(at):
        dart += np.uint64(1)
        hashes = mixed(runs[at] + dart * MULTIPLIER)
        rank = rank - np.log(((hashes >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
        near = rank <= most[at]
        at, rank, hashes = at[near], rank[near], mixed(hashes[near])
        cell = text[at] * COORDINATES + (hashes % np.uint64(COORDINATES)).astype(np.int64)
        np.minimum.at(best, cell, rank)
        lowest = rank == best[cell]
        hit[cell[lowest]] = hashes[lowest]
    hit = hit.reshape(texts, COORDINATES)
    open_ = np.isinf(best).reshape(texts, COORDINATES).any(axis=1) & (weight > 0)
    if open_.any():
        again = np.flatnonzero(open_[text])
        number = np.cumsum(open_) - 1
        hit[open_] = dart_signatures(runs[again], number[text[again]], int(open_.sum()), 2 * reach)
    return hit


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, version and text; the version tells rows apart that share an id but not their text."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    return texts.select("doc_id", F.xxhash64("text").alias("version"), "text")


def _signed(docs: DataFrame) -> DataFrame:
    """A row for each text with words: its number of runs, a hash of its words in order, and its bands' hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, most=2 << 20)):
            runs, text, words = weighted_runs(*text_bytes(part["text"]))
            darts = dart_signatures(runs, text, len(part)).reshape(len(part), -1, ROWS)
            bands = (darts * np.arange(1, ROWS + 1, dtype=np.uint64) * MULTIPLIER).sum(axis=2, dtype=np.uint64)
            bands = mixed(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
            sizes = np.bincount(text, minlength=len(part))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel()))
            columns = [part["doc_id"], part["version"], pa.array(sizes), pa.array(words.view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "version", "size", "words", "bands"]).filter(pa.array(sizes > 0))

    return _texts(docs).mapInArrow(sign, "doc_id long, version long, size long, words long, bands array<long>")


def joining_links(runs: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar texts of different groups, as few as join all groups that have any.

    ``runs`` holds the runs of one text after the other.  Once all texts outside
    the largest group have met all others, no link between two groups is left.
    """
    starts = np.cumsum(sizes) - sizes
    runs = np.unique(runs, return_inverse=True)[1]
    group, met = np.unique(group, return_inverse=True)[1], np.zeros(len(sizes), bool)
    held, links = np.zeros(len(runs), bool), []
    while True:
        waiting = np.flatnonzero(~met & (group != np.bincount(group).argmax()))
        if not len(waiting):
            return links
        one = int(waiting[0])
        own = runs[starts[one] : starts[one] + sizes[one]]
        held[own] = True
        shared = np.add.reduceat(held[runs], starts, dtype=np.int64)
        held[own] = False
        met[one] = True
        near = np.flatnonzero((shared / (sizes + sizes[one] - shared) >= LEAST) & (group != group[one]))
        joined, first = np.unique(group[near], return_index=True)
        links += [(one, int(other)) for other in near[first]]
        group[np.isin(group, joined)] = group[one]


def _links(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between the texts of each place, from rows of place, doc_id, version and group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["place", "doc_id", "group"]
        rows, runs = np.zeros((0, 4), np.int64), np.zeros(0, np.uint64)

        def links(last: int) -> pa.RecordBatch:
            """All links of the first ``last`` rows."""
            found, firsts = [], np.unique(rows[:last, 0], return_index=True)[1]
            ends = np.concatenate([[0], np.cumsum(rows[:, 3])])
            for begin, end in zip(firsts, np.append(firsts[1:], last)):
                pairs = joining_links(runs[ends[begin] : ends[end]], rows[begin:end, 3], rows[begin:end, 2])
                found += [(rows[begin + a, 1], rows[begin + b, 1]) for a, b in pairs]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for part in (part for batch in batches for part in slices(batch, most=2 << 20)):
            more, text, _ = weighted_runs(*text_bytes(part["text"]))
            columns = [part[name].to_numpy() for name in names]
            rows = np.concatenate([rows, np.stack([*columns, np.bincount(text, minlength=len(part))], axis=1)])
            runs = np.concatenate([runs, more])
            # The last place may go on in the next part.
            last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            yield links(last)
            rows, runs = rows[last:], runs[rows[:last, 3].sum() :]
        yield links(len(rows))

    placed = rows.join(_texts(docs), ["doc_id", "version"]).select("place", "doc_id", "group", "text")
    return placed.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a long, b long")


def _far_links(members: DataFrame, groups: DataFrame, docs: DataFrame, block: int) -> DataFrame:
    """Links within buckets of several blocks, whose texts have met only within their block.

    Everything outside a bucket's largest group meets the whole bucket.
    """
    members = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.withColumn("group", F.coalesce("component", "doc_id")).drop("component")
    sizes = members.groupBy("bucket", "group").agg(F.sum("size").alias("size"))
    largest = sizes.groupBy("bucket").agg(F.max_by("group", F.struct("size", "group")).alias("largest"), (F.sum("size") - F.max("size")).alias("rest"))
    members = members.join(largest.where("rest > 0"), "bucket").withColumn("others", F.ceil(F.col("rest") / block))
    own, other = F.pmod(F.hash("doc_id"), "blocks"), F.pmod(F.hash("doc_id"), "others")

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    all_ = members.select("*", every("others").alias("other")).withColumn("own", own.cast("long"))
    rest = members.where("group <> largest").select("*", every("blocks").alias("own")).withColumn("other", other.cast("long"))
    rows = all_.unionByName(rest).select(F.xxhash64("bucket", "own", "other").alias("place"), "doc_id", "version", "group")
    return _links(rows.distinct(), docs)


def near_duplicate_groups(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """(doc_id, group_id, kept) for each document; a group is named by its smallest doc_id, which is kept.

    Null, empty and blank texts are never duplicates.  Rows that share a doc_id
    count as one document; rows without one are left out.
    """
    signed = staged(_signed(docs), "signatures")
    # Copies, word by word, are one text from here on, in the name of the smallest id.
    copies = signed.groupBy("words", "size").agg(F.min("doc_id").alias("first"))
    members = staged(signed.join(copies, ["words", "size"]).withColumn("bands", F.expr("IF(doc_id = first, bands, NULL)")).drop("words"), "copies")
    banded = members.where("doc_id = first").select("doc_id", "version", "size", F.explode("bands").alias("bucket"))
    name = F.xxhash64("doc_id", "version")
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.min("doc_id").alias("leader"),
        F.bit_xor(name).alias("texts"), F.sum(F.pmod(name, F.lit(1 << 31))).alias("sum"),
    )
    different = buckets.where("n > 1").groupBy("n", "total", "leader", "texts", "sum").agg(F.min("bucket").alias("bucket"))
    shared = banded.join(different.select("bucket", "leader", F.ceil(F.col("total") / block).alias("blocks")), "bucket")
    shared = staged(shared, "buckets")

    # The leader is in every block, so that those near it meet in one group.
    own = F.array(F.pmod(F.hash("doc_id"), "blocks").cast("long"))
    blocks = F.when(F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(own)
    rows = shared.select("bucket", "doc_id", "version", F.explode(blocks).alias("own"))
    links = _links(rows.select(F.xxhash64("bucket", "own").alias("place"), "doc_id", "version", F.col("doc_id").alias("group")), docs)
    # A document with several texts joins their groups.
    first = members.groupBy("doc_id").agg(F.min("first").alias("b"), F.max("first").alias("a")).where("a <> b")
    several = members.join(first.select("doc_id", "b"), "doc_id").where("first <> b").select(F.col("first").alias("a"), "b")
    links = staged(links.unionByName(several), "near-links")
    groups = components(links)
    large = shared.where("blocks > 1")
    if not large.isEmpty():
        groups = components(links.unionByName(_far_links(large, groups, docs, block)))

    ids = docs.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    texts = members.groupBy("doc_id").agg(F.min("first").alias("node"))
    found = ids.join(texts, "doc_id", "left").join(groups, "node", "left")
    group = F.coalesce("component", "node", "doc_id")
    return found.select("doc_id", group.alias("group_id"), (F.col("doc_id") == group).alias("kept"))
