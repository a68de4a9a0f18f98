"""Writes token ids as Huffman-coded files and reads them back.

Codes are canonical and at most 16 bits long, made from the counts of all ids,
so a table of 2^16 entries decodes any of them.  Each document is a block of its
own with the bit offset of every 256th id: long texts are decoded at many places
at once, and one document can be read without the others.

A folder holds ``codebook`` (id, bits) and ``blocks`` (part, doc_id, n_tokens,
offsets, payload), both Parquet.  Parts and the rows in them rise by doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerframe.llm.storage import staged
from ledgerframe.llm.tokens import encoder, slices

MOST_BITS = 16
STRIDE = 256


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Bits of each id's code, 0 for ids that don't occur, by the package-merge method."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    bits = np.zeros(len(counts), np.uint8)
    if len(used) == 1:
        bits[used] = 1
    if len(used) < 2:
        return bits
    leaves = counts[used].astype(np.float64)
    weights, single = leaves, []
    for _ in range(most - 1):
        single.append(None)
        pairs = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        weights, single[-1] = both[order], order < len(leaves)
    take = 2 * len(used) - 2
    for is_leaf in reversed(single):
        n = int(is_leaf[:take].sum())
        bits[used[:n]] += 1
        take = 2 * (take - n)
    bits[used[:take]] += 1
    return bits


def codes(bits: np.ndarray) -> np.ndarray:
    """The canonical code of each id: by length, then by id, counting up."""
    order = np.lexsort((np.arange(len(bits)), bits))
    order = order[bits[order] > 0]
    spans = np.int64(1) << (MOST_BITS - bits[order].astype(np.int64))
    out = np.zeros(len(bits), np.int64)
    out[order] = (np.cumsum(spans) - spans) >> (MOST_BITS - bits[order].astype(np.int64))
    return out


def encode(ids: np.ndarray, bounds: np.ndarray, bits: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Payload of all documents, each from a whole byte on, the byte bounds, and each id's bit offset in its document."""
    size = bits[ids].astype(np.int64)
    after = np.concatenate([[0], np.cumsum(size)])
    doc_bits = np.diff(after[bounds])
    ends = np.concatenate([[0], np.cumsum((doc_bits + 7) // 8)])
    doc = np.repeat(np.arange(len(doc_bits)), np.diff(bounds))
    offset = after[:-1] - after[bounds[:-1]][doc]
    at = ends[:-1][doc] * 8 + offset
    # A code touches at most two neighbouring 32-bit words. Codes don't overlap,
    # so adding them is as good as joining their bits.
    shifted = code[ids] << (64 - (at & 31) - size)
    words = int(ends[-1]) // 4 + 2
    total = np.bincount(at >> 5, (shifted >> 32) & 0xFFFFFFFF, words) + np.bincount((at >> 5) + 1, shifted & 0xFFFFFFFF, words)
    return total.astype(np.uint32).astype(">u4").tobytes(), ends, offset


def decoding_table(bits: np.ndarray) -> np.ndarray:
    """The id that any 16 bits begin with."""
    order = np.lexsort((np.arange(len(bits)), bits))
    order = order[bits[order] > 0]
    table = np.repeat(order, 1 << (MOST_BITS - bits[order].astype(np.int64)))
    return np.pad(table, (0, (1 << MOST_BITS) - len(table)))


def decode(payload: np.ndarray, starts: np.ndarray, counts: np.ndarray, bits: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Reads ``counts`` ids (at most STRIDE) from each bit offset in ``starts``, all at the same time."""
    padded = np.pad(payload, (0, 4)).astype(np.uint32)
    window = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
    at, last = starts.copy(), 8 * len(payload)
    out = np.empty((STRIDE, len(starts)), np.uint32)
    for step in range(int(counts.max(initial=0))):
        ids = table[(window[at >> 3] >> (16 - (at & 7)).astype(np.uint32)) & 0xFFFF]
        out[step] = ids
        at = np.minimum(at + bits[ids], last)
    return out.T[np.arange(STRIDE) < counts[:, None]]


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> None:
    """Encodes every document's text, followed by ``end_id``, into ``folder``.

    ``vocabulary`` is the content of a ``tokenizers`` file.  A null text counts as
    empty.  Rows that share a doc_id all stay, in the order of their ids' checksum.
    Files hold ids up to 65,535; a vocabulary with larger ones raises ValueError.
    """
    largest = max(end_id, *Tokenizer.from_str(vocabulary).get_vocab().values())
    if largest >= 1 << 16:
        raise ValueError(f"token id {largest} is over 65535")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            ids, bounds = encoder(vocabulary).encode(part["text"], end_id)
            packed = pa.BinaryArray.from_buffers(
                pa.binary(), len(part), [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u2"))]
            )
            yield pa.RecordBatch.from_arrays([part["doc_id"], packed], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tokens = staged(texts.mapInArrow(tokenize, "doc_id long, ids binary"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for row in batch["ids"]:
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for i, n in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[i] = n  # one row for each id of the vocabulary
    bits = code_lengths(counts)
    code = codes(bits)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "ids", 2 << 20)):
            rows = [np.frombuffer(row.as_buffer(), "<u2") for row in part["ids"]]
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
            payload, ends, offset = encode(np.concatenate(rows), bounds, bits, code)
            offsets = [offset[a:b:STRIDE] for a, b in zip(bounds, bounds[1:])]
            columns = [
                part["doc_id"],
                pa.array(np.diff(bounds)),
                pa.array([zlib.crc32(r.astype("<u4")) for r in rows], pa.int64()),
                pa.array(offsets, pa.list_(pa.int64())),
                pa.array([payload[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "check", "offsets", "payload"])

    schema = "doc_id long, n_tokens long, check long, offsets array<long>, payload binary"
    blocks = tokens.mapInArrow(compress, schema).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "check")
    blocks.withColumn("part", F.spark_partition_id()).drop("check").write.parquet(f"{folder}/blocks")
    codebook = [(int(i), int(bits[i])) for i in np.flatnonzero(bits)]
    docs.sparkSession.createDataFrame(codebook, "id int, bits int").coalesce(1).write.parquet(f"{folder}/codebook")


def _decoded(spark: SparkSession, folder: str, schema: str, result) -> DataFrame:
    """Decodes all documents; ``result(ids, bounds)`` gives the column that follows part, doc_id and n_tokens."""
    bits = np.zeros(1 << 16, np.uint8)
    for i, n in spark.read.schema("id int, bits int").parquet(f"{folder}/codebook").collect():
        bits[i] = n
    table = decoding_table(bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "payload", 2 << 20)):
            rows = [np.frombuffer(row.as_buffer(), np.uint8) for row in part["payload"]]
            begins = np.cumsum([0, *map(len, rows)])[:-1] * 8
            n = part["n_tokens"].to_numpy()
            lanes = -(-n // STRIDE)
            which = np.repeat(np.arange(len(n)), lanes)
            turn = np.arange(len(which)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
            starts = part["offsets"].flatten().to_numpy() + begins[which]
            ids = decode(np.concatenate(rows), starts, np.minimum(STRIDE, n[which] - turn * STRIDE), bits, table)
            bounds = np.concatenate([[0], np.cumsum(n)])
            yield pa.RecordBatch.from_arrays(
                [part["part"], part["doc_id"], part["n_tokens"], result(ids, bounds)], names=["part", "doc_id", "n_tokens", "result"]
            )

    blocks = spark.read.schema("part int, doc_id long, n_tokens long, offsets array<long>, payload binary").parquet(f"{folder}/blocks")
    return blocks.mapInArrow(read, f"part int, doc_id long, n_tokens long, result {schema}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids: doc_id, ids."""

    def lists(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))

    return _decoded(spark, folder, "array<int>", lists).select("doc_id", F.col("result").alias("ids"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens, ids_crc32."""

    def checks(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds, bounds[1:])], pa.int64())

    docs = staged(_decoded(spark, folder, "long", checks), "token-digests")
    # One row for each part: the only window over everything.
    parts = docs.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("part").orderBy("doc_id", "result").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return docs.join(parts, "part").select("doc_id", start.alias("start"), "n_tokens", F.col("result").alias("ids_crc32"))
