"""Scores text quality with supervised subword embeddings.

A document is the mean of learned vectors, one for each of its words and
character n-grams, hashed into buckets; a softmax over the mean gives the score.
Fitting takes a bounded sample.  Since mean and softmax input are both linear,
scoring needs only one number for each bucket: how much its vector speaks for
the good class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.tokens import MULTIPLIER, slices, text_bytes, word_hashes

BUCKET_BITS = 18
GRAMS = (3, 4)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * MULTIPLIER) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, all buckets in turn and where each text's begin, with the end.

    ``data`` holds the bytes of all texts, each ended by a line feed.
    """
    wide = data.astype(np.uint64)
    for n in GRAMS:
        grams = np.zeros(max(len(data) - n + 1, 0), np.uint64)
        for i in range(n):
            grams = (grams << np.uint64(8)) | wide[i : i + len(grams)]
        # Grams that reach into the next text are left out.
        inside = np.ones(len(grams), bool)
        for i in range(1, n):
            across = starts[1:] - i
            inside[across[(across >= 0) & (across < len(grams))]] = False
        count = np.concatenate([[0], np.cumsum(inside)])
        yield _bucket(grams[inside] + np.uint64(n)), count[np.minimum(starts, len(grams))]
    begins, words = word_hashes(data)
    yield _bucket(words), np.searchsorted(begins, starts)


def _mean_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    data, starts = text_bytes(texts)
    total, number = np.zeros(len(texts)), np.zeros(len(texts))
    for buckets, bounds in features(data, starts):
        total += np.diff(np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])[bounds])
        number += np.diff(bounds)
    return total / np.maximum(number, 1)


def fit(texts: pa.Array, labels: np.ndarray, width: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 1) -> tuple[np.ndarray, float]:
    """Each bucket's weight for label 1 and the bias, by stochastic gradient descent over one text at a time."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (1 << BUCKET_BITS, width)).astype(np.float32)
    output, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    bags = []
    for row in range(len(texts)):
        data, starts = text_bytes(texts.slice(row, 1))
        buckets, counts = np.unique(np.concatenate([b for b, _ in features(data, starts)]), return_counts=True)
        bags.append((buckets, (counts / max(counts.sum(), 1)).astype(np.float32)))
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for row in rng.permutation(len(bags)):
            buckets, shares = bags[row]
            mean = shares @ vectors[buckets]
            score = mean @ output + bias
            wrong = np.exp(score - score.max())
            wrong /= wrong.sum()
            wrong[labels[row]] -= 1
            pace = rate * (1 - step / steps)
            back = output @ wrong
            output -= pace * np.outer(mean, wrong)
            bias -= pace * 0.1 * wrong
            # A text has thousands of features with small shares each.
            vectors[buckets] -= np.outer(shares * (pace * len(buckets) ** 0.5), back)
            step += 1
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def held_out(doc_id="doc_id"):
    """A quarter of all documents, told by their id, whose labels are never learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = 8000) -> DataFrame:
    """One row for each document: doc_id, held_out, score (0 to 1, higher is better), predicted.

    At most ``fit_rows`` labelled documents are learned from, spread evenly by a
    hash of their ids; every document is scored by its whole text, null as empty.
    Without any labels all scores are 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select(F.col("doc_id").alias("__doc"), "quality")
    chosen = known.orderBy(F.xxhash64("__doc"), "__doc").limit(fit_rows)
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), F.col("doc_id") == F.col("__doc"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("quality", pa.int32())]))
        rows = rows.sort_by("doc_id").combine_chunks()
        if rows.num_rows:
            weights, bias = fit(rows["text"].chunk(0), rows["quality"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([bias])], names=["weights", "bias"])

    rows = sample.select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int")).repartition(1)
    model = rows.mapInArrow(learn, "weights binary, bias double").first()
    weights = np.frombuffer(model.weights, np.float32) if model else np.zeros(1 << BUCKET_BITS, np.float32)
    bias = model.bias if model else 0.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, most=2 << 20)):
            scores = 1 / (1 + np.exp(-(_mean_scores(part["text"], weights) + bias)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
