"""Turns embeddings so that their main directions are uncorrelated and equally wide.

Tasks sum the centred products of all distinct vectors into one matrix, as large
as a vector is long, squared.  Its pivoted Cholesky factor is rotated by one-sided
Jacobi until its columns are orthogonal: their squared lengths are the
eigenvalues and their directions the components.  The matrix itself is never
multiplied again, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import staged

SCALE = 256
LARGEST = 2.0**40  # sums over millions of such entries still fit a long


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """G with G @ G.T == matrix, and one column for each rank of it; the largest remaining row comes first."""
    rest, columns = matrix.astype(np.float64), []
    least = np.finfo(float).eps * len(matrix) * np.max(np.diag(matrix), initial=0)
    while len(columns) < len(rest):
        diagonal = np.diag(rest)
        pivot = int(np.argmax(diagonal))
        if diagonal[pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(diagonal[pivot])
        rest = rest - np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0, 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(rest), 0))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` rotated from the right until its columns are orthogonal, longest first.

    Columns meet in pairs as in a round-robin tournament, so all pairs of a turn rotate at once.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros((1, columns.shape[1]))])
    half = len(columns) // 2
    seats = np.arange(len(columns))
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(columns) - 1):
            one, two = seats[:half], seats[half:][::-1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            size = np.sqrt(aa * bb)
            apart = np.abs(ab) > 1e-16 * size
            worst = max(worst, float(np.max(np.abs(ab[apart]) / size[apart], initial=0)))
            with np.errstate(divide="ignore", invalid="ignore"):
                slope = (bb - aa) / (2 * ab)
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            tangent = np.where(apart, tangent, 0)[:, None]
            cosine = 1 / np.hypot(1, tangent)
            columns[one], columns[two] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-15:
            break
    lengths = np.einsum("ij,ij->i", columns, columns)
    return columns[np.argsort(-lengths, kind="stable")][: factor.shape[1]].T


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns; the largest entry of each is positive."""
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    values = np.einsum("ij,ij->j", columns, columns)
    axes = columns / np.sqrt(values)
    signs = np.sign(np.take_along_axis(axes, np.argmax(np.abs(axes), axis=0)[None], axis=0)) if axes.size else 1
    return values, axes * signs


def _matrix(lists: pa.Array) -> np.ndarray:
    """The rows' lists, all of one length, as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _total(df: DataFrame, part: Callable[[np.ndarray], np.ndarray], entry: str = "double") -> np.ndarray:
    """The sum over all vectors ``x`` of a matrix that ``part`` finds for many vectors at once; its size doesn't grow with the rows."""

    def batch_of(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
        kind = pa.list_(pa.int64() if entry == "long" else pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(list(rows.values()), kind)], names=["row", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch["x"])) for batch in batches if len(batch))
        yield batch_of(dict(enumerate(total)) if np.ndim(total) else {})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in (batch for batch in batches if len(batch)):
            for row, sums in zip(batch["row"].to_pylist(), _matrix(batch["sums"])):
                rows[row] = rows.get(row, 0) + sums
        yield batch_of(rows)

    schema = f"row long, sums array<{entry}>"
    found = df.select("x").mapInArrow(add, schema).repartition("row").mapInArrow(merge, schema).collect()
    return np.array([sums for _, sums in sorted(found)])


def counted(vectors: DataFrame) -> DataFrame:
    """Adds ``x``: each entry in whole steps of 1/SCALE, rounded down.

    Rows are left out if their embedding is null or empty, or holds an entry that
    is null, not finite or beyond 2^40 steps.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: F.coalesce(F.abs(c) * SCALE < LARGEST, F.lit(False)))
    return vectors.where(F.coalesce(usable, F.lit(False))).withColumn("x", F.transform(entries, lambda c: F.floor(c * SCALE)))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row for each usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    The fit takes each distinct vector once: ``n`` of them.  ``whitened`` is the
    place along the component in standard deviations, ``explained`` the
    component's share of all variance, and ``identity_error`` how far the
    covariance of the fitted vectors' places is from the identity.
    ``deviation`` is the squared distance from the mean times n squared, and null
    where that exceeds a long.  Components without variance have no rows.
    Vectors whose length isn't the commonest (of equally common ones the longest)
    are left out.
    """
    x = vectors.select(F.col("vec_id").cast("long"), "embedding")
    x = counted(x).select("vec_id", "x")
    fit = staged(x.select("x").distinct(), "distinct-vectors")
    sizes = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = sizes
    fit, x = (df.where(F.size("x") == size) for df in (fit, x))
    sums = _total(fit, lambda rows: rows.sum(axis=0, keepdims=True), "long")[0]
    mean = sums / n
    covariance = _total(fit, lambda rows: (rows - mean).T @ (rows - mean)) / n
    values, axes = principal_axes(covariance)
    found = min(components, len(values))
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    to_white, explained = axes[:, :found] / np.sqrt(values[:found]), values[:found] / np.trace(covariance)

    def white(rows: np.ndarray) -> np.ndarray:
        return (rows - mean) @ to_white

    error = float(np.abs(_total(fit, lambda rows: white(rows).T @ white(rows)) / n - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if len(batch)):
            rows = _matrix(batch["x"])
            apart = n * rows - sums
            too_far = ((n * rows.astype(np.float64) - sums) ** 2).sum(axis=1) >= 2.0**63
            of_row = pa.RecordBatch.from_arrays([batch["vec_id"], pa.array((apart**2).sum(axis=1), mask=too_far)], names=["vec_id", "deviation"])
            each = of_row.take(pa.array(np.repeat(np.arange(len(rows)), found)))
            columns = {
                "vec_id": each["vec_id"], "component": np.tile(np.arange(1, found + 1, dtype=np.int32), len(rows)),
                "n": np.full(len(each), n), "deviation": each["deviation"], "whitened": white(rows).ravel(),
                "explained": np.tile(explained, len(rows)), "identity_error": np.full(len(each), error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return x.mapInArrow(project, schema)
