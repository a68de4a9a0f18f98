"""An exactly-once log of micro-batch outputs.

``foreachBatch`` may run a batch again after a failure.  Each batch writes
into its own folder ``batch=<id>/<attempt>``; an attempt is complete once
Spark writes its ``_SUCCESS`` marker, a batch with a complete attempt is not
written again, and readers take exactly one complete attempt per batch.
Nothing is ever deleted, and a half-written attempt is simply ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerframe.sources.snapshots import _fs


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def _batch_id(name: str) -> int:
    return int(name.split("=", 1)[1])


def complete_attempts(spark: SparkSession, root: str, after: int = -1) -> list[str]:
    """One complete attempt folder per written batch with an id above ``after``, in batch order."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    chosen = []
    for b in sorted(fs.listStatus(path), key=lambda s: s.getPath().getName()):
        if not (b.isDirectory() and b.getPath().getName().startswith("batch=")):
            continue
        if _batch_id(b.getPath().getName()) <= after:
            continue
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(b.getPath())
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            chosen.append(attempts[0])
    return chosen


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless that batch is already complete."""
    spark = df.sparkSession
    fs, _, jvm = _fs(spark, root)
    bdir = jvm.org.apache.hadoop.fs.Path(_batch_dir(root, batch_id))
    if fs.exists(bdir):
        for a in fs.listStatus(bdir):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")):
                return
    df.write.mode("errorifexists").parquet(f"{_batch_dir(root, batch_id)}/{uuid.uuid4().hex}")


def last_batch(spark: SparkSession, root: str) -> int:
    """The highest batch id with a complete attempt, -1 when none."""
    paths = complete_attempts(spark, root)
    return max((_batch_id(p.rstrip("/").split("/")[-2]) for p in paths), default=-1)


def read_batches(spark: SparkSession, root: str, schema, after: int = -1, through: int | None = None) -> DataFrame:
    """Complete micro-batch outputs with ids above ``after``, up to ``through``, as one DataFrame (empty when none)."""
    paths = complete_attempts(spark, root, after)
    if through is not None:
        paths = [p for p in paths if _batch_id(p.rstrip("/").split("/")[-2]) <= through]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def rollup(spark: SparkSession, changes: str, schema, keys, sums, compacted: str | None = None,
           until: int | None = None) -> DataFrame:
    """The current totals of an additive change log, per key.

    With ``compacted``, the newest compacted snapshot (see :func:`compact`)
    supplies the totals up to the batch it covers, and only later batches are
    read from the log, so reads stay proportional to recent changes.
    """
    from pyspark.sql import functions as F

    from ledgerframe.sources.snapshots import read_latest

    snap, through = None, -1
    if compacted is not None:
        tagged = T.StructType(list(schema.fields) + [T.StructField("_through", T.LongType())])
        snap = read_latest(spark, compacted, tagged)
        if snap is not None:
            row = snap.agg(F.max("_through")).first()
            through = row[0] if row and row[0] is not None else -1
            snap = snap.drop("_through")
    rows = read_batches(spark, changes, schema, after=through, through=until)
    if snap is not None:
        rows = snap.unionByName(rows)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def compact(spark: SparkSession, changes: str, compacted: str, schema, keys, sums) -> str:
    """Write the current totals as a new compacted snapshot, tagged with the last batch they cover.

    The log itself is left in place; batches at or below the tag are simply
    no longer read.  Returns the snapshot folder.
    """
    from pyspark.sql import functions as F

    from ledgerframe.sources.snapshots import write_version

    through = last_batch(spark, changes)
    # A batch that lands meanwhile is left to later reads.
    totals = rollup(spark, changes, schema, keys, sums, compacted, until=through)
    return write_version(totals.withColumn("_through", F.lit(through).cast("long")), compacted)
