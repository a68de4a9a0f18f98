"""Versioned snapshot tables on plain files.

A table is a folder of versions; every write makes a new version folder and
marks it complete with Spark's ``_SUCCESS`` file, and readers take the newest
complete version.  A job that fails half way therefore never exposes partial
output, a rerun never deletes earlier output, and any executor loss is
absorbed by Spark's task retries before the version is marked complete.
Removing old versions is left to the table's owner.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str) -> list[str]:
    """Complete version folders of a table, oldest first (listing only, no data)."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    done = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(st.getPath().toString())
    return sorted(done)


def latest_version(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return v[-1] if v else None


def new_version_path(root: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by=(), **options) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its folder."""
    path = new_version_path(root)
    w = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def read_latest(spark: SparkSession, root: str, schema, fmt: str = "parquet", **options) -> DataFrame | None:
    """The newest complete version, or ``None`` for a table with no version yet."""
    path = latest_version(spark, root)
    if path is None:
        return None
    return spark.read.schema(schema).format(fmt).options(**options).load(path)
