"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Period truncation and the parsing of bound text depend on the session zone;
    every table stores UTC instants, so the series are defined in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def allow_repeated_keys(spark: SparkSession) -> SparkSession:
    """Parse JSON objects that repeat a key, which is valid; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor reaches: a
    folder on the driver's own disk would leave each executor writing to its
    own.  Only a local session (as in tests) gets a new temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerframe-"))
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerframe/{job}/{uuid.uuid4().hex}"
