"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.session import new_work_dir

# Folders of the tables that this process has staged.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under ``spark.checkpoint.dir`` and reads it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs no more than its own tasks, and rows computed once keep
    their values.  The folder's owner expires old tables.
    """
    folder = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    FOLDERS[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Removes the files of a table that ``staged`` has returned, when no later step reads them."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(FOLDERS.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove each query's shuffle files as soon as it ends; staged tables need them no longer."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table of the folder, in a session whose Python workers can import this package.

    Executors that have the package installed ignore the extra search path.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{tables}/{name}.parquet")
