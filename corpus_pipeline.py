"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept, written as Parquet and
read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import queries
from ledgerframe.llm.decontamination import find_leaks
from ledgerframe.llm.line_dedup import dedup_lines
from ledgerframe.llm.near_duplicates import near_duplicate_groups
from ledgerframe.llm.packing import pack_documents
from ledgerframe.llm.quality import score_quality
from ledgerframe.llm.storage import staged, table


def _only(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents whose doc_id is (or, by ``left_anti``, isn't) among the chosen."""
    chosen = chosen.select(F.col("doc_id").alias("__id"))
    return docs.join(chosen, F.col("doc_id") == F.col("__id"), how)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the quality classifier rejects."""
    scores = score_quality(docs, table(spark, sf_dir, "labels"))
    return _only(docs, scores.where("predicted = 0"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that other documents keep."""
    own = {name: f"__{name}" for name in ("n_lines", "n_dropped") if name in docs.columns}
    lines = dedup_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    lines = lines.withColumnsRenamed({ours: name for name, ours in own.items()})
    if "n_chars" in docs.columns:
        lines = lines.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return lines.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id stay."""
    return _only(docs, near_duplicate_groups(docs).where("NOT kept"), "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return _only(docs, find_leaks(docs, table(spark, sf_dir, "benchmark")), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(docs, queries.vocabulary())


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
