"""The corpus operators with production parameters, over a folder of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.llm.decontamination import find_leaks
from ledgerframe.llm.embeddings import link_embeddings
from ledgerframe.llm.infilling import infilling_digests
from ledgerframe.llm.language_model import score_texts
from ledgerframe.llm.line_dedup import line_digests
from ledgerframe.llm.near_duplicates import near_duplicate_groups
from ledgerframe.llm.packing import pack_documents
from ledgerframe.llm.quality import score_quality
from ledgerframe.llm.quality_rules import judged, rule_ledger
from ledgerframe.llm.secrets import secret_digests
from ledgerframe.llm.storage import staged, table
from ledgerframe.llm.token_files import token_file_digests, write_token_files
from ledgerframe.llm.url_filter import ALLOW, BLOCK, judge_urls
from ledgerframe.llm.whitening import whiten
from ledgerframe.session import new_work_dir


def vocabulary(folder: str | None = None) -> str:
    """The content of the vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def removed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document has and loses to other documents, and a digest of the rest."""
    return line_digests(table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return pack_documents(table(spark, tables, "documents"), vocabulary(tokenizers))


def token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the corpus as compressed token files and returns each document's place and checksum as read back."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(table(spark, tables, "documents"), vocabulary(tokenizers), 2, folder)
    return token_file_digests(spark, folder)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learned from labelled ones."""
    return score_quality(table(spark, tables, "documents"), table(spark, tables, "labels"))


def secrets_found(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document, as counts, spans and a digest."""
    return secret_digests(table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(table(spark, tables, "pages"), BLOCK, ALLOW)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark questions, also reworded ones, with the share held."""
    return find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """How many near copies each embedding has within its label, and their group."""
    return link_embeddings(table(spark, tables, "embeddings"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document is in, and whether it is the one kept."""
    return near_duplicate_groups(table(spark, tables, "documents"))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely a language model learned from the corpus finds each document."""
    return score_texts(table(spark, tables, "documents"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """What every document measures, which quality rules it fails, and whether the current policy keeps it."""
    return judged(staged(rule_ledger(table(spark, tables, "documents")), "rule-ledger"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's place along the four main directions of all embeddings, in standard deviations."""
    return whiten(table(spark, tables, "embeddings"))


def infilling_examples(spark: SparkSession, tables: str) -> DataFrame:
    """How every document becomes a fill-in-the-middle example, with digests of it and of the text restored from it."""
    return infilling_digests(table(spark, tables, "documents"))
