"""CSV export of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.sources.snapshots import read_latest, write_version

# Spark CSV options: a header per file, fields with commas, quotes or line
# breaks in double quotes with inner quotes doubled, NULL as an empty field.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Reading back: an unquoted empty field is NULL and a quoted one ("") is an
# empty string; the reader's null marker is a character the writer never emits
# unquoted, so only truly empty fields map to it.
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                    "nullValue": "\u0000", "emptyValue": "",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the next version of the CSV folder ``folder``.

    Each run writes a complete new version; readers of :func:`read_csv` see
    the newest one, so a rerun replaces the export without deleting anything.
    A failed write raises.
    """
    return write_version(df, folder, fmt="csv", **CSV_OPTIONS)


def read_csv(spark: SparkSession, folder: str, schema) -> DataFrame | None:
    """Read back the newest version of an export with its schema."""
    return read_latest(spark, folder, schema, fmt="csv", **CSV_READ_OPTIONS)
