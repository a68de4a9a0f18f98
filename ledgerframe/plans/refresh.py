"""Keeps the daily token table up to date without computing or writing it whole.

The table is a folder of versions.  A full run writes all days, a refresh only
those that new or late rows touch, and readers take each day from the newest
version that has it.  Nothing stored is ever changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.time import to_ts
from ledgerframe.operators.valuation import token_daily_metrics
from ledgerframe.sources.snapshots import VERSION_PREFIX, versions, write_version


def write_loaded_until(root: str, transfers: DataFrame, swaps: DataFrame, prices: DataFrame, until) -> str:
    """Writes all days from the rows loaded up to ``until``; returns the version's folder.

    Transfers and swaps are loaded at their ``inserted_timestamp``, prices at their hour.
    """

    def loaded(rows: DataFrame, time: str) -> DataFrame:
        return rows.where(F.col(time).isNull() | (F.col(time) <= to_ts(until)))

    daily = token_daily_metrics(loaded(transfers, "inserted_timestamp"), loaded(swaps, "inserted_timestamp"), loaded(prices, "hour"))
    return write_version(daily, root)


def refresh_daily_metrics(root: str, transfers: DataFrame, swaps: DataFrame, prices: DataFrame, since) -> str:
    """Writes the days that rows loaded after ``since`` touch, from all their rows; returns the version's folder."""

    def day(time: str) -> Column:
        return F.date_trunc("day", time)

    late = F.col("inserted_timestamp") > to_ts(since)
    late_prices = prices.where((F.col("hour") > to_ts(since)) & F.col("price").isNotNull())
    touched = transfers.where(late).select(day("block_timestamp").alias("day"))
    touched = touched.union(swaps.where(late).select(day("block_timestamp"))).union(late_prices.select(day("hour"))).distinct()

    def again(rows: DataFrame, time: str) -> DataFrame:
        # One row for each day since trading began: a few thousand at most.
        return rows.join(F.broadcast(touched), day(time) == F.col("day"), "left_semi")

    daily = token_daily_metrics(again(transfers, "block_timestamp"), again(swaps, "block_timestamp"), again(prices, "hour"))
    return write_version(daily, root)


def read_daily_metrics(spark: SparkSession, root: str, schema) -> DataFrame:
    """The whole table, with the ``version`` each day comes from."""
    version = VERSION_PREFIX.rstrip("=")
    rows = spark.read.schema(f"{schema.toDDL()}, {version} STRING").option("basePath", root).parquet(*versions(spark, root))
    newest = rows.groupBy("day").agg(F.max(version).alias(version))
    return rows.join(newest, ["day", version]).select(*schema.names, version)
