"""Reading the chain tables with their declared schemas.

Tables live in a folder as ``<name>.parquet`` (a file or a folder of files).
Reading with the declared schema skips inference and fails fast on a type
change.  Filters on ``network`` and on time and address columns reach the
Parquet scan, so a job reads only the row groups it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.schemas import CHAIN_TABLES, TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one known table with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def chain_table_scan(spark: SparkSession, tables_dir: str, table: str, network: str) -> DataFrame:
    """Every row of one chain table on one network, columns and repeats unchanged."""
    if table not in CHAIN_TABLES:
        raise ValueError(
            f"unknown chain table {table!r}; expected one of {', '.join(CHAIN_TABLES)}"
        )
    return on_network(read_table(spark, tables_dir, table), network)


def on_network(df: DataFrame, network: str | None) -> DataFrame:
    """Rows of one network (exact match); ``None`` keeps every network."""
    if network is None:
        return df
    return df.where(F.col("network") == F.lit(network))


def address_list(addresses) -> list[str]:
    """Lower-cased, de-duplicated list from one address or an iterable of them."""
    if isinstance(addresses, str):
        addresses = [addresses]
    seen: dict[str, None] = {}
    for a in addresses:
        if a is not None:
            seen.setdefault(str(a).lower(), None)
    return list(seen)


def address_set(spark: SparkSession, addresses, name: str = "address") -> DataFrame:
    """A one-column relation of lower-cased addresses.

    The list is a caller's parameter, so its size is bounded by the call; an
    empty list gives an empty, typed relation.
    """
    values = address_list(addresses)
    arr = F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
    return spark.range(1).select(F.explode(arr).alias(name))


def in_list(col: Column | str, addresses) -> Column:
    """``col IN (lower-cased list)``, pushed to Parquet as an ``In`` filter."""
    c = F.col(col) if isinstance(col, str) else col
    values = address_list(addresses)
    if not values:
        return F.lit(False)
    return c.isin(values)


# DuckDB statement of the swap table scan, for testing it.
CHAIN_TABLE_SCAN_SQL = """
SELECT ez_dex_swaps_id, tx_hash, block_timestamp AT TIME ZONE 'UTC' AS block_timestamp, token_in, token_out,
       amount_in, amount_out, network, inserted_timestamp AT TIME ZONE 'UTC' AS inserted_timestamp
FROM dex_swaps WHERE network = '$network'
"""


def address_keys(spark: SparkSession, addresses, name: str = "address") -> DataFrame:
    """Distinct lower-cased addresses as a one-column relation.

    ``addresses`` is one address, a list, or a DataFrame whose first column
    holds addresses (for sets too large to pass as a literal list).
    """
    if isinstance(addresses, DataFrame):
        c = F.lower(F.col(addresses.columns[0]))
        return addresses.select(c.alias(name)).where(F.col(name).isNotNull()).distinct()
    return address_set(spark, addresses, name)


def restrict(df: DataFrame, col: str, addresses) -> DataFrame:
    """Rows whose ``col`` is one of ``addresses`` (compared with the lower-cased set).

    A list becomes an ``IN`` filter that reaches the Parquet scan; a
    DataFrame becomes a semi join, which adaptive execution broadcasts when
    its measured size is small and shuffles otherwise.
    """
    if isinstance(addresses, DataFrame):
        keys = address_keys(df.sparkSession, addresses, "_key")
        return df.join(keys, F.col(col) == F.col("_key"), "left_semi")
    return df.where(in_list(col, addresses))
