"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is named by its smallest node.

    Each round hands a node's larger neighbours, then its smaller ones, to the
    smallest of them.  Paths shorten by half or more, so rounds are few, and no
    round needs the neighbours of one node together.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = staged(links, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(smallest(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = smallest(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
