"""Removes lines that repeat across documents, keeping each in one document.

A line's key is the line without outer ASCII white space and with A-Z in lower
case.  A key long enough and held by enough documents is boilerplate: it stays
in the document with the largest id and loses its lines everywhere else.

Only hashes of keys travel.  They are range-partitioned and sorted by document
and position, so first occurrences stream by; what comes back per document is
a run-length compressed bitmap of its lines, never text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.storage import staged

WHITE = " \t\n\x0b\f\r"
# Each key's documents are first ranked in this many slices, so that a line
# found in a third of all documents is spread over as many tasks.
SLICES = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _version(text: Column) -> Column:
    """Tells rows apart that share a document id but not their text."""
    return F.xxhash64(text)


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select("doc_id", _version(F.col("text")).alias("version"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    keys = lines.where(F.length("line") >= min_chars).select(
        "doc_id", "version", "pos", F.translate(F.btrim("line", F.lit(WHITE)), ascii_uppercase, ascii_lowercase).alias("key")
    )
    # Two hashes, 128 bits together: different keys don't meet by chance.
    return keys.where(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "pos"
    )


def dropped_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row for each document that loses lines: doc_id, version, runs.

    ``runs`` is the bitmap of dropped lines as sorted (first, length) runs; all
    other lines stay.  Rows that share a doc_id count as one document.
    """
    found = staged(_occurrences(docs, min_chars), "line-keys").withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(SLICES)))

    def ranked(rows: DataFrame, *key: str) -> DataFrame:
        """Adds the document's rank among those holding the key, largest id first, and their number."""
        group = Window.partitionBy(*key)
        ranks = rows.withColumn("rank", F.dense_rank().over(group.orderBy(F.desc("doc_id"))))
        return ranks.withColumn("holders", F.max("rank").over(group))

    in_slices = ranked(found.repartitionByRange("h1", "h2", "slice"), "h1", "h2", "slice")
    # Behind min_docs larger documents of its own slice a line is dropped for
    # certain. The others, a bounded number for each key, are ranked together.
    certain = in_slices.where(F.col("rank") > min_docs)
    rest = ranked(in_slices.where(F.col("rank") <= min_docs).drop("rank", "holders", "slice"), "h1", "h2")
    rest = rest.where((F.col("rank") > 1) & (F.col("holders") >= min_docs))

    document = ["doc_id", "version"]
    dropped = certain.select(*document, "pos").unionByName(rest.select(*document, "pos"))
    # In a run of neighbouring lines, position and rank rise together. Dense
    # ranks let a document that is there twice have its lines twice.
    order = Window.partitionBy(*document).orderBy("pos")
    runs = dropped.withColumn("gap", F.col("pos") - F.dense_rank().over(order)).groupBy(*document, "gap")
    runs = runs.agg(F.struct(F.min("pos").alias("first"), (F.max("pos") - F.min("pos") + 1).alias("length")).alias("run"))
    return runs.groupBy(*document).agg(F.sort_array(F.collect_list("run")).alias("runs"))


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Documents without their repeated lines, with n_lines (before) and n_dropped.

    Every row of ``docs`` returns with all its columns.  A null text is one empty
    line and stays null when nothing is dropped from it; an emptied text is ''.
    """
    # Names of our own, so that no column of the documents clashes.
    found = dropped_lines(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("__doc"), F.col("version").alias("__version"), F.col("runs").alias("__runs")
    )
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("__doc")) & (_version(docs["text"]) == F.col("__version")), "left")

    def outside(lines: Column) -> Column:
        """The lines between one dropped run and the next, and at both ends."""
        edge = lambda first: F.array(F.struct(first.alias("first"), F.lit(0).alias("length")))
        between = F.zip_with(
            F.concat(edge(F.lit(0)), "__runs"), F.concat("__runs", edge(F.size(lines))),
            lambda run, after: F.slice(lines, run["first"] + run["length"] + 1, after["first"] - run["first"] - run["length"]),
        )
        return F.flatten(between)

    # An array of one text's lines hands them to all runs, so they are split once.
    kept = F.transform(F.array(_lines(docs["text"])), outside)[0]
    columns = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *columns,
        F.when(F.col("__runs").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(_lines(docs["text"])).cast("long").alias("n_lines"),
        F.coalesce(F.aggregate("__runs", F.lit(0), lambda n, run: n + run["length"]), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_digests(docs: DataFrame, **rule) -> DataFrame:
    """Per document, its line counts and the SHA-256 of what line removal keeps."""
    kept = dedup_lines(docs.select("doc_id", "text"), **rule)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


# The same digests in DuckDB, over a table ``documents``.
LINE_DIGESTS_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT k.*, r.key IS NOT NULL AND k.doc_id <> r.keeper AS dropped FROM keyed k LEFT JOIN repeated r USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
