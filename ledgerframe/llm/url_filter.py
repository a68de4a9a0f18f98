"""Judges urls by block and allow rules, kept in cascades of Bloom filters.

A rule names a host and the beginning of a path, as in ``example.net/en/``; it
holds for the host's subdomains too, and the longest rule wins.  Every url could
fall under only a few rules.  All such keys of a corpus are its key universe:
a first filter holds the listed keys, a second the universe's keys that pass the
first without being listed, a third the listed keys that pass the second, until
nothing passes wrongly.  So answers are exact for the corpus, the filters' size
follows the list's, and no url takes part in a join.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.tokens import mixed


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


class Bloom:
    def __init__(self, keys: np.ndarray, rate: float, level: int = 0):
        """``keys`` has two hashes in each row; ``rate`` is the share of other keys that may pass.

        Each level of a cascade places keys anew, so that two don't meet at all levels.
        """
        self.level = level
        self.probes = max(1, round(-np.log2(rate)))
        self.bits = np.zeros(max(64, int(len(keys) * self.probes * 1.45)), bool)
        for at in self._places(keys):
            self.bits[at] = True

    def _places(self, keys: np.ndarray):
        first, step = keys.astype(np.int64).view(np.uint64).T
        for i in range(self.probes):
            yield mixed(first + np.uint64(64 * self.level + i) * (step | np.uint64(1))) % np.uint64(len(self.bits))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([self.bits[at] for at in self._places(keys)])


def in_cascade(levels: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that stops it decides, levels in turn for and against."""
    listed = np.full(len(keys), len(levels) % 2 == 1)
    open_ = np.ones(len(keys), bool)
    for i, level in enumerate(levels):
        stopped = open_.copy()
        stopped[open_] = ~level.passes(keys[open_])
        listed[stopped] = i % 2 == 1
        open_ &= ~stopped
    return listed


def build_cascade(universe: DataFrame, size: int, listed: np.ndarray) -> list[Bloom]:
    """Filters that tell the ``listed`` keys from all others in ``universe`` (columns h1, h2; ``size`` rows)."""
    if not len(listed):
        return []
    # At this rate about as many other keys pass as are listed. Only those leave Spark.
    levels = [Bloom(listed, min(0.5, len(listed) / max(size, 1)))]
    first = levels[0]

    @F.pandas_udf("boolean")
    def passes(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(first.passes(np.column_stack([h1, h2])))

    passed = np.array(universe.where(passes("h1", "h2")).collect(), np.int64).reshape(-1, 2)
    known = set(map(tuple, listed.tolist()))
    against = np.array([k for k in passed.tolist() if tuple(k) not in known], np.int64).reshape(-1, 2)
    held = listed
    while len(against):
        levels.append(Bloom(against, 0.5, len(levels)))
        held, against = against, held[levels[-1].passes(held)]
    return levels


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, form, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(url, form, 2)


def judge_urls(pages: DataFrame, block: list[str], allow: list[str], otherwise: str = "allow") -> DataFrame:
    """One row for each page: page_id, host, path, the rule that holds (or null), and the verdict.

    Urls under no rule get the verdict ``otherwise``.  A null url has an empty host and path.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = [rule.partition("/") for rule in {*block, *allow}]
    shapes = sorted({(h.count(".") + 1, 1 + len(p)) for h, _, p in rules})

    def key(labels: int, length: int) -> Column:
        """The one rule with so many host labels and path characters that could hold."""
        enough = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length)
        return F.when(enough, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))

    keyed = parts.withColumn("keys", F.array_compact(F.array(*[key(*shape) for shape in shapes])))
    universe = keyed.select(F.explode("keys").alias("key")).distinct().select(*[h.alias(n) for n, h in zip(("h1", "h2"), _hashes(F.col("key")))])
    size = universe.count()

    def cascade(listed: list[str]) -> list[Bloom]:
        keys = pages.sparkSession.createDataFrame([(k,) for k in listed], "key string").select(*_hashes(F.col("key"))).collect()
        return build_cascade(universe, size, np.array(keys, np.int64).reshape(-1, 2))

    blocked, allowed = cascade(sorted({*block} - {*allow})), cascade(sorted({*allow}))

    @F.pandas_udf("int")
    def judge(h1: pd.Series, h2: pd.Series) -> pd.Series:
        keys = np.column_stack([h1, h2])
        return pd.Series(np.where(in_cascade(allowed, keys), 1, np.where(in_cascade(blocked, keys), -1, 0)))

    held = keyed
    for i, shape in enumerate(shapes):
        # A url too short for such a rule has no key, and its hash means nothing.
        held = held.withColumn(f"side{i}", F.when(key(*shape).isNotNull(), judge(*_hashes(key(*shape)))).otherwise(0))
    # The longest of the rules that hold, with its side.
    found = [F.when(F.col(f"side{i}") != 0, F.struct(F.length(k := key(*s)).alias("length"), k.alias("rule"), F.col(f"side{i}").alias("side"))) for i, s in enumerate(shapes)]
    best = F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<length: int, rule: string, side: int>")
    held = held.withColumn("best", best)
    verdict = F.when(F.col("best.side") == 1, "allow").when(F.col("best.side") == -1, "block").otherwise(otherwise)
    return held.select("page_id", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))


# Verdicts for the rules below in DuckDB, over a table ``pages``.
BLOCK = ["net/", "example.com/de/"]
ALLOW = ["example.net/en/", "org/fr/"]
URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id, translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 2, 's') AS path
  FROM pages
), rules(host_, path_, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.com', '/de/', 'block'), ('example.net', '/en/', 'allow'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path,
       (SELECT arg_max(host_ || path_, length(host_ || path_)) FROM rules
        WHERE (host = host_ OR ends_with(host, '.' || host_)) AND starts_with(path, path_)) AS rule,
       coalesce((SELECT arg_max(verdict, length(host_ || path_)) FROM rules
        WHERE (host = host_ OR ends_with(host, '.' || host_)) AND starts_with(path, path_)), 'allow') AS verdict
FROM parts
"""
