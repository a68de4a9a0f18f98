"""Finds documents that hold benchmark questions, also with other numbers and names.

Each word becomes a template token: numbers, units and capitalised words turn
into placeholders of their type, other words into a hash.  Windows of template
tokens are joined with those of the benchmark.  A window with the question's own
values always counts.  One with other values counts if the placeholders are filled
consistently: where the question repeats a number, name or unit, the document
repeats one too, and different ones stay different.

Capitals don't tell names in a text that is all in upper or lower case, so windows
of lower-cased words, names included, are joined too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import staged

WINDOW = 6
# Measurement units, which a reworded question may swap.
UNITS = [
    "mm", "cm", "km", "mg", "kg", "ml", "kb", "mb", "gb", "mph", "km/h", "meter", "meters", "metre", "metres", "kilometers", "kilometres",
    "mile", "miles", "foot", "feet", "inch", "inches", "yard", "yards", "gram", "grams", "kilograms", "pound", "pounds", "ounce", "ounces",
    "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days",
    "week", "weeks", "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents", "percent", "degrees",
]
NUMBER, UNIT, NAME = 1, 2, 3
# Windows that the benchmark may have to be sent whole to every executor, at about 50 bytes each.
MOST_BROADCAST = 1_000_000


def _words(text: Column) -> Column:
    """Words without outer punctuation; a null text has none."""
    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return F.filter(F.transform(words, lambda w: F.btrim(w, F.lit(".,;:!?\"'()[]*_"))), lambda w: w != "")


def _template(words: Column) -> Column:
    """Tokens with placeholders for numbers, units and names."""

    def token(word: Column) -> Column:
        first = F.substring(word, 1, 1)
        return (
            F.when((word >= "0") & (word < ":"), NUMBER)
            .when(first != F.lower(first), NAME)
            .when(word.isin(UNITS), UNIT)
            .otherwise(F.xxhash64(word))
        )

    return F.transform(words, token)


def _lowered(words: Column) -> Column:
    """Tokens of lower-cased words, with placeholders for numbers and units alone."""

    def token(word: Column) -> Column:
        return F.when((word >= "0") & (word < ":"), NUMBER).when(word.isin(UNITS), UNIT).otherwise(F.xxhash64(word))

    return F.transform(F.transform(words, F.lower), token)


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def window_length(words: Column) -> Column:
    """Words in the windows of an item with so many words.

    Where a word in the middle is changed, there must be a window on either side.
    Very short items are one window.
    """
    return F.when(words > 2 * WINDOW, WINDOW).when(words > WINDOW, WINDOW // 2).otherwise(words)


def _windows(kinds: Column, lengths: list[Column]) -> Column:
    """For each place, the hashes of the windows of all lengths that begin there, of template tokens and of lower-cased words."""

    def hashes(kinds: Column) -> Column:
        last = F.size(kinds[0]) - F.least(*lengths, F.lit(WINDOW)) + 1
        windows = F.transform(F.sequence(F.lit(1), last), lambda i: F.array(*[F.xxhash64(F.slice(kinds[k], i, n)) for k in (0, 1) for n in lengths]))
        return F.when(last >= 1, windows)

    return _bound(kinds, hashes)


def _kinds(text: Column) -> Column:
    return _bound(_words(text), lambda words: F.array(_template(words), _lowered(words)))


def _spread(places: Column, length: Column) -> Column:
    """The words that windows at these places cover."""
    return F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(at, at + length - 1))))


def _one_to_one(pairs: Column) -> Column:
    return (F.size(pairs) == F.size(F.array_distinct(pairs["asks"]))) & (F.size(pairs) == F.size(F.array_distinct(pairs["says"])))


def _consistent(pairs: Column) -> Column:
    """Whether values correspond as written, or without regard to case."""
    lowered = F.transform(pairs, lambda p: F.struct(F.lower(p["asks"]).alias("asks"), F.lower(p["says"]).alias("says")))
    return _one_to_one(pairs) | _bound(F.array_distinct(lowered), _one_to_one)


def _slot(pair: Column) -> Column:
    """Whether both sides are values of one placeholder."""

    def both(test) -> Column:
        return test(pair["asks"]) & test(pair["says"])

    return (
        both(lambda word: F.substring(word, 1, 1).between("0", "9"))
        | both(lambda word: F.substring(word, 1, 1) != F.lower(F.substring(word, 1, 1)))
        | both(lambda word: F.lower(word).isin(UNITS))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, item_id, share) for each benchmark item of which a document holds at least ``least``.

    ``share`` is the part of the item's words that lie in windows which the
    document has too, with the same or consistent values.  It is taken of the
    words in any window and of those in a template window, and the larger one
    counts.  Windows with more placeholders than words say too little and are left
    out; an item of nothing else is never found.  Null and empty texts hold
    nothing.  Rows that share a doc_id count as one document.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("asked"), _kinds(F.col("text")).alias("kinds"))
    items = items.where(F.size("asked") > 0).distinct().withColumn("length", window_length(F.size("asked")))
    lengths = [F.lit(row.length) for row in items.select("length").distinct().orderBy("length").collect()]
    places = items.select("*", F.posexplode(_windows(F.col("kinds"), [F.col("length")])).alias("at", "both"))
    tokens = places.select("*", F.posexplode("both").alias("kind", "window"))
    literal = F.size(F.filter(F.slice(F.col("kinds")[F.col("kind")], F.col("at") + 1, F.col("length")), lambda t: ~t.isin(NUMBER, UNIT, NAME)))
    windows = tokens.where(2 * literal >= F.col("length")).select("item_id", "length", "at", "kind", "window")
    joined = windows.select("item_id", "at", "window").distinct()
    if joined.count() <= MOST_BROADCAST:
        joined = F.broadcast(joined)

    found = docs.select("doc_id", F.posexplode(_windows(_kinds(F.col("text")), lengths or [F.lit(WINDOW)])).alias("place", "both"))
    found = found.select("doc_id", "place", F.explode("both").alias("window")).join(joined, "window")
    aligned = found.groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift")).agg(F.collect_set("at").alias("held"))
    # Written down, the few documents with a match are known before any text is sent.
    aligned = staged(aligned, "matched-windows").withColumnRenamed("doc_id", "id")

    both = docs.select("doc_id", "text").join(aligned, F.col("doc_id") == F.col("id")).drop("id")
    both = both.withColumn("words", _words(F.col("text"))).join(items.select("item_id", "asked", "length"), "item_id")
    first, length = F.array_min("held"), F.col("length")
    size = F.array_max("held") + length - first
    pairs = F.arrays_zip(
        F.slice("asked", first + 1, size).alias("asks"), F.slice("words", F.greatest(first + F.col("shift"), F.lit(0)) + 1, size).alias("says")
    )
    both = both.withColumn("fits", _bound(F.array_distinct(F.filter(pairs, _slot)), _consistent))

    def unchanged(at: Column) -> Column:
        asks, says = F.slice("asked", at + 1, length), F.slice("words", at + F.col("shift") + 1, length)
        return F.lower(F.array_join(asks, " ")) == F.lower(F.array_join(says, " "))

    kept = both.withColumn("held", F.when(F.col("fits"), F.col("held")).otherwise(F.filter("held", unchanged)))
    covered = kept.select("doc_id", "item_id", F.explode(_spread(F.col("held"), length)).alias("word"))
    covered = covered.groupBy("doc_id", "item_id").agg(F.collect_set("word").alias("held"))
    asked = windows.groupBy("item_id", "length").agg(F.collect_set("at").alias("all"), F.collect_set(F.when(F.col("kind") == 0, F.col("at"))).alias("worded"))
    asked = asked.select("item_id", _spread(F.col("all"), length).alias("all"), _spread(F.col("worded"), length).alias("worded"))
    worded = F.size(F.array_intersect("held", "worded")) / F.nullif(F.size("worded"), F.lit(0))
    share = F.greatest(worded, F.size("held") / F.size("all")).alias("share")
    return covered.join(asked, "item_id").select("doc_id", "item_id", share).where(F.col("share") >= least)
