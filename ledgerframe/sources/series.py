"""Time series out of any provider's stored responses, with their fields named by the caller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.values import lenient_number
from ledgerframe.sources.payloads import latest, of_source, parsed, typed

# A date, or a date and time of day with an optional offset: date, time, offset.
ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:([T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]{1,9})?)?)(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"


def iso_time(text: Column) -> Column:
    """The instant that an ISO-8601 date, or date and time, names; NULL for other text.

    Without an offset it is in the session's time zone, and a date alone is its midnight.
    """
    date, time, offset = (F.regexp_extract(text, ISO_TIME, i) for i in (1, 2, 3))
    offset = F.regexp_replace(F.regexp_replace(offset, r"^([+-]..)$", "$1:00"), r"^([+-]..)(..)$", "$1:$2")
    return F.when(text.rlike(ISO_TIME), F.try_to_timestamp(F.concat(date, F.replace(time, F.lit(","), F.lit(".")), offset)))


def _elements(payloads: DataFrame, source: str, container: str, date_field: str) -> DataFrame:
    """All elements of each request's latest usable response, with their fields and parsed date."""
    body = typed(parsed(), "$", "map<string, variant>")
    p = of_source(payloads, source).select("request_id", "fetched_at", F.xxhash64("body").alias("_tie"), body.alias("_body"))
    p = p.withColumn("_items", typed(F.col("_body")[container], "$", "array<variant>")).where(F.col("_items").isNotNull())
    chosen = latest(p.drop("_body"), ["request_id"], ["fetched_at", "_tie"])
    rows = chosen.select("request_id", F.posexplode("_items").alias("_at", "element"))
    rows = rows.withColumn("fields", typed(F.col("element"), "$", "map<string, variant>"))
    text = typed(F.col("fields")[date_field], "$", "string")
    return rows.select("request_id", (F.col("_at") + 1).alias("position"), "element", "fields", text.alias("text"), iso_time(text).alias("date"))


def record_series(payloads: DataFrame, source: str, container: str, date_field: str, value_field: str) -> DataFrame:
    """(request_id, position, date, value, other) for each dated element of the array ``container``.

    Per request, the latest successful response whose body has the array counts.
    ``value`` is NULL unless it is a number or the text of one, and ``other``
    holds the remaining fields as text.  Field names must match exactly.
    Elements without a valid date are left out; :func:`record_series_rejects`
    lists them.
    """
    rows = _elements(payloads, source, container, date_field).where(F.col("date").isNotNull())
    rest = F.map_filter("fields", lambda name, _: ~name.isin(date_field, value_field))
    other = F.transform_values(rest, lambda _, value: typed(value, "$", "string"))
    value = lenient_number(typed(F.col("fields")[value_field], "$", "string"))
    return rows.select("request_id", "position", "date", value.alias("value"), other.alias("other"))


def record_series_rejects(payloads: DataFrame, source: str, container: str, date_field: str) -> DataFrame:
    """Elements that :func:`record_series` leaves out: request_id, position, reason and the element as text.

    Reasons: ``not_an_object``, ``no_date`` (absent or null) and ``bad_date``.
    """
    rows = _elements(payloads, source, container, date_field).where(F.col("date").isNull())
    reason = F.when(F.col("fields").isNull(), "not_an_object").when(F.col("text").isNull(), "no_date").otherwise("bad_date")
    return rows.select("request_id", "position", reason.alias("reason"), F.to_json("element").alias("element"))
