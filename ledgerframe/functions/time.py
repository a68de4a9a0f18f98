"""Period arithmetic shared by every time-series operator.

A frequency is one of six letters, in any case.  It maps to a ``date_trunc``
unit (weeks start on Monday, all in the session time zone, which must be UTC)
and to a step interval used to build a spine of periods.
"""

from __future__ import annotations

import datetime as _dt
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Frequency letters and the date_trunc unit each one stands for.
FREQUENCIES = {
    "h": "hour",
    "d": "day",
    "w": "week",
    "m": "month",
    "q": "quarter",
    "y": "year",
}

# One period of each unit as a Spark SQL interval; a quarter is three months.
_STEPS = {
    "hour": "INTERVAL 1 HOUR",
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTHS",
    "year": "INTERVAL 1 YEAR",
}


def period_unit(freq: str) -> str:
    """Return the truncation unit for a frequency letter; raise ValueError otherwise."""
    if not isinstance(freq, str) or freq.lower() not in FREQUENCIES:
        raise ValueError(
            f"unknown frequency {freq!r}; expected one of {', '.join(FREQUENCIES)}"
        )
    return FREQUENCIES[freq.lower()]


def period_step(freq: str) -> Column:
    """One period of ``freq`` as an interval column."""
    return F.expr(_STEPS[period_unit(freq)])


def time_bucket(col: Column | str, freq: str) -> Column:
    """Start of the period that contains ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc(period_unit(freq), c)


def to_ts(value) -> Column:
    """A timestamp literal from text, a datetime or an existing column.

    Text is read in the session time zone; pass bounds as text such as
    ``'2024-01-01 00:00:00'`` so that no local zone of the Python process leaks in.
    """
    if isinstance(value, Column):
        return value.cast("timestamp")
    if value is None:
        return F.current_timestamp()
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d")
    return F.to_timestamp(F.lit(str(value)))


# Months per step of the calendar units.
_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def spine_column(start, as_of, freq: str) -> Column:
    """Array of period starts: ``start``, then one period later while not after ``as_of``.

    ``start`` is always present, even when it is later than ``as_of``.  Steps
    are cumulative: a monthly spine from January 31 runs January 31,
    February 29, March 29, because each step adds one month to the previous
    element and a day past the month's end is clamped to it.
    """
    s = to_ts(start)
    stop = F.greatest(s, to_ts(as_of))
    unit = period_unit(freq)
    if unit not in _MONTHS:
        return F.sequence(s, stop, period_step(freq))
    k = _MONTHS[unit]
    # Element i lies in the month i*k after the start's month; its day is the
    # start's day clamped by the shortest month met so far.
    first = F.date_trunc("month", s)
    n = F.floor(F.months_between(stop, first) / F.lit(k)).cast("int")
    months = F.transform(F.sequence(F.lit(0), n), lambda i: F.add_months(first.cast("date"), i * k))
    lengths = F.transform(months, lambda m: F.dayofmonth(F.last_day(m)))
    offset = s.cast("double") - F.date_trunc("day", s).cast("double")
    elements = F.transform(
        months,
        lambda m, i: (
            F.make_date(F.year(m), F.month(m), F.least(F.dayofmonth(s), F.array_min(F.slice(lengths, 1, i + 1))))
            .cast("timestamp").cast("double") + offset
        ).cast("timestamp"),
    )
    return F.filter(elements, lambda t: t <= stop)


def time_spine(spark: SparkSession, start, as_of, freq: str, name: str = "dt") -> DataFrame:
    """One row per spine period.  The spine's size is set by its parameters only."""
    return spark.range(1).select(F.explode(spine_column(start, as_of, freq)).alias(name))


def scan_bounds(ts: Column | str, start, as_of, freq: str) -> Column:
    """A pushable filter that keeps every row whose period can fall on the spine.

    A row belongs to a spine period when its truncated time equals it, so it must
    lie at or after ``start`` and before the end of the period holding ``as_of``.
    Both bounds fold to literals, so Parquet can skip row groups with them.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    upper = F.date_trunc(period_unit(freq), F.greatest(to_ts(start), to_ts(as_of))) + period_step(freq)
    return (c >= to_ts(start)) & (c < upper)


def _parse_start(start) -> _dt.datetime | None:
    if isinstance(start, _dt.datetime):
        return start.replace(tzinfo=None)
    if isinstance(start, str):
        try:
            return _dt.datetime.fromisoformat(start.strip())
        except ValueError:
            return None
    return None


def truncate_start(start: _dt.datetime, freq: str) -> _dt.datetime:
    """Start of the period holding ``start`` (Monday weeks, 3-month quarters)."""
    unit = period_unit(freq)
    t = start.replace(minute=0, second=0, microsecond=0)
    if unit == "hour":
        return t
    t = t.replace(hour=0)
    if unit == "day":
        return t
    if unit == "week":
        return t - _dt.timedelta(days=t.weekday())
    if unit == "month":
        return t.replace(day=1)
    if unit == "quarter":
        return t.replace(day=1, month=3 * ((t.month - 1) // 3) + 1)
    return t.replace(day=1, month=1)


def resolve_start(start, freq: str, align: bool = False):
    """The spine start for ``start``.

    A start that is not on a period boundary matches no period (periods are
    truncated times), so its series is all zeros.  With ``align=True`` it is
    moved back to the start of its period; otherwise a warning says so.
    Starts given as columns are passed through unchanged.
    """
    parsed = _parse_start(start)
    if parsed is None:
        return start
    aligned = truncate_start(parsed, freq)
    if aligned == parsed:
        return start
    if align:
        return aligned.strftime("%Y-%m-%d %H:%M:%S")
    warnings.warn(
        f"start {start!s} is not at the start of a {period_unit(freq)}; no rows fall on its periods "
        "(pass align=True to start at the period holding it)",
        stacklevel=3,
    )
    return start
