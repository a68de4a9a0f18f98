"""Address and number helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def normalize_address(col: Column | str) -> Column:
    """Canonical (lower-case) form of an address column or literal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def is_plain_number(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).rlike(PLAIN_NUMBER)


def lenient_number(col: Column | str) -> Column:
    """Number from text, NULL for anything that is not a plain decimal number.

    ``try_cast`` alone would accept text such as ``'1d'`` or ``'NaN'``, so the
    text is checked against a pattern first.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_plain_number(c), F.trim(c).try_cast("double"))
