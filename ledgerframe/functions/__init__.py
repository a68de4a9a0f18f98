"""Column-level helpers: time buckets, spines, addresses, numbers and JSON."""

from ledgerframe.functions.time import (
    FREQUENCIES,
    period_unit,
    period_step,
    time_bucket,
    to_ts,
    spine_column,
    time_spine,
    scan_bounds,
)
from ledgerframe.functions.values import (
    normalize_address,
    lenient_number,
    is_plain_number,
)

__all__ = [
    "FREQUENCIES",
    "period_unit",
    "period_step",
    "time_bucket",
    "to_ts",
    "spine_column",
    "time_spine",
    "scan_bounds",
    "normalize_address",
    "lenient_number",
    "is_plain_number",
]
