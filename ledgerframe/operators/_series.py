"""Zero-filled series over a spine, for one key or for many keys at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.time import spine_column, time_spine


def fill_over_spine(
    agg: DataFrame,
    measures: dict,
    start,
    as_of,
    freq: str,
    keys: DataFrame | None = None,
    key: str = "address",
) -> DataFrame:
    """Left-join per-period aggregates onto the spine and replace gaps with defaults.

    ``agg`` has ``dt`` (and ``key`` when ``keys`` is given) plus measure columns.
    ``measures`` maps each measure to its value for an empty period.  With
    ``keys`` the spine is generated per key on the executors, one
    ``explode(sequence(...))`` per key row, so no cross join is planned and the
    grid grows only with the number of keys times the spine length.
    """
    if keys is None:
        grid = time_spine(agg.sparkSession, start, as_of, freq)
        on = ["dt"]
        lead = ["dt"]
    else:
        grid = keys.select(key, F.explode(spine_column(start, as_of, freq)).alias("dt"))
        on = [key, "dt"]
        lead = [key, "dt"]
    joined = grid.join(agg, on, "left")
    return joined.select(
        *lead,
        *[F.coalesce(F.col(m), F.lit(d)).alias(m) if d is not None else F.col(m) for m, d in measures.items()],
    )
