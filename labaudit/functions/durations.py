"""Durations between business times, in fractional days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` divided by 86,400.

    May be negative; NULL when either end is missing. Division is in doubles.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", start, end).cast("double") / F.lit(SECONDS_PER_DAY)
