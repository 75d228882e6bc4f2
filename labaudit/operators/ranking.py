"""First and last value per group, as aggregates instead of ranking windows.

``first_value_by`` and ``last_value_by`` pick a column's value from the earliest or
latest row of a group under an explicit ordering, with NULL times sorted last
in both directions and a numeric tie-breaker. Expressed with ``min_by`` /
``max_by`` they run inside an ordinary ``groupBy().agg()``, so Spark combines
partial results before the shuffle: a group that holds a third of all rows is
reduced on every input partition first instead of being sorted in one task, as
a ``row_number`` window would require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_value_by(value: Column | str, time: Column | str, tie: Column | str,
                   where: Column | None = None) -> Column:
    """Value of the row with the smallest ``time`` (NULL times last), ties by smallest ``tie``."""
    value, time, tie = _as_col(value), _as_col(time), _as_col(tie)
    order = F.struct(time.isNull().alias("n"), time.alias("t"), tie.alias("k"))
    if where is not None:
        order = F.when(where, order)
        value = F.when(where, value)
    return F.min_by(value, order)


def last_value_by(value: Column | str, time: Column | str, tie: Column | str,
                  where: Column | None = None) -> Column:
    """Value of the row with the largest ``time`` (NULL times last), ties by largest ``tie``."""
    value, time, tie = _as_col(value), _as_col(time), _as_col(tie)
    order = F.struct(time.isNotNull().alias("n"), time.alias("t"), tie.alias("k"))
    if where is not None:
        order = F.when(where, order)
        value = F.when(where, value)
    return F.max_by(value, order)
