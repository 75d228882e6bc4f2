"""Left lookup of the validity interval that holds a date.

Intervals are closed on both ends and do not overlap, so at most one matches.
A NULL date or a date in no interval gets NULL interval columns.

Two physical strategies, chosen by a bounded size check of the interval table:

* small tables (the normal case, a handful of dated bands) are broadcast and
  matched with a range condition, so the large side is never shuffled;
* larger tables are exploded to one row per calendar year they cover and
  joined on the year with the range condition as a residual filter, an equi
  join that Spark partitions (and that adaptive execution can split on skew).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labaudit.operators.broadcast import has_at_most

# Interval tables up to this many rows are broadcast to every task (each row of
# the other side is compared with every interval).
BROADCAST_MAX_ROWS = 10000


def validity_join(df: DataFrame, intervals: DataFrame, date_col: str,
                  start: str = "valid_from", end: str = "valid_to",
                  broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add the columns of the interval holding ``df[date_col]``; NULL when none does."""
    lo, hi = f"_{start}", f"_{end}"
    iv = (intervals.withColumnRenamed(start, lo).withColumnRenamed(end, hi))
    payload = [c for c in iv.columns if c not in (lo, hi)]
    date = df[date_col]
    if has_at_most(intervals, broadcast_max_rows):
        cond = date.between(iv[lo], iv[hi])
        joined = df.join(F.broadcast(iv), cond, "left")
        return joined.select(*[df[c] for c in df.columns], *[iv[c] for c in payload])
    years = iv.withColumn(
        "_year", F.explode(F.sequence(F.year(lo), F.year(hi))))
    keyed = df.withColumn("_year", F.year(date))
    cond = (keyed["_year"] == years["_year"]) & keyed[date_col].between(years[lo], years[hi])
    joined = keyed.join(years, cond, "left")
    return joined.select(*[keyed[c] for c in df.columns], *[years[c] for c in payload])
