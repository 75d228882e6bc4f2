"""The previous row of the same key in time order, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts all rows of a key in a
single task, so a key holding a third of the rows would stall one executor.
Here rows are first split into day buckets per key: ``lag`` runs within
``(key, day)``, and the first row of each bucket takes the last time of the
key's previous non-empty bucket, found by a second, tiny window over one
summary row per ``(key, day)``. Buckets are contiguous ranges of the time
order, so the result equals the plain ``lag``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_sequence(df: DataFrame, key: str, time: str, tie: Column,
                         out: str = "previous_time") -> DataFrame:
    """Add ``out``: the ``time`` of the preceding row of the same ``key``.

    Rows are ordered by ``time`` then ``tie``; ``time`` must not be NULL. The
    first row of a key gets NULL.
    """
    b = df.withColumn("_bucket", F.to_date(time)).withColumn("_tie", tie)
    within = Window.partitionBy(key, "_bucket").orderBy(F.col(time), F.col("_tie"))
    b = b.withColumn("_prev_in_bucket", F.lag(time).over(within))
    last = b.groupBy(key, "_bucket").agg(F.max(time).alias("_bucket_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    last = last.select(key, "_bucket", F.lag("_bucket_last").over(across).alias("_prev_bucket_last"))
    joined = b.join(last, [key, "_bucket"], "left")
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_last")).alias(out))
