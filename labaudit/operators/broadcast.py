"""Size-checked broadcasts, and views materialized once for plans that reuse them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Join sides up to this many rows are copied to every task.
BROADCAST_MAX_ROWS = 1_000_000


def has_at_most(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` of them."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Above the bound the join stays a shuffle join, which adaptive execution
    can still split on skew.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def materialize_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it as a reliable checkpoint in the shared folder.

    For a view that a plan consumes more than once with different columns,
    where Spark would otherwise compute it twice. The checkpoint also cuts the
    lineage, so a lost executor recomputes from the stored files.
    """
    from labaudit.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
