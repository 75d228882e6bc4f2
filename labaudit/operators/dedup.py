"""Newest row per key of an append-only snapshot log, and what a further load changes in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labaudit.operators.broadcast import broadcast_if_small, materialize_once

# Keys that differ only in so many last bits are compared together.
RANGE_BITS = 4


def latest_per_key(df: DataFrame, key: str | Sequence[str], stamp: str = "_ingested_at",
                   tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Keep, per key, the row with the newest ``stamp``.

    A key missing from newer loads keeps its last row (a row deleted at the
    source lives on). Copies inside one load are identical, so which copy wins
    does not matter; ``tie_breakers`` make the choice explicit when it would.

    The plan is one shuffle on the key: ``row_number() = 1`` is planned with a
    partial top-1 before the exchange, and the output stays hash-partitioned by
    the key, so a following join or aggregate on the same key adds no shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(stamp).desc_nulls_last(), *tie_breakers]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_newest_rank", F.row_number().over(w))
              .where(F.col("_newest_rank") == 1)
              .drop("_newest_rank"))


def changed_rows(load: DataFrame, log: DataFrame, key: str, values: Sequence[str],
                 stamp: str = "_ingested_at") -> DataFrame:
    """The newest row per key of a later ``load`` where any of ``values`` differs from the newest in ``log``.

    Keys that ``log`` lacks count as changed. ``before`` holds the former values, NULL for a new key.
    Appended to ``log``, the result gives every key its current values without the unchanged copies.

    Keys are whole numbers. Most neighbouring keys have the same rows in both, which sums of row hashes show:
    tables list neighbours together, so these sums are small before they are shuffled. Only rows of the other
    ranges are sorted and compared. Different rows have the same sums with a chance of about 1 in 2^64.
    """
    near = F.shiftright(F.col(key).cast("bigint"), RANGE_BITS)
    halves = lambda df, sign: df.select(near.alias("unsure"), F.xxhash64(key, *values).alias("h")).select(
        "unsure", (F.shiftright("h", 32) * sign).alias("high"), (F.col("h").bitwiseAND(0xFFFFFFFF) * sign).alias("low"))
    unsure = broadcast_if_small(materialize_once(
        halves(log, -1).union(halves(load, 1)).groupBy("unsure").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
        .where("high != 0 or low != 0").select("unsure")))
    load, log = (df.join(unsure, near.eqNullSafe(F.col("unsure")), "left_semi") for df in (load, log))
    former = latest_per_key(log.select(key, *values, stamp), key, stamp).select(
        F.col(key).alias("former_key"), F.struct(*values).alias("before"))
    return (latest_per_key(load, key, stamp)
            .join(former, F.col(key).eqNullSafe(F.col("former_key")), "left")
            .where(~F.struct(*values).eqNullSafe(F.col("before")))
            .select(*load.columns, "before"))
