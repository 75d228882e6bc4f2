"""Data tests of the raw order table: missing ids and ids repeated within one load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row: rows checked, rows where ``column`` is NULL, and whether there are none."""
    return (df.agg(F.count(F.lit(1)).alias("rows_checked"),
                   F.count_if(F.col(column).isNull()).alias("failures"))
              .withColumn("passed", F.col("failures") == 0))


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations occurring in more than one row (NULL keys ignored), with their count."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
