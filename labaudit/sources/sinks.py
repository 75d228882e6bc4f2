"""Writing stored tables.

Stored models are rebuilt on every run (overwrite); logs and ledgers only grow
(append). Both return the table read back from storage, which also cuts the
lineage: downstream jobs plan against the stored files, not against the whole
upstream computation, and a lost executor recomputes from those files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild a stored table from ``df`` and return it as stored."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored at ``path``; ``build`` makes it unless an earlier run has completed it.

    Spark marks a folder once all of its files are in place, so a write that was cut off is repeated.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def incremental_by_key(new: DataFrame, target: str, key: str) -> DataFrame:
    """Append the rows of ``new`` whose ``key`` the stored table lacks; create it on first use.

    Stored rows are never updated (a left anti join, then an append into a
    folder of its own, so a failed write leaves no partial rows). Returns the
    rows appended.
    """
    spark = new.sparkSession
    fresh = new
    if path_exists(spark, target):
        fresh = new.join(spark.read.schema(new.schema).parquet(target).select(key).distinct(), key, "left_anti")
    part = f"{target.rstrip('/')}/increment={uuid.uuid4().hex}"
    fresh.write.mode("errorifexists").parquet(part)
    return spark.read.schema(new.schema).parquet(part)
