"""Shared pieces of the streaming jobs: state store choice and idempotent batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labaudit.sources.sinks import path_exists

# Keeps large streaming state (such as every processed file name) on local disk
# of the executors, checkpointed with the query, instead of on the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Folder name prefix of the micro-batch that wrote a part of an append-only sink.
BATCH_COLUMN = "micro_batch"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder of an append-only sink.

    A batch replayed after a failure overwrites the folder it wrote before,
    so every batch lands exactly once.
    """
    df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_sink(spark: SparkSession, sink: str, schema, before_batch: int | None = None) -> DataFrame:
    """The rows of an append-only batch sink, optionally only batches before ``before_batch``."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    # With the schema given, a folder that a failed first write left empty reads as no rows.
    stored = spark.createDataFrame([], schema).schema
    df = spark.read.schema(stored.add(BATCH_COLUMN, "long")).parquet(sink)
    if before_batch is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(before_batch))
    return df
