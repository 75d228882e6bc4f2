"""Feed stored model answers into the inference ledger as a stream.

Answers of the production model arrive in any order. The ledger keeps, per
certificate file, the answer with the earliest processing time. The ledger is
append-only: each micro-batch appends only answers that are earlier than
everything already stored for their file, so a later answer for a known file is
ignored, and an earlier one that arrives late is added and wins when the ledger
is read (earliest answer per file). Readers see files that have a stored text;
an answer that comes before its text waits in the ledger until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labaudit.plans.extraction import PRODUCTION_MODEL
from labaudit.streaming.common import read_sink, write_batch

STREAM_LEDGER_SCHEMA = T.StructType([
    T.StructField("pdf_filename", T.StringType()),
    T.StructField("llm_raw_response", T.StringType()),
    T.StructField("_processed_at", T.TimestampType()),
])


def earliest_per_file(df: DataFrame) -> DataFrame:
    """The earliest answer per file (map-side combined)."""
    return (df.groupBy("pdf_filename")
            .agg(F.min_by(F.struct("llm_raw_response", "_processed_at"), "_processed_at").alias("_a"))
            .select("pdf_filename", "_a.llm_raw_response", "_a._processed_at"))


def read_stream_ledger(spark, ledger: str, texts: DataFrame) -> DataFrame:
    """The ledger as read by downstream jobs: the earliest answer per file of ``texts``."""
    stored = read_sink(spark, ledger, STREAM_LEDGER_SCHEMA).join(texts.select("pdf_filename"), "pdf_filename", "left_semi")
    return earliest_per_file(stored)


def stream_inference_ledger(answers_stream: DataFrame, texts: DataFrame, ledger: str,
                            checkpoint: str, model: str = PRODUCTION_MODEL) -> DataFrame:
    """Drain the answer stream into the ledger and return the ledger's view."""
    spark = answers_stream.sparkSession
    answers = (answers_stream.where(F.col("modelo") == F.lit(model))
               .select("pdf_filename", "llm_raw_response", "_processed_at"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        best = earliest_per_file(batch)
        # Batches before this one only: a replayed batch must not see its own rows.
        stored = (read_sink(spark, ledger, STREAM_LEDGER_SCHEMA, before_batch=batch_id)
                  .select("pdf_filename", F.col("_processed_at").alias("_stored_at")))
        beaten = stored.groupBy("pdf_filename").agg(F.min("_stored_at").alias("_stored_at"))
        fresh = (best.join(beaten, "pdf_filename", "left")
                 .where(F.col("_stored_at").isNull() | (F.col("_processed_at") < F.col("_stored_at")))
                 .drop("_stored_at"))
        write_batch(fresh, ledger, batch_id)

    query = (answers.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_stream_ledger(spark, ledger, texts)
