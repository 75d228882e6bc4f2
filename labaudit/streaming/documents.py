"""Pick up certificate PDFs as they appear on the issuing server, each file once.

The file listing arrives as a stream. Remote PDFs (any letter case of
``.pdf``) are deduplicated by base name in the query's state, which is
checkpointed: after a restart a name seen before is not processed again. A
``process`` callback receives each micro-batch of new files, for example to
copy them and extract their text into the text table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labaudit.functions.text import base_name, is_pdf_name
from labaudit.plans.files import REMOTE
from labaudit.streaming.common import read_sink, use_rocksdb_state, write_batch

NEW_FILE_SCHEMA = T.StructType([
    T.StructField("pdf_filename", T.StringType()),
    T.StructField("file_date", T.TimestampType()),
    T.StructField("size", T.LongType()),
])


def new_remote_pdfs(listing_stream: DataFrame) -> DataFrame:
    """Remote PDF arrivals, each base name once (state kept by the query)."""
    files = (listing_stream.where(F.col("origen") == F.lit(REMOTE))
             .select(base_name("ruta").alias("pdf_filename"),
                     F.col("modificado").alias("file_date"),
                     F.col("tamano_bytes").alias("size"))
             .where(is_pdf_name("pdf_filename")))
    return files.dropDuplicates(["pdf_filename"])


def stream_new_documents(listing_stream: DataFrame, sink: str, checkpoint: str,
                         process: Callable[[DataFrame, int], None] | None = None,
                         available_now: bool = True) -> DataFrame:
    """Run the stream until no file is left (or forever) and return the processed files.

    Every micro-batch of new files is written to ``sink`` and handed to
    ``process``. With ``available_now`` the query stops once the files present
    at start are processed; a second run on the same checkpoint adds nothing.
    """
    spark = listing_stream.sparkSession
    use_rocksdb_state(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)
        if process is not None:
            process(batch, batch_id)

    writer = (new_remote_pdfs(listing_stream).writeStream
              .foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if not available_now:
        return None
    query.awaitTermination()
    return read_sink(spark, sink, NEW_FILE_SCHEMA).select("pdf_filename", "file_date", "size")


def extract_new_texts(store: str, text_table: str, reader=None) -> Callable[[DataFrame, int], None]:
    """A ``process`` step that appends the text of each new file found in ``store``.

    Only the batch's files are opened, by name, so a batch costs the same however
    large the store is. Each batch appends to its own folder of the text table, so
    a replayed batch replaces what it wrote.
    """
    from labaudit.sources import documents

    page_reader = reader or documents.pypdf_pages

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(documents.extract_document_text(batch, store, page_reader), text_table, batch_id)

    return process
