"""Certificate files: listing, copying new files, and extracting their text.

Folders are listed by name first, whatever the names begin with and also when a
file is empty. Known names drop out in a join of names, and only the files left
are opened, one at a time, in the tasks that copy or read them. Folders are local
paths or addresses that Arrow's file systems open (``hdfs://``, ``s3://``, ``gs://``).

Pages are joined in order with a newline after each non-empty page, a file with
no text gives ``""``, and any failure is stored as text starting with
``ERROR_PDF: `` instead of failing the run. A reader that returns one string
instead of pages has its text stored unchanged.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labaudit.functions.text import READ_ERROR_PREFIX, is_pdf_name
from labaudit.sources.sinks import path_exists

# Texts that a task holds before it passes them on.
ROWS_AT_A_TIME = 100

PageReader = Callable[[bytes], Iterable[str] | str]

TEXT_TABLE_SCHEMA = T.StructType([
    T.StructField("pdf_filename", T.StringType()),
    T.StructField("file_date", T.TimestampType()),
    T.StructField("raw_text", T.StringType()),
])


def pypdf_pages(content: bytes) -> Iterator[str]:
    """Pages of a PDF, read with ``pypdf`` (an optional dependency)."""
    import io

    import pypdf

    reader = pypdf.PdfReader(io.BytesIO(content))
    for page in reader.pages:
        yield page.extract_text() or ""


def plain_text_pages(content: bytes) -> list[str]:
    """Pages of a text-layer export: UTF-8 text with pages separated by form feeds."""
    return content.decode("utf-8").split("\f")


def join_pages(pages: Iterable[str] | str) -> str:
    """Each non-empty page followed by a newline; no text gives ``""``, and one string stays as it is."""
    return pages if isinstance(pages, str) else "".join(f"{p}\n" for p in pages if p)


def read_document_text(load: Callable[[], bytes], reader: PageReader) -> str:
    """The text of the file that ``load`` returns, or ``ERROR_PDF: <message>`` when it cannot be read."""
    try:
        return join_pages(reader(load()))
    except Exception as exc:  # a damaged file is recorded, the batch goes on
        return f"{READ_ERROR_PREFIX}{exc}"


def _spread(names: DataFrame) -> DataFrame:
    """Deal file names over tasks; they are few bytes, but opening the files is the work."""
    spark = names.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return names.repartition(tasks)


def file_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Base name and modification time of each PDF of a folder (not recursive); opens no file.

    A missing folder is an error.
    """

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for address in batch["folder"]:
                system, path = fs.FileSystem.from_uri(address)
                found = [f for f in system.get_file_info(fs.FileSelector(path)) if f.is_file]
                if found:
                    yield pd.DataFrame({"pdf_filename": [f.base_name for f in found],
                                        "file_date": pd.to_datetime([f.mtime_ns for f in found], utc=True).floor("us")})

    return (spark.createDataFrame([(folder,)], "folder string")
            .mapInPandas(listing, "pdf_filename string, file_date timestamp")
            .where(is_pdf_name("pdf_filename")))


def extract_document_text(files: DataFrame, folder: str, reader: PageReader = pypdf_pages) -> DataFrame:
    """``(pdf_filename, file_date, raw_text)`` of the files ``(pdf_filename, file_date)`` of ``folder``."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = fs.FileSystem.from_uri(folder)

        def load(name: str) -> bytes:
            with system.open_input_stream(f"{path}/{name}") as source:
                return source.read()

        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_A_TIME):
                part = batch.iloc[at:at + ROWS_AT_A_TIME]
                yield part.assign(raw_text=[read_document_text(lambda: load(n), reader) for n in part["pdf_filename"]])

    return _spread(files.select("pdf_filename", "file_date")).mapInPandas(extract, TEXT_TABLE_SCHEMA)


def text_table_append(spark: SparkSession, store: str, text_table: str,
                      reader: PageReader = pypdf_pages, known: DataFrame | None = None,
                      issued: DataFrame | None = None) -> DataFrame:
    """Extract the text of every stored file the text table lacks and append it.

    Stored files already in the text table (or in ``known``) are never opened. ``issued``
    (``pdf_filename, file_date``) tells when files were made, as their copies are younger.
    Returns the rows appended by this run.
    """
    files = file_catalog_scan(spark, store)
    if issued is not None:
        made = issued.select("pdf_filename", F.col("file_date").alias("made"))
        files = files.join(made, "pdf_filename", "left").select("pdf_filename", F.coalesce("made", "file_date").alias("file_date"))
    if known is None and path_exists(spark, text_table):
        known = spark.read.schema(TEXT_TABLE_SCHEMA).parquet(text_table)
    if known is not None:
        files = files.join(known.select("pdf_filename").distinct(), "pdf_filename", "left_anti")
    run_path = f"{text_table.rstrip('/')}/run={uuid.uuid4().hex}"
    extract_document_text(files, store, reader).write.mode("errorifexists").parquet(run_path)
    return spark.read.schema(TEXT_TABLE_SCHEMA).parquet(run_path)


def land_new_files(spark: SparkSession, remote: str, store: str, known: DataFrame) -> DataFrame:
    """Copy remote PDFs whose name the store does not hold yet, bytes unchanged.

    A file gets its name in the store once it is complete. One that cannot be
    read or written is reported with ``landed = false`` and the others
    continue. A changed file under a known name is not copied again.
    """
    files = file_catalog_scan(spark, remote).join(known.select("pdf_filename").distinct(), "pdf_filename", "left_anti")

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, source_path = fs.FileSystem.from_uri(remote)
        target, target_path = fs.FileSystem.from_uri(store)
        target.create_dir(target_path)

        def land(name: str) -> bool:
            part = f"{target_path}/{name}.{uuid.uuid4().hex}.part"
            try:
                with source.open_input_stream(f"{source_path}/{name}") as data, target.open_output_stream(part) as out:
                    shutil.copyfileobj(data, out, 1 << 20)
                target.move(part, f"{target_path}/{name}")
                return True
            except Exception:  # one bad file is skipped, the rest continue
                return False

        for batch in batches:
            yield pd.DataFrame({"pdf_filename": batch["pdf_filename"], "landed": [land(n) for n in batch["pdf_filename"]]})

    return _spread(files.select("pdf_filename")).mapInPandas(copy, "pdf_filename string, landed boolean")


def sync_certificates(spark: SparkSession, remote: str, store: str, text_table: str,
                      reader: PageReader = pypdf_pages) -> DataFrame:
    """Copy new certificates from ``remote`` to ``store`` and append the texts that are missing.

    ``store`` must exist. Returns the rows appended to the text table; a second run appends none.
    A file that was copied by a run that then broke off gets its text from the next one.
    """
    land_new_files(spark, remote, store, file_catalog_scan(spark, store)).write.format("noop").mode("append").save()
    return text_table_append(spark, store, text_table, reader, issued=file_catalog_scan(spark, remote))
