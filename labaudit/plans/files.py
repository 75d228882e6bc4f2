"""Certificate files: the remote catalog, the sync plan and text-table reconciliation.

The file listing holds the issuing server's files (``origen = 'remoto'``, full
paths) and the store's files (``origen = 'stage'``, base names). Names compare
exactly: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labaudit.functions.text import PROMPT_TEXT_CAP, READ_ERROR_PREFIX, base_name, is_pdf_name

REMOTE = "remoto"
STAGE = "stage"


def remote_files(listing: DataFrame) -> DataFrame:
    """Remote rows with their base name."""
    return (listing.where(F.col("origen") == F.lit(REMOTE))
            .withColumn("base_name", base_name("ruta")))


def pdf_file_catalog(listing: DataFrame) -> DataFrame:
    """Remote PDFs (any letter case of ``.pdf``): base name and modification time."""
    return (remote_files(listing).where(is_pdf_name("base_name"))
            .select(F.col("base_name").alias("pdf_filename"), F.col("modificado").alias("file_date")))


def rejected_remote_files(listing: DataFrame) -> DataFrame:
    """Remote files the sync skips because their name does not end in ``.pdf``."""
    return (remote_files(listing).where(~is_pdf_name("base_name"))
            .select("ruta", "base_name", "tamano_bytes"))


def staged_names(listing: DataFrame) -> DataFrame:
    return (listing.where(F.col("origen") == F.lit(STAGE))
            .select(F.col("ruta").alias("pdf_filename"), "modificado"))


def certificate_coverage(listing: DataFrame, texts: DataFrame, answered: DataFrame) -> DataFrame:
    """How far each certificate got: not copied, without text, not answered, rejected or audited.

    ``answered`` holds the parsed answers (``pdf_filename, ai_status, order_id``). Each name that the
    server, the store or the text table knows is listed once.
    """
    known = lambda names, staged, text: names.select("pdf_filename", F.lit(staged).alias("staged"), F.lit(text).alias("text"))
    names = (known(pdf_file_catalog(listing), False, False).union(known(staged_names(listing), True, False))
             .union(known(texts, True, True)).groupBy("pdf_filename").agg(F.max("staged").alias("staged"), F.max("text").alias("text")))
    found = names.join(answered.select("pdf_filename", "ai_status", "order_id"), "pdf_filename", "left")
    stage = (F.when(~F.col("staged"), "not_copied").when(~F.col("text"), "no_text").when(F.col("ai_status").isNull(), "not_answered")
             .when(F.col("ai_status") != "OK", "rejected").otherwise("audited"))
    return found.select("pdf_filename", stage.alias("stage"), "ai_status", "order_id")


def certificate_file_sync(listing: DataFrame, texts: DataFrame) -> DataFrame:
    """Names to copy from the server and stored names still lacking text.

    A changed remote file under a name already staged is not copied again.
    """
    remote = (pdf_file_catalog(listing).groupBy("pdf_filename")
              .agg(F.max("file_date").alias("remote_modified")))
    staged = staged_names(listing).groupBy("pdf_filename").agg(F.max("modificado").alias("stage_modified"))
    known = texts.select("pdf_filename").distinct().withColumn("_known", F.lit(True))
    names = (remote.join(staged, "pdf_filename", "full")
             .join(known, "pdf_filename", "left"))
    needs_copy = F.col("remote_modified").isNotNull() & F.col("stage_modified").isNull()
    needs_text = F.col("_known").isNull()
    return (names.select("pdf_filename",
                         F.coalesce("remote_modified", "stage_modified").alias("modified_at"),
                         needs_copy.alias("needs_copy"), needs_text.alias("needs_text"))
            .where(F.col("needs_copy") | F.col("needs_text")))


def text_table_reconciliation(listing: DataFrame, texts: DataFrame) -> DataFrame:
    """Staged files without text, texts inserted twice, and texts without a staged file."""
    staged = staged_names(listing).select("pdf_filename").distinct().withColumn("_staged", F.lit(True))
    counts = texts.groupBy("pdf_filename").agg(F.count(F.lit(1)).alias("text_rows"))
    both = staged.join(counts, "pdf_filename", "full")
    issue = F.explode(F.filter(F.array(
        F.when(F.col("_staged") & F.col("text_rows").isNull(), F.lit("missing_text")),
        F.when(F.col("text_rows") >= 2, F.lit("duplicate_text")),
        F.when(F.col("text_rows").isNotNull() & F.col("_staged").isNull(), F.lit("unstaged_text")),
    ), lambda x: x.isNotNull()))
    return both.select("pdf_filename", issue.alias("issue"),
                       F.coalesce("text_rows", F.lit(0)).cast("bigint").alias("text_rows"))


def unreadable_documents(texts: DataFrame) -> DataFrame:
    """Files whose text is empty or a read error, with the error message."""
    bad = texts.where((F.col("raw_text") == F.lit("")) | F.col("raw_text").startswith(READ_ERROR_PREFIX))
    return (bad.groupBy("pdf_filename")
            .agg(F.min("file_date").alias("file_date"), F.min("raw_text").alias("_t"))
            .select("pdf_filename", "file_date",
                    F.when(F.col("_t") == F.lit(""), "empty").otherwise("read_error").alias("reason"),
                    F.when(F.col("_t") != F.lit(""),
                           F.substring("_t", len(READ_ERROR_PREFIX) + 1, 1 << 30)).alias("message")))


def truncated_documents(texts: DataFrame, cap: int = PROMPT_TEXT_CAP) -> DataFrame:
    """Texts longer than the prompt cap, with how many characters the model never sees."""
    long = (texts.select("pdf_filename", F.length("raw_text").alias("chars"))
            .where(F.col("chars") > F.lit(cap))
            .groupBy("pdf_filename").agg(F.max("chars").alias("chars")))
    return long.select("pdf_filename", F.col("chars").cast("int").alias("chars"),
                       (F.col("chars") - F.lit(cap)).cast("int").alias("dropped_chars"))
