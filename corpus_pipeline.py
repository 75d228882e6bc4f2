"""From raw documents to a training mix: clean, deduplicate, decontaminate, mask secrets, mix.

Each stage takes the documents that the stage before kept. Between stages the documents are stored
as Parquet in the session's shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labaudit.llm import contamination, mixture, near_duplicates, quality, secrets
from labaudit.llm.spans import mask
from labaudit.operators.broadcast import broadcast_if_small, materialize_once
from labaudit.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(documents: DataFrame, text) -> DataFrame:
    return documents.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that the quality rules reject."""
    judged = quality.clean_lines(docs.select(*COLUMNS))
    # As the output of a generator the verdict is computed once, and not again for the filter and each column.
    judged = judged.select("doc_id", "lang", "source", F.inline_outer(F.array("quality"))).where("kept")
    return _with_text(judged, F.col("cleaned"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates.

    Rows that repeat an id with the same text leave one; different texts under one id are judged
    each on its own. Documents without an id are compared with nothing and stay.
    """
    docs = docs.select(*COLUMNS)
    row = ["doc_id", "text_hash"]
    groups = materialize_once(near_duplicates.group_texts(docs).where("doc_id is not null").select(*row, "is_first"))
    copies = groups.where("not is_first").select(*row).distinct()
    # Only rows that occur more than once need their texts compared.
    repeated = groups.where("is_first").groupBy(*row).count().where("count > 1").select(*row)
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    # As long as few rows are meant, they go to the texts and not the texts to them.
    single = docs.join(broadcast_if_small(materialize_once(copies.unionByName(repeated))), row, "left_anti")
    merged = docs.join(broadcast_if_small(materialize_once(repeated)), row, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(merged).select(*COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contamination.find_contamination(docs.select(*COLUMNS), benchmark).where(F.size("hits") == 0).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by their kind in brackets; every document stays."""
    return _with_text(secrets.find_secrets(docs.select(*COLUMNS)), mask(F.col("text"), F.col("secrets")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weights 5, 2 and 1 in turn to 150% of all words.

    Returns one row per piece of a document in a slot of an output shard.
    """
    sized = docs.select("doc_id", "source", "text", mixture.count_words(F.col("text")).alias("size"))
    targets = materialize_once(mixture.source_targets(sized, weights=(5, 2, 1), share=1.5))
    packed = mixture.pack(sized, targets, F.xxhash64("text"), docs.count())
    mixed = mixture.mix(packed, mixture.draw_slots(targets), text="text")
    return mixed.select("shard", "slot", "source", "doc_id", "first_word", "n_words", "text")


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents under ``sf_dir`` and return the mix as stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
