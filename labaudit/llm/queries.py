"""Jobs over the text tables: each takes a session and the folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labaudit.llm import (centroids, chat_format, contamination, language, merkle, mixture, near_duplicates, personal_data,
                          quality, repeated_passages, secrets, toxicity)
from labaudit.llm.arrays import total
from labaudit.llm.spans import count_kind, render
from labaudit.operators.broadcast import materialize_once


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The document table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def digest(text: Column) -> Column:
    """SHA-256 of a text as lowercase hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict of line-first cleaning for every document."""
    judged = quality.clean_lines(read_documents(spark, tables))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_words")])


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    found = personal_data.find_personal_data(read_documents(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", *[count_kind(F.col("strict"), k).alias(f"n_{k}") for k in personal_data.KINDS],
                        digest(render(F.col("strict"))).alias("base_sha256"), render(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts and digest of the strong spans, and all spans."""
    found = secrets.find_secrets(read_documents(spark, tables).select("doc_id", "text"))
    return found.select("doc_id", *[count_kind(F.col("strong"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        digest(render(F.col("strong"))).alias("base_sha256"), render(F.col("secrets")).alias("spans"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, beside the targets.

    Sources weigh 5, 2 and 1 in turn and share 150% of all words.
    """
    documents = read_documents(spark, tables)
    sized = materialize_once(documents.select(
        "doc_id", "source", mixture.count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("tie")))
    targets = materialize_once(mixture.source_targets(sized, weights=(5, 2, 1), share=1.5))
    packed = mixture.pack(sized, targets, F.col("tie"), sized.count())
    uses = mixture.mix(packed.select("source_no", "offset", "size"), mixture.draw_slots(targets))
    taken = uses.groupBy("source_no", "offset").agg(F.sum("n_words").alias("_taken"))
    row = (packed["source_no"] == taken["source_no"]) & (packed["offset"] == taken["offset"]) & (packed["size"] > 0)
    return packed.join(taken, row, "left").select(
        packed["doc_id"], packed["size"], packed["source_size"], packed["target"],
        F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Formats ``(conv_id, turn, role, text)`` rows and describes what reads back from the output."""
    parts = messages.withColumn("parts", chat_format.text_part(F.coalesce("text", F.lit(""))))
    done = chat_format.format_conversations(parts)
    turns = chat_format.read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chat_format.read_loss(F.col("formatted"), F.col("loss"))
    return done.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items they come from."""
    found = contamination.find_contamination(read_documents(spark, tables).select("doc_id", "text"),
                                             spark.read.parquet(f"{tables}/benchmark.parquet"))
    n_hit = total(F.transform("hits", lambda h: h["end"] - h["start"]))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        digest(F.array_join("items", ",")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one kept of each."""
    groups = near_duplicates.near_duplicates(read_documents(spark, tables), shingle=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and a digest of the other words."""
    pruned = repeated_passages.remove_repeated_passages(read_documents(spark, tables))
    return pruned.select("doc_id", "n_words", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model that saw only the labels outside the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_documents(spark, tables).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out).select("doc_id", "toxic").distinct()
    # Chosen before the join, the bounded sample is all that is broadcast and no other text moves.
    sample = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MAX_PER_CLASS)
              for label in (0, 1)]
    labelled = documents.join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id").select("text", "toxic")
    scored = toxicity.score_toxicity(documents, labelled)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a model that saw only the labels outside the held-out quarter.

    A document without a letter is ``und``. ``accepted`` is false where the text is unlike all languages.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    documents = read_documents(spark, tables)
    labelled = documents.where(F.col("doc_id").isNotNull() & ~held_out).select("text", "lang")
    found = language.find_language(documents.select("doc_id", "text"), labelled)
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("language", F.lit("und")).alias("lang_pred"),
                        F.col("similarity").alias("score"), "accepted")


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Hash tree over all documents, and whether each row still leads to its root.

    For every fifth id the text is presented in lower case (A-Z), which the check must notice.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    digest_with = lambda text: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    rows = read_documents(spark, tables).select(
        "doc_id", "source", digest_with(F.col("text")).alias("digest"),
        F.when(changed, digest_with(F.translate("text", capitals, capitals.lower()))).alias("presented"))
    checked = merkle.check_rows(rows.withColumn("presented", F.coalesce("presented", "digest")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
                          F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding of 64 finite components in one of 16 clusters, after three moves of the centroids."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select(
        "vec_id", centroids.whole_numbers(F.col("embedding"), width=64, scale=64).alias("vector")).where("vector is not null")
    drawn = digest(F.concat(F.lit("1:"), F.col("vec_id").cast("string"))).asc_nulls_last()
    assigned, clusters = centroids.cluster_vectors(vectors, drawn, clusters=16, rounds=3)
    inertia = sum(c["inertia"] for c in clusters)
    about = spark.createDataFrame(
        [(c["cluster"], c["inertia"], inertia, ",".join(map(str, c["centroid"]))) for c in clusters],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest(F.col("centroid")).alias("centroid_sha256"))
