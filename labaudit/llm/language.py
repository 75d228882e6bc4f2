"""Language of a text by the nearest of several centroids per language.

A text is described by its letter pairs and triples, weighted by how rare they are over all labelled
texts (TF-IDF) and normalised to unit length. The labelled texts of each language form a few clusters,
as news, menus and shouted headlines differ even within one language. A text gets the language of the
centroid with the highest cosine. One that lies further from all centroids than nearly every labelled
text is rejected: its language is probably not among those learned.

Rarity is counted over all labelled texts. The clusters are fitted on a bounded sample of them
(``SAMPLE`` texts in all).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labaudit.llm.wordhash import text_slices

#: Labelled texts that the centroids are fitted on, at most, and languages that are learned, at most.
SAMPLE, LANGUAGES = 2_000, 100
#: Centroids of each language, and steps to fit them.
CENTROIDS, STEPS = 4, 10
#: A text is rejected if it lies ``FURTHER`` times as far away as all but a share ``OUTSIDE`` of labelled texts do.
OUTSIDE, FURTHER = 0.005, 1.1
BUCKETS_LOG2 = 12
BUCKETS = 1 << BUCKETS_LOG2
# Texts that are described at a time.
ROWS = 512

# ASCII letters stay; other ASCII characters count as spaces.
_PLAIN = np.array([i if i > 127 or chr(i).isalpha() else 32 for i in range(256)], dtype=np.uint32)


@dataclass
class Model:
    """Centroids of unit length, the language of each and the least cosine that it accepts."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def gram_counts(texts: pa.Array) -> np.ndarray:
    """How often each bucket of letter pairs and triples occurs in each text."""
    space = pa.scalar(" ", pa.large_string())
    framed = pc.binary_join_element_wise(space, pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())), space,
                                         pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(framed.buffers()[1], dtype=np.int64)[framed.offset:framed.offset + len(framed) + 1]
    data = _PLAIN[np.frombuffer(framed.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]]
    row = np.repeat(np.arange(len(framed)), np.diff(offsets))
    counts = np.zeros(len(framed) * BUCKETS, dtype=np.int64)
    pairs = (data[:-1] << np.uint32(8)) | data[1:]
    # Two spaces in a row stand for digits or symbols and say nothing.
    told = (pairs != 0x2020) & (row[:-1] == row[1:])
    triples = (pairs[:-1] << np.uint32(8)) | data[2:]
    for grams, use in ((pairs, told), (triples, told[:-1] & told[1:])):
        at = np.flatnonzero(use)
        bucket = (grams[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS_LOG2)
        counts += np.bincount(row[at] * BUCKETS + bucket, minlength=len(counts))
    return counts.reshape(len(framed), BUCKETS)


def _slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, text):
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def describe(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of unit length; a text without letters is all zero."""
    return _unit(np.log1p(gram_counts(texts)).astype(np.float32) * rarity)


def _rarity(labelled: DataFrame) -> np.ndarray:
    """Weight of each bucket: the logarithm of one to its share of all labelled texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in _slices(batches, "text"):
            found[:-1] += (gram_counts(batch.column("text")) > 0).sum(axis=0)
            found[-1] += batch.num_rows
        yield pa.record_batch({"bucket": np.arange(BUCKETS + 1), "n": found})

    found = np.zeros(BUCKETS + 1)
    for row in labelled.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return np.log((found[-1] + 1) / (found[:-1] + 1)).astype(np.float32) + np.float32(0.1)


def _sample(labelled: DataFrame) -> DataFrame:
    """Distinct texts of every language, about as many of each; reruns take the same."""
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    each = SAMPLE // max(1, len(counts))
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(r["lang"], min(1.0, 2 * each / r["count"])) for r in counts], "lang string, share double")
    # A share of the hash range holds about twice the texts needed, so that only these are ranked.
    hashed = labelled.withColumn("hash", F.xxhash64("text")).join(F.broadcast(shares), "lang")
    few = (hashed.where(F.pmod("hash", F.lit(1 << 30)) < F.col("share") * (1 << 30))
           .groupBy("lang", "hash").agg(F.min("text").alias("text")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return few.withColumn("rank", rank).where(F.col("rank") <= each).select("lang", "text")


def fit_centroids(vectors: np.ndarray) -> np.ndarray:
    """Centroids of one language: each new one starts at the text furthest from the others."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(CENTROIDS, len(vectors)):
        furthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[furthest:furthest + 1]])
    for _ in range(STEPS):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([vectors[own == k].mean(axis=0) if (own == k).any() else c
                                    for k, c in enumerate(centroids)]))
    return centroids


def fit(labelled: DataFrame) -> Model | None:
    """Learn from the rows ``(text, lang)`` of ``labelled``; None where no row has both."""
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    rarity = _rarity(labelled)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "text"):
            found = describe(batch.column("text"), rarity)
            yield pa.record_batch({"lang": batch.column("lang"), "vector": pa.array([v.tobytes() for v in found], pa.binary())})

    sample = _sample(labelled).mapInArrow(vectors, "lang string, vector binary").toArrow()
    languages = np.array(sample.column("lang").to_pylist())
    described = np.frombuffer(b"".join(sample.column("vector").to_pylist()), dtype=np.float32).reshape(-1, BUCKETS)
    told = described.any(axis=1)
    # In a fixed order, as sums of floating-point numbers depend on it.
    order = np.lexsort((described @ np.arange(BUCKETS, dtype=np.float32), languages)) if len(languages) else np.zeros(0, int)
    centroids, names, least = [], [], []
    for language in np.unique(languages[told]).tolist():
        own = described[order][(told & (languages == language))[order]]
        fitted = fit_centroids(own)
        centroids.append(fitted)
        names += [language] * len(fitted)
        # Usual distances come from texts that the centroids they are measured to have not seen.
        unseen = own[1::2] if len(own) > 1 else own
        distance = np.quantile(1 - (unseen @ fit_centroids(own[::2]).T).max(axis=1), 1 - OUTSIDE)
        least += [1 - FURTHER * distance] * len(fitted)
    return Model(rarity, np.vstack(centroids), names, np.array(least)) if names else None


def find_language(documents: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``language``, ``similarity`` and ``accepted``, learned from ``labelled`` (``text``, ``lang``).

    ``language`` is that of the nearest centroid and ``similarity`` the cosine to it, from 0 to 1.
    ``accepted`` is false where the text is too far from all languages. A text without letters, a null
    one, and every text when nothing was labelled have a null language, similarity 0 and are not
    accepted. Columns of the input with these names are replaced.
    """
    model = fit(labelled)
    rows = documents.drop("language", "similarity", "accepted")
    schema = rows.withColumns({"language": F.lit(None).cast("string"), "similarity": F.lit(0.0), "accepted": F.lit(False)}).schema
    if model is None:
        return rows.withColumns({"language": F.lit(None).cast("string"), "similarity": F.lit(0.0), "accepted": F.lit(False)})
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = pa.array(m.languages)
        for batch in _slices(batches, text):
            cosines = describe(batch.column(text), m.rarity) @ m.centroids.T
            best = cosines.argmax(axis=1)
            cosine = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
            letters = pc.fill_null(pc.match_substring_regex(batch.column(text), r"\p{L}"), False)
            accepted = pc.and_(letters, pa.array((cosine >= m.least[best]) & (cosine > 0)))
            columns = [pc.if_else(letters, names.take(pa.array(best)), None),
                       pc.if_else(letters, pa.array(cosine), 0.0), accepted]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    return rows.mapInArrow(predict, schema)
