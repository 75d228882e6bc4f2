"""Clustering of vectors around centroids, with distances looked up in dictionaries of subvectors.

Vectors of small integers repeat themselves piece by piece: two neighbouring components take far fewer
distinct pairs of values than there are vectors. Each chunk of vectors is therefore stored once as codes
into dictionaries of its distinct pieces, which loses nothing. A round measures the exact distance of
every dictionary entry to the matching piece of each centroid, and a vector's distance is the sum of the
entries that its codes name. Sums for the new centroids are taken the same way, from how often each
code occurs in a cluster.

A dictionary belongs to its chunk, so its size is bounded whatever the vectors are. Only the centroids
travel between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labaudit.session import new_run_dir
from labaudit.sources.sinks import publish_table

#: Neighbouring components that share a dictionary.
PIECE = 2
#: Components count as at most this far from zero, so that all distances fit a ``bigint``.
LARGEST = 1 << 27
CHUNK = "vec_ids array<bigint>, codes binary, sizes array<int>, entries array<bigint>"


def whole_numbers(vector: Column, width: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless all ``width`` components are finite numbers."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(
        F.lit(float(LARGEST)), x.cast("double") * scale))))
    return F.when((F.size(vector) == width) & F.forall(vector, finite), scaled)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes (one row per piece) and the dictionary of each piece of ``vectors``."""
    codes, entries = [], []
    for at in range(0, vectors.shape[1], PIECE):
        piece = vectors[:, at:at + PIECE]
        code = np.zeros(len(piece), dtype=np.int64)
        for column in piece.T:
            values, place = np.unique(column, return_inverse=True)
            _, first, code = np.unique(code * len(values) + place, return_index=True, return_inverse=True)
        codes.append(code.astype(np.uint32))
        entries.append(piece[first])
    return np.array(codes), entries


def _encoder(width: int):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, entries = encode(batch.column("vector").flatten().to_numpy().reshape(-1, width))
                yield pa.record_batch({
                    "vec_ids": pa.ListArray.from_arrays([0, batch.num_rows], batch.column("vec_id")),
                    "codes": pa.array([codes.tobytes()], pa.binary()),
                    "sizes": pa.array([[len(e) for e in entries]], pa.list_(pa.int32())),
                    "entries": pa.array([np.concatenate([e.ravel() for e in entries])], pa.list_(pa.int64()))})

    return chunks


def nearest(codes: np.ndarray, entries: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the first of equals) and squared distance of each vector."""
    total = np.zeros((codes.shape[1], len(centroids)), dtype=np.int64)
    for k, (code, entry) in enumerate(zip(codes, entries)):
        part = centroids[:, k * PIECE:(k + 1) * PIECE]
        total += ((entry[:, None, :] - part[None]) ** 2).sum(axis=2)[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _read(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, sizes = batch.column("vec_ids")[i].values, batch.column("sizes")[i].values.to_numpy()
            codes = np.frombuffer(batch.column("codes")[i].as_buffer(), dtype=np.uint32).reshape(len(sizes), -1)
            flat, entries, at = batch.column("entries")[i].values.to_numpy(), [], 0
            for k, n in enumerate(sizes.tolist()):
                piece = min(PIECE, width - k * PIECE)
                entries.append(flat[at:at + n * piece].reshape(n, piece))
                at += n * piece
            yield ids, codes, entries


def _tally(chunks: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """Per cluster: number of vectors, summed distance and summed components."""
    n, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, entries in _read(batches, width):
            cluster, distance = nearest(codes, entries, centroids)
            totals = np.zeros((n, width + 2), dtype=np.int64)
            totals[:, 0] = np.bincount(cluster, minlength=n)
            np.add.at(totals[:, 1], cluster, distance)
            for k, (code, entry) in enumerate(zip(codes, entries)):
                uses = np.bincount(cluster * len(entry) + code, minlength=n * len(entry)).reshape(n, -1)
                totals[:, 2 + k * PIECE:2 + k * PIECE + entry.shape[1]] = uses @ entry
            yield pa.record_batch({"cluster": np.arange(n, dtype=np.int32), "totals": pa.array(list(totals))})

    sums = (chunks.mapInArrow(add, "cluster int, totals array<bigint>").select("cluster", F.posexplode("totals").alias("at", "x"))
            .groupBy("cluster", "at").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("x")))
    found = [[0] * (width + 2) for _ in range(n)]
    for row in sums.collect():
        found[row["cluster"]][row["at"]] = int(row["x"])
    return found


def cluster_vectors(vectors: DataFrame, order: Column, clusters: int, rounds: int) -> tuple[DataFrame, list[dict]]:
    """Assign ``vectors`` (``vec_id``, ``vector``: integers, all of one length) to ``clusters`` centroids.

    The first centroids are the vectors that come first by ``order``; there are fewer where there are
    fewer vectors. Each of the ``rounds`` assigns every vector to its nearest centroid (the first of
    equals) and moves each centroid that has vectors to the floor of their mean.

    Returns ``(vec_id, cluster, distance)`` per vector, with squared distances, and per cluster its
    ``centroid``, its number of vectors ``size`` and their summed distance ``inertia``. Repeated rows are
    vectors of their own. Without vectors both are empty.
    """
    first = vectors.orderBy(order, "vec_id", "vector").limit(clusters).collect()
    result = "vec_id bigint, cluster int, distance bigint"
    if not first:
        return vectors.sparkSession.createDataFrame([], result), []
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)
    width = centroids.shape[1]
    chunks = publish_table(vectors.select("vec_id", "vector").mapInArrow(_encoder(width), CHUNK),
                           new_run_dir(vectors.sparkSession, "vector-codes"))
    for _ in range(rounds):
        totals = _tally(chunks, centroids)
        centroids = np.array([[x // n for x in sums] if n else old
                              for (n, _, *sums), old in zip(totals, centroids.tolist())], dtype=np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, entries in _read(batches, width):
            cluster, distance = nearest(codes, entries, centroids)
            yield pa.record_batch({"vec_id": ids, "cluster": cluster.astype(np.int32), "distance": distance})

    about = [{"cluster": k, "centroid": c, "size": n, "inertia": distance}
             for k, (c, (n, distance, *_)) in enumerate(zip(centroids.tolist(), _tally(chunks, centroids)))]
    return chunks.mapInArrow(assign, result), about
