"""Near-duplicate documents by MinHash signatures in several indexes.

A signature has one short symbol for each of 50 random orders of all shingles: a code of the text's first
shingle in that order. Two texts agree in a symbol as often as their shingle sets are alike. The signature is
cut into 10 chunks of 5. If two signatures differ in at most 19 symbols, some chunk differs in at most
one, because 10 chunks with two errors each would make 20. So every chunk is entered once for each place
where that error may be, with the symbol there left out, and all such pairs share an entry.

Texts that share an entry are compared on their full shingle sets. One text of each entry, the one with
most company, is compared with all others first and joins most of them to one group. The others are then
described by what they lack and add against that text, which is short. From these differences follows
how much any two of them share, exactly, so groups of thousands need no further sets.

Equal shingle sets are one node throughout, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labaudit.llm.wordhash import Words, as_signed, find_words, mix, text_slices
from labaudit.operators.broadcast import broadcast_if_small
from labaudit.operators.components import connected_components
from labaudit.session import new_run_dir
from labaudit.sources.sinks import publish_table

#: Chunks of a signature, and symbols in each. At 80% similarity 2 of 1,000,000 pairs share no entry.
CHUNKS, WIDTH = 10, 5
#: One random order of all hashes for each symbol: the products with an odd number, modulo 2**64.
_ORDERS = np.random.default_rng(1).integers(0, 1 << 63, CHUNKS * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a shorter text is one shingle."""
    at, hashes = words.windows(size)
    bounds = np.searchsorted(words.row[at], np.arange(len(words.count) + 1))
    whole = words.spans(words.first, words.first + words.count)
    for i, n in enumerate(words.count.tolist()):
        yield np.unique(hashes[bounds[i]:bounds[i + 1]]) if n >= size else whole[i:i + (n > 0)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit symbols for each set; an empty set has zeros."""
    sizes = np.array([len(s) for s in sets])
    found = np.zeros((len(sets), len(_ORDERS)), dtype=np.int16)
    if sizes.any():
        hashes, used = np.concatenate(sets), sizes > 0
        starts = (np.cumsum(sizes) - sizes)[used]
        for k, order in enumerate(_ORDERS):
            found[used, k] = (mix(np.minimum.reduceat(hashes * order, starts)) >> np.uint64(48)).astype(np.uint16).view(np.int16)
    return found


def _list_array(lengths: list[int], values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values)


def _signer(shingle: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(find_words(batch.column("text"), lower=True), shingle))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
                # A sum over a set identifies it: equal sets agree, others do not but by a 64-bit accident.
                "node": as_signed(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)),
                "signature": _list_array([len(_ORDERS)] * len(sets), signatures(sets).ravel())})

    return sign


def _lister(shingle: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = list(shingle_sets(find_words(batch.column("text"), lower=True), shingle))
            yield pa.record_batch({"node": batch.column("node"),
                                   "shingles": _list_array([len(s) for s in sets], as_signed(np.concatenate(sets)))})

    return make


def _stored(rows: DataFrame) -> DataFrame:
    return publish_table(rows, new_run_dir(rows.sparkSession, "near-duplicates"))


def _entries(nodes: DataFrame) -> DataFrame:
    """``(key, left_out, node, size)``: each chunk of a signature without each of its symbols in turn."""
    symbol = lambda chunk, k: F.col("signature")[chunk * WIDTH + k]
    made = []
    for chunk in range(CHUNKS):
        for error in range(WIDTH):
            rest = [symbol(chunk, k) for k in range(WIDTH) if k != error]
            # Equal chunks meet in all their entries and need only the first, where nodes always differ.
            left_out = symbol(chunk, error).cast("long") if error else F.col("node")
            made.append(F.struct(F.xxhash64(F.lit(chunk * WIDTH + error), *rest).alias("key"), left_out.alias("left_out")))
    return nodes.select("node", "size", F.inline(F.array(*made)))


def _alike(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether two sets with ``shared`` common shingles reach the similarity."""
    return shared * (100 + percent) >= (size_a + size_b) * percent


def _stars(nodes: DataFrame) -> DataFrame:
    """Entries that several nodes share, each with the ``pivot`` of its key: the node that meets most others."""
    entries = _entries(nodes).repartition("key")
    shared = _stored(entries.join(entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key"))
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    pivots = shared.join(company, "node").groupBy("key").agg(
        F.max(F.struct("company", F.col("node").alias("pivot"), F.col("size").alias("pivot_size"))).alias("p"))
    return _stored(shared.drop("n").join(pivots.select("key", "p.pivot", "p.pivot_size"), "key"))


def _differences(stars: DataFrame, texts: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """What each node lacks of its pivot's shingles and what it adds to them."""
    wanted = nodes.join(stars.select("node").distinct(), "node").select("node", "first.*")
    sets = _stored(texts.join(broadcast_if_small(wanted), ["doc_id", "text_hash"]).select("node", "text")
                   .mapInArrow(_lister(shingle), "node bigint, shingles array<bigint>").dropDuplicates(["node"]))
    pairs = stars.select("node", "pivot").distinct()
    both = (pairs.join(sets, "node")
            .join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot"))
    return _stored(both.select("node", "pivot", F.array_except("pivot_shingles", "shingles").alias("lacks"),
                               F.array_except("shingles", "pivot_shingles").alias("adds")))


def _links_between_groups(stars: DataFrame, differences: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups that contain linked nodes, from all nodes that share a key but no group."""
    grouped = stars.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    mixed = grouped.groupBy("key").agg((F.min("group") != F.max("group")).alias("mixed")).where("mixed").select("key")
    members = _stored(grouped.join(mixed, "key").join(differences, ["node", "pivot"])
                      .select("key", "left_out", "group", "size", "pivot_size", "lacks", "adds"))
    a, b = members.alias("a"), members.alias("b")
    col = lambda side, name: F.col(f"{side}.{name}")
    n = lambda side, name: F.size(col(side, name))
    # The pivot's shingles that neither lacks, and the others that both add; first at most, then exactly.
    most = col("a", "pivot_size") - F.greatest(n("a", "lacks"), n("b", "lacks")) + F.least(n("a", "adds"), n("b", "adds"))
    exact = (col("a", "pivot_size") - F.size(F.array_union(col("a", "lacks"), col("b", "lacks")))
             + F.size(F.array_intersect(col("a", "adds"), col("b", "adds"))))
    linked = F.when(_alike(most, col("a", "size"), col("b", "size"), percent),
                    _alike(exact, col("a", "size"), col("b", "size"), percent)).otherwise(False)
    return a.join(b, (col("a", "key") == col("b", "key")) & (col("a", "group") < col("b", "group"))
                  & (col("a", "left_out") != col("b", "left_out")) & linked).select(
        col("a", "group").alias("src"), col("b", "group").alias("dst")).distinct()


def group_texts(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, component_id, is_first)`` per row of ``documents``.

    Like ``near_duplicates``, with ``xxhash64`` of the text, which tells rows of one id apart, and
    whether the row comes first in its component by id and hash.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = _stored(texts.mapInArrow(
        _signer(shingle), "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, signature array<smallint>"))
    nodes = _stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.max("n_shingles").alias("size"), F.first("signature").alias("signature")))
    stars = _stars(nodes)
    differences = _differences(stars, texts, nodes, shingle)
    sizes = stars.select("node", "pivot", "size", "pivot_size").distinct()
    near = differences.join(sizes, ["node", "pivot"]).where(
        _alike(F.col("size") - F.size("adds"), F.col("size"), F.col("pivot_size"), percent))
    groups = _stored(connected_components(near, "node", "pivot"))
    merged = connected_components(_links_between_groups(stars, differences, groups, percent))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    grouped = (nodes.select("node", "first").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
               .join(merged, "component", "left").select("node", "first", F.coalesce("merged", "component").alias("component")))
    grouped = _stored(grouped)
    leaders = grouped.groupBy("component").agg(F.min("first").alias("leader"))
    leaders = grouped.join(leaders, "component").select("node", "leader")
    own = F.struct("doc_id", "text_hash")
    # Rows without an id or without words are in no component but their own.
    leader = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("leader")).otherwise(own)
    return (signed.select("doc_id", "text_hash", "n_shingles", "node").join(leaders, "node", "left")
            .select("doc_id", "text_hash", "n_shingles", leader.getField("doc_id").alias("component_id"),
                    (leader == own).alias("is_first")))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``documents`` (``doc_id``, ``text``).

    Documents are linked when their shingle sets have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id reachable over links. Words are in lower case (A-Z). Texts
    without words have no shingles and no links. Different texts under one id are rows of their own.
    A null id is linked to nothing and gets a null component.
    """
    return group_texts(documents, shingle, percent).select("doc_id", "n_shingles", "component_id")
