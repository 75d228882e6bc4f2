"""A hash tree over all rows of a dataset, and proof that a changed row is noticed.

Each source has a tree of its own over its rows in order of their ids, and the tops of these trees
are the leaves of a last one, whose top stands for the whole dataset. A node is the SHA-256 of the
hexadecimal digests of up to 16 children.

Nodes are numbered by one distributed sort and then grouped by number, so no task ever sees more than
one family of 16, however large a source is. To check a row, its parent keeps a copy of its hash state
before each child. A changed digest resumes the copy at its place and takes in only what stands to the
right of it, and so on up to the top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labaudit.operators.broadcast import broadcast_if_small
from labaudit.session import new_run_dir
from labaudit.sources.sinks import publish_table

FANOUT = 16
CHECKED = "doc_id bigint, leaf string, subroot string, root string, proof string, folded string"


def row_digest(*columns: Column) -> Column:
    """Digest of a row: its values as ``bytes:value``, a null as ``-``, one after the other."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _stored(rows: DataFrame) -> DataFrame:
    return publish_table(rows, new_run_dir(rows.sparkSession, "hash-tree"))


def number_leaves(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``tree`` (a number per value of that column, in order), ``position`` and ``size``.

    The sort deals out ranges, so a tree that holds most rows is spread over many tasks. Only the
    number of rows of each tree in each range is counted to place the ranges behind each other.
    """
    keys = [tree, *order]
    sorted_rows = _stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    pieces = sorted_rows.groupBy(part.alias("_part"), F.col(tree).alias("_key")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_key")
    earlier = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = broadcast_if_small(_stored(pieces.select(
        "_part", "_key", (F.col("_first") - F.coalesce(earlier, F.lit(0))).alias("_shift"),
        F.min("_first").over(whole).alias("_tree"), F.sum("_n").over(whole).alias("size"))))
    return (sorted_rows.join(pieces, (part == F.col("_part")) & F.col(tree).eqNullSafe(F.col("_key")))
            .withColumn(tree, F.col("_tree")).withColumn("position", F.col("_row") - F.col("_shift"))
            .drop("_row", "_part", "_key", "_shift", "_tree"))


def _families(nodes: DataFrame, tree: str) -> DataFrame:
    """Children of one parent in one row, with its digest; the only node of a tree is its own parent."""
    rest = [c for c in nodes.columns if c not in (tree, "size", "position")]
    families = nodes.groupBy(tree, "size", F.floor(F.col("position") / FANOUT).alias("family")).agg(
        F.array_sort(F.collect_list(F.struct("position", *rest))).alias("children"))
    joined = F.sha2(F.array_join("children.digest", ""), 256)
    return families.withColumn("digest", F.when(F.col("size") > 1, joined).otherwise(F.col("children")[0]["digest"]))


def _grow(leaves: DataFrame, tree: str) -> list[DataFrame]:
    """The stored families of every level, from the leaves up to where each tree has one node."""
    levels = []
    while True:
        levels.append(_stored(_families(leaves, tree)))
        leaves = levels[-1].select(tree, F.ceil(F.col("size") / FANOUT).alias("size"),
                                   F.col("family").alias("position"), "digest")
        if leaves.where("size > 1").isEmpty():
            return levels


def _hand_down(families: DataFrame, above: DataFrame, tree: str) -> DataFrame:
    """Each child with ``siblings``: the digests left and right of it and of every node above it."""
    beside = lambda start, n: F.array_join(F.slice("children", start, n)["digest"], "")
    pair = F.struct(beside(F.lit(1), F.col("_at")).alias("left"),
                    beside(F.col("_at") + 2, F.lit(FANOUT)).alias("right"))
    own = F.when(F.col("size") > 1, F.array(pair)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
    return (families.select(tree, "family", "size", "children", F.posexplode("children").alias("_at", "child"))
            .join(above.drop("child"), [tree, "family"])
            .withColumn("siblings", F.concat(own, "siblings")).drop("_at", "children", "family", "size"))


class Parent:
    """A node that keeps a copy of its hash state before each child."""

    def __init__(self, children: list[bytes]):
        state, self.before = hashlib.sha256(), []
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.children = children

    def fold(self, slot: int, digest: bytes) -> bytes:
        """The node's digest with another child in ``slot``: only that one and those right of it are hashed."""
        return resume(self.before[slot], digest, b"".join(self.children[slot + 1:]))


def resume(state, digest: bytes, right: bytes) -> bytes:
    """Hexadecimal digest after a copy of ``state`` has taken in a child and its right siblings."""
    state = state.copy()
    state.update(digest + right)
    return state.hexdigest().encode()


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for family in batch.to_pylist():
            leaves = [c["digest"].encode() for c in family["children"]]
            parent = Parent(leaves)
            path = [(s["left"].encode(), s["right"].encode()) for s in family["siblings"]]
            states = [(hashlib.sha256(left), right) for left, right in path]
            above = b"".join(left + right for left, right in path)
            for slot, child in enumerate(family["children"]):
                digest = child["presented"].encode()
                if family["size"] > 1:
                    digest = parent.fold(slot, digest)
                for state, right in states:
                    digest = resume(state, digest, right)
                siblings = b"".join(leaves[:slot] + leaves[slot + 1:]) + above
                rows.append((child["doc_id"], child["digest"], family["subroot"], family["root"],
                             hashlib.sha256(siblings).hexdigest(), digest.decode()))
        names = [field.split()[0] for field in CHECKED.split(", ")]
        types = [pa.int64()] + [pa.string()] * (len(names) - 1)
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def check_rows(rows: DataFrame) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded)`` for every row of ``rows``.

    ``rows`` has ``doc_id``, ``source``, ``digest`` (the row as it was listed) and ``presented`` (the row
    as it is now). ``root`` covers the whole dataset and ``subroot`` the row's source; ``proof`` is the
    digest of all siblings on the way up. ``folded`` is the root that the presented row leads to: it
    equals ``root`` only if the row is unchanged.

    Rows are in order of ``doc_id``, nulls first, and of their digests where ids repeat. A null source
    is a source and comes first. Without rows the result is empty.
    """
    leaves = number_leaves(_stored(rows.select("doc_id", "source", "digest", "presented")), "source", "doc_id", "digest")
    levels = _grow(leaves, "source")
    tops = levels[-1].select("source", "digest").withColumn("dataset", F.lit(0))
    upper = _grow(number_leaves(tops, "dataset", "source"), "dataset")
    none = F.array().cast("array<struct<left:string,right:string>>")
    above = upper[-1].select("dataset", "family", F.col("digest").alias("root"), none.alias("siblings"))
    for families in reversed(upper):
        above = _hand_down(families, above, "dataset").withColumn("family", F.col("child.position"))
    above = above.select(F.col("child.source").alias("source"), F.lit(0).cast("long").alias("family"),
                         F.col("child.digest").alias("subroot"), "root", "siblings")
    for families in reversed(levels[1:]):
        above = _hand_down(families, above, "source").withColumn("family", F.col("child.position"))
    return (levels[0].select("source", "family", "size", "children").join(above.drop("child"), ["source", "family"])
            .mapInArrow(_check, CHECKED))
