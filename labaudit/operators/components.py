"""Connected components of an edge list, with DataFrame joins and aggregates.

Alternating star contraction: every step links neighbours of a node to the smallest of them, first
the larger neighbours (large star), then the smaller ones (small star). Components stay connected
throughout, each round merges stars, and the rounds needed grow with the logarithm of the number of
nodes, also on a long chain. The loop ends when a round changes nothing, so no component is ever
returned unfinished.

Minima are combined before the shuffle, and each edge table is a reliable checkpoint in the
session's shared folder: lineage does not grow and a lost executor recomputes one step. Only a
count and a checksum of the edges reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labaudit.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``a`` is the larger end."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; component = smallest node id.

    Edges with a null end are ignored; a node that is only linked to itself is its own component.
    """
    shared_dir(edges.sparkSession)
    raw = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).where("x is not null and y is not null")
    loops = raw.where("x = y").select(F.col("x").alias("node")).distinct()
    current = (raw.where("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
               .distinct().checkpoint())
    state = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        current = _small_star(_large_star(current)).checkpoint()
    linked = (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
              .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
    alone = loops.join(linked, "node", "left_anti").select("node", F.col("node").alias("component"))
    return linked.unionByName(alone)
