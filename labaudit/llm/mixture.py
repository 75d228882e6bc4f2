"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's documents are packed end to end into blocks of equal length. A source's target gives
its number of slots in the mix. Every slot falls into one output shard by a pseudorandom draw of
its own, which makes the counts of a source over the shards multinomial while their sum stays
exactly the source's slots. The slots of a source walk its blocks through a pseudorandom
permutation, a new one for each pass, so no block repeats before all others were used. Slots and
blocks then meet in one join on (source, block).

Packing needs each document's offset in its source. A running sum over a whole source would put a
dominant source into one task, so documents are dealt into buckets by a hash: sums per bucket give
the bucket offsets, and the running sum inside a bucket gives the rest. Every choice is a hash of
stable values, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labaudit.llm.arrays import WORD, let, words_with_space

BLOCK_WORDS = 128
SHARD_WORDS = 1_000_000
MAX_REPEATS = 2.0
# Rounds of the permutation; each one swaps about half of the remaining pairs.
PERMUTATION_ROUNDS = 12
# Slots that one row of the slot plan expands to, and documents that share a packing bucket.
SLOTS_PER_ROW = 10_000
ROWS_PER_BUCKET = 100_000
MIN_BUCKETS = 128


def count_words(text: Column) -> Column:
    """Words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``(source, source_no, source_size, target)``: words of each source and in the mix.

    ``weights`` repeat over the sources in code point order, a null source last. Together the
    targets are ``share`` times all words. No target exceeds ``max_repeats`` times its source; the
    excess goes to the others by weight. With sources sorted by capacity per weight, those before
    the first that stays below its capacity are full, and that one sets the level for the rest.
    The windows run over one row per source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.col("source_no"), F.lit(len(weights))) + 1)
    rows = (sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("_weight", weight).withColumn("_most", F.col("source_size") * max_repeats))
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = (rows.withColumn("_order", F.row_number().over(filling))
            .withColumn("_level", (F.sum("source_size").over(everything) * share - before) / rest))
    below = F.when(F.col("_most") >= F.col("_level") * F.col("_weight"), F.col("_order"))
    level = F.min_by("_level", below).over(everything)
    target = F.coalesce(F.least(F.col("_most"), level * F.col("_weight")), F.col("_most"))
    return rows.select("source", "source_no", "source_size", target.alias("target"))


def pack(sized: DataFrame, targets: DataFrame, tie: Column, n_rows: int) -> DataFrame:
    """``sized`` with its source's number, size and target, and ``offset``: words before it there.

    ``tie`` orders rows of one ``doc_id``; equal rows are interchangeable. Other columns stay.
    """
    n_buckets = max(MIN_BUCKETS, n_rows // ROWS_PER_BUCKET)
    rows = (sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source").withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets))))
    before = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.groupBy("source_no", "_bucket").agg(F.sum("size").alias("_words"))
               .select("source_no", "_bucket", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy("source_no", "_bucket").orderBy("doc_id", "size", tie)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(buckets, ["source_no", "_bucket"])
            .withColumn("offset", F.col("_before") + F.col("_inside"))
            .drop("_bucket", "_inside", "_before"))


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """The image of ``index`` in a pseudorandom permutation of ``0`` to ``n - 1`` chosen by ``key``.

    Each round pairs every index with its mirror image about a random point and swaps the pair or
    not by a coin that both members compute alike, so each round is a permutation for any ``n``.
    """
    def step(x: Column, i: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, i), n) - x, n)
        coin = F.xxhash64(F.greatest(x, mirror), *key, i, F.lit("swap")).bitwiseAND(F.lit(1)) == 1
        return F.when(coin, mirror).otherwise(x)

    rounds = F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS))
    return F.coalesce(F.aggregate(rounds, index.cast("long"), step), F.lit(0).cast("long"))


def draw_slots(targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS,
               shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(source_no, slot, shard, block)``: which block of its source fills each slot of the mix."""
    blocks = F.ceil(F.col("source_size") / block_words)
    plan = targets.where("source_size > 0").select(
        "source_no", blocks.alias("_blocks"),
        F.round(F.col("target") / F.col("source_size") * blocks).cast("long").alias("_slots"),
        F.ceil(F.sum("target").over(Window.partitionBy()) / shard_words).alias("_shards"))
    # Two steps of expansion: the first spreads a large source over many tasks. The number of tasks
    # is given, as Spark would merge rows that are few before they expand.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (plan.where("_slots > 0")
              .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slots") - 1,
                                                        F.lit(SLOTS_PER_ROW).cast("long"))))
              .repartition(tasks, "source_no", "_from"))
    slots = spread.withColumn("slot", F.explode(F.sequence(
        F.col("_from"), F.least(F.col("_from") + SLOTS_PER_ROW, F.col("_slots")) - 1)))
    key = [F.lit(seed), F.col("source_no")]
    return slots.select(
        "source_no", "slot", F.pmod(F.xxhash64(*key, F.col("slot"), F.lit("shard")), "_shards").alias("shard"),
        permuted(F.pmod("slot", "_blocks"), F.col("_blocks"), *key,
                 F.floor(F.col("slot") / F.col("_blocks"))).alias("block"))


def mix(packed: DataFrame, slots: DataFrame, text: str | None = None,
        block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: one row for each slot and document piece in it.

    Adds ``shard``, ``slot``, ``block``, ``first_word`` (of the piece in its document) and
    ``n_words`` to the document's columns. The column named ``text`` is cut to the piece's words
    with the white space after them, so the pieces of a document join to its text. Documents without
    words are in no block.
    """
    offset, size = F.col("offset"), F.col("size")
    blocks = F.sequence(F.floor(offset / block_words), F.floor((offset + size - 1) / block_words))

    def cut(word_list: Column | None, block: Column) -> Column:
        first = F.greatest(block * block_words - offset, F.lit(0)).cast("int")
        n = (F.least(size, (block + 1) * block_words - offset) - first).cast("int")
        own = [] if word_list is None else [F.array_join(F.slice(word_list, first + 1, n), "").alias(text)]
        return F.struct(block.alias("block"), first.alias("first_word"), n.alias("n_words"), *own)

    pieces = (F.transform(blocks, lambda b: cut(None, b)) if text is None else
              let(words_with_space(F.col(text)), lambda w: F.transform(blocks, lambda b: cut(w, b))))
    others = [c for c in packed.columns if c != text]
    return (packed.where("size > 0").select(*others, F.explode(pieces).alias("_piece"))
            .select(*others, "_piece.*").join(slots.hint("merge"), ["source_no", "block"]))
