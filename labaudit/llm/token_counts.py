"""Token counts of the documents in flat token files that carry no index.

A flat file is one long run of fixed-width token ids in which a separator id ends each document.
Files are cut into blocks of equal size that tasks read and search independently, so one huge file
is spread like many small ones. A document may begin blocks before the one in which it ends. A
prefix scan over one small row per block carries the last separator and the number of documents
forward, and each block's documents follow from its own separators and what it was handed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labaudit.operators.broadcast import materialize_once

BLOCK_TOKENS = 1 << 20


def _read(path: str, start: int, size: int) -> bytes:
    """Part of a file on any file system that Arrow knows."""
    local = path.startswith("file:/") and not path.startswith("file://")
    system, name = fs.FileSystem.from_uri(f"file://{path[5:]}" if local else path)
    with system.open_input_file(name) as file:
        return file.read_at(size, start)


def count_tokens(spark: SparkSession, folder: str, separator: int, width: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, document, first_token, n_tokens)`` for every document in the files of ``folder``.

    ``width`` is the NumPy type of one token. Separators are not counted. Tokens after the last
    separator of a file are a document as well; an empty file has none.
    """
    step = np.dtype(width).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / step).alias("size"))
    blocks = (files.where("size > 0")
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long"))))
              .repartition("path", "start"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.frombuffer(_read(row["path"], row["start"] * step, min(block_tokens, row["size"] - row["start"]) * step), width)
                ends = np.flatnonzero(tokens == separator) + row["start"]
                if row["start"] + len(tokens) == row["size"] and tokens[-1] != separator:
                    ends = np.append(ends, row["size"])
                yield pa.record_batch({"path": [row["path"]], "start": [row["start"]],
                                       "ends": pa.array([ends], pa.list_(pa.int64()))})

    found = materialize_once(blocks.mapInArrow(search, "path string, start bigint, ends array<bigint>"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    handed = found.select("path", "start", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("end")).select(
        "path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("end").over(before), F.lit(-1)).alias("last"))
    ends = F.col("ends")
    rows = found.join(handed, ["path", "start"]).select("path", F.explode(F.transform(ends, lambda end, i: F.struct(
        (F.col("documents") + i).alias("document"),
        (F.when(i == 0, F.col("last")).otherwise(F.get(ends, i - 1)) + 1).alias("first_token"), end.alias("end")))).alias("d"))
    return rows.select("path", "d.document", "d.first_token", (F.col("d.end") - F.col("d.first_token")).alias("n_tokens"))
