"""Calls to a paid model, each stored by the task that made it.

A ledger is written as a whole, so a run that fails late would lose answers that were already paid
for. Tasks therefore put their calls into a shared folder in small parts while they work. A part is
complete once it has its name. The next run, or the repeated task of a lost executor, reads the
answers from there. Calls without an answer are kept as well, with a null response.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labaudit.sources.sinks import path_exists

# Calls of one part; a worker that is killed loses fewer than these.
CALLS_AT_A_TIME = 10

ATTEMPTS = "pdf_filename string, llm_raw_response string, attempted_at timestamp"
_PART = pa.schema([("pdf_filename", pa.string()), ("llm_raw_response", pa.string()),
                   ("attempted_at", pa.timestamp("us", tz="UTC"))])


@dataclass
class AttemptLog:
    """The stored calls below ``folder``, a path or address that both Spark and Arrow open."""

    folder: str
    calls_at_a_time: int = CALLS_AT_A_TIME

    def read(self, spark: SparkSession) -> DataFrame:
        """Every call, answered or not."""
        if not path_exists(spark, self.folder):
            return spark.createDataFrame([], ATTEMPTS)
        return spark.read.schema(ATTEMPTS).option("recursiveFileLookup", "true").parquet(self.folder)

    def answers(self, spark: SparkSession) -> DataFrame:
        """The first answer of each file."""
        return (self.read(spark).where("llm_raw_response is not null")
                .groupBy("pdf_filename").agg(F.min_by("llm_raw_response", "attempted_at").alias("llm_raw_response")))

    def failures(self, spark: SparkSession) -> DataFrame:
        """Number of calls without an answer for each file that has any."""
        return self.read(spark).where("llm_raw_response is null").groupBy("pdf_filename").agg(F.count(F.lit(1)).alias("failures"))

    def task(self, run: str) -> TaskCalls:
        """The calls of the running task."""
        return TaskCalls(f"{self.folder.rstrip('/')}/{run}/{TaskContext.get().partitionId()}", self.calls_at_a_time)


@dataclass
class TaskCalls:
    """Makes calls once, also when the task is repeated, and stores them part by part."""

    folder: str
    calls_at_a_time: int
    known: dict[str, str | None] = field(default_factory=dict)
    new: list[dict] = field(default_factory=list)
    parts: int = 0

    def __enter__(self) -> TaskCalls:
        self.system, self.path = fs.FileSystem.from_uri(self.folder)
        self.system.create_dir(self.path)
        for part in self.system.get_file_info(fs.FileSelector(self.path)):
            if part.base_name.startswith("part"):
                rows = pq.read_table(part.path, filesystem=self.system, partitioning=None).to_pylist()
                self.known |= {r["pdf_filename"]: r["llm_raw_response"] for r in rows}
                self.parts += 1
        return self

    def once(self, name: str, call: Callable[[], str]) -> str | None:
        """The answer for ``name``; None where the call fails, which the log of the worker explains."""
        if name not in self.known:
            try:
                answer = call()
            except Exception:  # the other documents go on
                logging.getLogger(__name__).exception("no answer for %s", name)
                answer = None
            self.known[name] = answer
            self.new.append({"pdf_filename": name, "llm_raw_response": answer, "attempted_at": dt.datetime.now(dt.timezone.utc)})
            if len(self.new) >= self.calls_at_a_time:
                self.store()
        return self.known[name]

    def store(self) -> None:
        """Write the new calls as one part, which readers see only once it is complete."""
        if self.new:
            hidden = f"{self.path}/_{self.parts}"
            pq.write_table(pa.Table.from_pylist(self.new, _PART), hidden, filesystem=self.system)
            self.system.move(hidden, f"{self.path}/part-{self.parts}.parquet")
            self.new, self.parts = [], self.parts + 1

    def __exit__(self, *_) -> None:
        self.store()
