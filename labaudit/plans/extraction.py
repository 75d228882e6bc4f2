"""Field extraction by a language model, run incrementally into a persisted ledger.

Each daily run takes the certificate texts the ledger has not processed yet,
keeps the first ``n`` by file name (a cost cap), sends each capped text with the
extraction prompt to a model backend and appends the raw answers to the
ledger. The ledger is never recomputed: later runs skip every name it holds.

Model backends:

* ``StoredAnswers`` replays answers a model already gave, kept in a table
  (one earliest answer per file and model). It is a join, so it runs wholly in
  the JVM and scales with the tables.
* ``PatternExtractor`` reads the certificate's printed labelled lines with
  regular expressions and answers in the model's JSON format; an offline
  baseline whose accuracy is measured against the hand labels like any model.
* ``HostedModel`` calls a completion client from Python workers
  (``mapInPandas``); the client is created once per task and the number of
  partitions bounds the number of concurrent calls. Each task stores the calls it
  made in small parts as it goes (see ``plans.attempts``), so that no answer is paid
  for twice when a task, an executor or the ledger's write fails.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labaudit.functions import jsonfields, text
from labaudit.functions.decode import instant
from labaudit.operators.batching import first_n_by
from labaudit.operators.broadcast import BROADCAST_MAX_ROWS, has_at_most, materialize_once
from labaudit.plans.attempts import AttemptLog
from labaudit.session import new_run_dir
from labaudit.sources.sinks import path_exists, publish_table, write_once

# The model in production; the other stored models answer a few files.
PRODUCTION_MODEL = "lm-large"

# Documents sent to the model per daily run.
DEFAULT_BATCH_SIZE = 100

LEDGER_SCHEMA = T.StructType([
    T.StructField("pdf_filename", T.StringType()),
    T.StructField("file_timestamp", T.TimestampType()),
    T.StructField("is_truncated", T.BooleanType()),
    T.StructField("clean_json", T.StringType()),
    T.StructField("llm_raw_response", T.StringType()),
    T.StructField("_processed_at", T.TimestampType()),
])

# Run folders of the ledger are named "<RUN_COLUMN>=<run id>", so reading the
# ledger root gives the run as a column and one run can be read alone.
RUN_COLUMN = "ledger_run"


# ---------------------------------------------------------------- inputs


def text_catalog(texts: DataFrame, cap: int = text.PROMPT_TEXT_CAP) -> DataFrame:
    """One row per stored text name: ``pdf_filename, file_date, text_chars, is_truncated``.

    Repeated text rows of a name are copies. Only the length of the text
    crosses the shuffle, not the text itself.
    """
    return (texts.select("pdf_filename", "file_date", text.text_length("raw_text").alias("n"))
                 .groupBy("pdf_filename")
                 .agg(F.min("file_date").alias("file_date"), F.max("n").alias("text_chars"))
                 .withColumn("is_truncated", F.col("text_chars") > F.lit(cap)))


def earliest_answers(answers: DataFrame, model: str | None = PRODUCTION_MODEL) -> DataFrame:
    """Per file (and model), the answer with the earliest ``_processed_at``.

    ``model=None`` keeps every model, one row per ``(pdf_filename, modelo)``.
    For one model the grouping key is the file name alone, so the result is
    partitioned like the text catalog and joins it without another shuffle.
    Rows equal in file, model and time are copies, so ties do not matter.
    """
    picks = [F.min_by("llm_raw_response", "_processed_at").alias("llm_raw_response"),
             F.min("_processed_at").alias("answered_at")]
    if model is None:
        return answers.groupBy("pdf_filename", "modelo").agg(*picks)
    return (answers.where(F.col("modelo") == F.lit(model))
            .groupBy("pdf_filename").agg(*picks)
            .withColumn("modelo", F.lit(model)))


# ---------------------------------------------------------------- backends


class ModelBackend:
    """Turns ``(pdf_filename, prompt)`` rows into ``(pdf_filename, llm_raw_response)`` rows."""

    needs_prompt = True

    def answerable(self, names: DataFrame) -> DataFrame:
        """Restrict candidate names to those the backend can answer."""
        return names

    def beside(self, ledger_path: str) -> ModelBackend:
        """The backend for runs into this ledger."""
        return self

    def failures(self, spark: SparkSession) -> DataFrame | None:
        """Calls that gave no answer per file (``pdf_filename, failures``), if the backend knows them."""
        return None

    def complete(self, batch: DataFrame, capped: bool = False) -> DataFrame:
        """Answers for the batch; ``capped`` says the batch is a small capped selection."""
        raise NotImplementedError

    def answered(self, batch: DataFrame, capped: bool = False) -> DataFrame:
        """The batch's rows that got an answer, with it as ``llm_raw_response``."""
        return batch.join(self.complete(batch, capped), "pdf_filename", "inner")


@dataclass
class StoredAnswers(ModelBackend):
    """Replays one model's earliest stored answer per file."""

    answers: DataFrame
    model: str = PRODUCTION_MODEL
    needs_prompt = False

    def _model_answers(self) -> DataFrame:
        return self.answers.where(F.col("modelo") == F.lit(self.model))

    def answerable(self, names: DataFrame) -> DataFrame:
        return names.join(self._model_answers().select("pdf_filename"), "pdf_filename", "left_semi")

    def complete(self, batch: DataFrame, capped: bool = False) -> DataFrame:
        answers = self._model_answers()
        if capped:
            # A capped run narrows the stored answers to its own names before
            # picking the earliest answer per file.
            answers = answers.join(batch.select("pdf_filename"), "pdf_filename", "left_semi")
        return earliest_answers(answers, self.model).select("pdf_filename", "llm_raw_response")


# Labelled lines of the laboratory's certificate layout, read by the pattern
# backend: certificate number, serial, calibration date, and the ambient
# conditions with their uncertainties.
CERTIFICATE_LINE_PATTERNS = {
    "certificate_id": r"N° ([0-9]+/[0-9]+)",
    "order_id": r"Orden de trabajo: *([0-9]+)",
    "serial_number": r"N° de serie: *([^\n]*?) *(\n|$)",
    "calibration_date": r"Fecha de calibración: *([0-9/.-]+)",
    "raw_temperature": r"Temperatura: *(-?[0-9]+(?:[.,][0-9]+)?)",
    "raw_temp_u": r"Temperatura:[^\n±]*± *([0-9]+(?:[.,][0-9]+)?)",
    "raw_humidity": r"Humedad relativa: *([0-9]+(?:[.,][0-9]+)?)",
    "raw_hum_u": r"Humedad relativa:[^\n±]*± *([0-9]+(?:[.,][0-9]+)?)",
}


@dataclass
class PatternExtractor(ModelBackend):
    """Offline baseline: regular expressions over the printed labelled lines.

    Runs as JVM expressions on the full text of each document and answers in
    the same JSON shape as a model, with null for a line that is not found.
    """

    texts: DataFrame
    patterns: dict | None = None
    needs_prompt = False

    def complete(self, batch: DataFrame, capped: bool = False) -> DataFrame:
        patterns = self.patterns or CERTIFICATE_LINE_PATTERNS
        full = (self.texts.select("pdf_filename", "raw_text")
                .join(batch.select("pdf_filename"), "pdf_filename", "left_semi")
                .dropDuplicates(["pdf_filename"]))
        fields = [F.nullif(F.regexp_extract("raw_text", p, 1), F.lit("")).alias(k)
                  for k, p in patterns.items()]
        return full.select(
            "pdf_filename",
            F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("llm_raw_response"))


class PatternClient:
    """Stand-in for a hosted model: answers a prompt by the patterns of the printed lines in it."""

    def complete(self, prompt: str) -> str:
        found = {key: re.search(pattern, prompt) for key, pattern in CERTIFICATE_LINE_PATTERNS.items()}
        return json.dumps({key: hit and hit[1] or None for key, hit in found.items()}, ensure_ascii=False)


@dataclass
class HostedModel(ModelBackend):
    """Calls a hosted model from Python workers, one client per task.

    ``client_factory()`` returns an object with ``complete(prompt) -> str``.
    ``concurrency`` partitions bound the number of simultaneous calls. ``attempts`` is
    a folder that all executors share, by default beside the ledger, where every call is
    kept: answers found there are not paid for again. A failed call gives no answer, so its
    document stays pending, and later batches take documents with fewer failures first.
    """

    client_factory: Callable[[], object]
    concurrency: int = 8
    attempts: str | None = None

    def beside(self, ledger_path: str) -> ModelBackend:
        return replace(self, attempts=self.attempts or f"{ledger_path.rstrip('/')}.calls")

    def failures(self, spark: SparkSession) -> DataFrame | None:
        return AttemptLog(self.attempts).failures(spark) if self.attempts else None

    def complete(self, batch: DataFrame, capped: bool = False) -> DataFrame:
        log = AttemptLog(self.attempts or new_run_dir(batch.sparkSession, "model_calls"))
        factory, run = self.client_factory, uuid.uuid4().hex
        paid = log.answers(batch.sparkSession)

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            client = factory()
            with log.task(run) as calls:
                for pdf in batches:
                    out = []
                    for name, prompt in zip(pdf["pdf_filename"], pdf["prompt"]):
                        answer = calls.once(name, lambda: client.complete(prompt))
                        if answer is not None:
                            out.append((name, answer))
                    yield pd.DataFrame(out, columns=["pdf_filename", "llm_raw_response"], dtype=object)

        # Dealt by name, a repeated task gets the same documents and finds the calls of the first one.
        asked = (batch.select("pdf_filename", "prompt").join(paid, "pdf_filename", "left_anti")
                 .repartition(self.concurrency, "pdf_filename")
                 .mapInPandas(call, "pdf_filename string, llm_raw_response string"))
        return asked.unionByName(paid.join(batch.select("pdf_filename"), "pdf_filename", "left_semi"))


# ---------------------------------------------------------------- ledger


def pending_names(catalog: DataFrame, ledger: DataFrame, backend: ModelBackend) -> DataFrame:
    """Catalog rows not yet in the ledger that the backend can answer.

    A left anti join, so a NULL name in the ledger does not hide every text.
    """
    return backend.answerable(
        catalog.join(ledger.select("pdf_filename"), "pdf_filename", "left_anti"))


def ledger_rows(batch: DataFrame, backend: ModelBackend, run_ts: dt.datetime,
                texts: DataFrame | None = None, cap: int = text.PROMPT_TEXT_CAP,
                capped: bool = False) -> DataFrame:
    """Send a batch of catalog rows to the backend and shape the ledger rows."""
    if backend.needs_prompt:
        if texts is None:
            raise ValueError("this backend needs the texts to build prompts")
        prompts = (texts.join(batch.select("pdf_filename"), "pdf_filename", "left_semi")
                   .select("pdf_filename", text.build_prompt("raw_text", cap).alias("prompt"))
                   .dropDuplicates(["pdf_filename"]))
        batch = batch.join(prompts, "pdf_filename", "inner")
    return (backend.answered(batch, capped)
            .select("pdf_filename",
                    F.col("file_date").alias("file_timestamp"),
                    "is_truncated",
                    jsonfields.clean_json("llm_raw_response").alias("clean_json"),
                    "llm_raw_response",
                    instant(run_ts).alias("_processed_at")))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The persisted ledger (empty before the first run)."""
    if path_exists(spark, ledger_path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def run_increment(spark: SparkSession, catalog: DataFrame, ledger_path: str,
                  backend: ModelBackend, run_ts: dt.datetime,
                  n: int | None = DEFAULT_BATCH_SIZE, texts: DataFrame | None = None,
                  cap: int = text.PROMPT_TEXT_CAP, run_id: str | None = None) -> DataFrame:
    """One extraction run: infer on up to ``n`` pending names and append them to the ledger.

    ``catalog`` is ``text_catalog`` of the text table. The batch is the ``n``
    pending names first by code point (all of them when ``n`` is None); names that
    the model failed on come after the others, so they never fill the batches.
    A rerun skips every name in the ledger.
    Each run writes its own folder below the ledger, so a failed run leaves no
    partial rows; a ``run_id`` that is already complete is not run again. Returns the rows this run added, read back from storage.
    """
    backend = backend.beside(ledger_path)

    def build() -> DataFrame:
        held, few = read_ledger(spark, ledger_path), n is not None
        pending = pending_names(catalog, held, backend)
        if not few and path_exists(spark, ledger_path):
            # Few names are new after the first run, so that only their answers need to be sorted.
            pending = materialize_once(pending)
            few = has_at_most(pending, BROADCAST_MAX_ROWS)
        failures, order = backend.failures(spark), ["pdf_filename"]
        if failures is not None:
            pending = pending.join(failures, "pdf_filename", "left").fillna(0, "failures")
            order = ["failures", "pdf_filename"]
        batch = pending if n is None else first_n_by(pending, order, n)
        return ledger_rows(batch, backend, run_ts, texts, cap, capped=few)

    run_path = f"{ledger_path.rstrip('/')}/{RUN_COLUMN}={run_id or uuid.uuid4().hex}"
    write_once(spark, run_path, build)
    return spark.read.schema(LEDGER_SCHEMA).parquet(run_path)


def ledger_in_plan(texts: DataFrame, backend: ModelBackend, run_ts: dt.datetime,
                   cap: int = text.PROMPT_TEXT_CAP) -> DataFrame:
    """The ledger a backfill from an empty ledger would hold, as a plan, without storing it.

    Files the backend cannot answer drop out of the inner join with its answers.
    """
    return ledger_rows(text_catalog(texts, cap), backend, run_ts, texts, cap)


class _Preloaded(ModelBackend):
    """Answers already attached to the candidate rows (column ``llm_raw_response``)."""

    needs_prompt = False

    def answered(self, batch: DataFrame, capped: bool = False) -> DataFrame:
        return batch


# Runs of a drain that take their names from one stored excerpt of the candidates.
RUNS_PER_EXCERPT = 100


def drain(spark: SparkSession, catalog: DataFrame, ledger_path: str, backend: ModelBackend,
          run_ts: dt.datetime, n: int = DEFAULT_BATCH_SIZE,
          texts: DataFrame | None = None) -> DataFrame:
    """Repeat the capped run until one adds nothing; one row per run: ``run, added, total``.

    Each run is its own job that stores its rows in the ledger before the next one starts, as the
    daily schedule runs it. Their number grows with the documents, so a run must cost next to nothing
    besides its batch. The candidates that the ledger lacks are stored once, range-partitioned and
    sorted by name; stored answers are attached to them in that single pass. Every pending name up to a
    batch's largest name is in that batch, so the next run only needs names above it. It finds
    them by their place in an excerpt: the next names in order, enough for ``RUNS_PER_EXCERPT`` runs. So a
    run sorts nothing and reads neither all candidates nor the growing ledger. The drain
    must be the ledger's only writer while it runs. Counts are observed while writing; only they
    reach the driver.
    """
    base = ledger_path.rstrip("/")
    held = read_ledger(spark, ledger_path).select("pdf_filename")
    total = held.count()
    candidates = pending_names(catalog, held, backend)
    runner = backend
    if isinstance(backend, StoredAnswers):
        candidates = backend.answered(candidates)
        runner = _Preloaded()
    candidates = publish_table(candidates.repartitionByRange("pdf_filename").sortWithinPartitions("pdf_filename"), f"{base}.candidates")

    results = []
    run, done, cursor = 0, 0, None
    while True:
        if run % RUNS_PER_EXCERPT == 0:
            above = candidates if cursor is None else candidates.where(F.col("pdf_filename") > F.lit(cursor))
            place = F.row_number().over(Window.orderBy("pdf_filename"))
            excerpt = publish_table(first_n_by(above, "pdf_filename", n * RUNS_PER_EXCERPT).withColumn("place", place),
                                    f"{base}.excerpts/{run:09d}")
            done = 0
        run += 1
        batch = excerpt.where((F.col("place") > done) & (F.col("place") <= done + n))
        seen = Observation(f"ledger_run_{run}")
        observed = ledger_rows(batch, runner, run_ts, texts, capped=True).observe(
            seen, F.count(F.lit(1)).alias("added"), F.max("pdf_filename").alias("last"))
        observed.write.mode("errorifexists").parquet(f"{base}/{RUN_COLUMN}={run:06d}-{uuid.uuid4().hex[:8]}")
        added = int(seen.get["added"])
        total += added
        results.append((run, added, total))
        if added == 0:
            break
        cursor = seen.get["last"]
        # With fewer answers than names, the next run begins after the last name that got one.
        done = done + n if added == n else excerpt.where(F.col("pdf_filename") == F.lit(cursor)).first()["place"]
    return spark.createDataFrame(results, "run int, added bigint, total bigint")
