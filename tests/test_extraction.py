"""The extraction ledger: draining laws, restarts, backends and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from labaudit.plans import evaluation, extraction, parsing
from labaudit.sources.tables import Tables

RUN_TS = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _made_up_documents(spark, n):
    """Made-up certificate texts and stored model answers for ``n`` files."""
    texts = spark.createDataFrame(
        [(f"cert_{i:04d}.pdf", T0, f"N° {1000 + i}/25 text") for i in range(n)],
        "pdf_filename string, file_date timestamp, raw_text string")
    answers = spark.createDataFrame(
        [(f"cert_{i:04d}.pdf", "lm-large", f'{{"certificate_id": "{1000 + i}/25"}}', T0)
         for i in range(n)]
        + [("cert_0000.pdf", "lm-large", '{"certificate_id": "9999/25"}', T0 + dt.timedelta(days=1))],
        "pdf_filename string, modelo string, llm_raw_response string, _processed_at timestamp")
    return texts, answers


def test_drain_250_documents(spark):
    texts, answers = _made_up_documents(spark, 250)
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    runs = extraction.drain(spark, extraction.text_catalog(texts), ledger,
                            extraction.StoredAnswers(answers), RUN_TS)
    assert [tuple(r) for r in runs.orderBy("run").collect()] == [
        (1, 100, 100), (2, 100, 200), (3, 50, 250), (4, 0, 250)]
    stored = extraction.read_ledger(spark, ledger)
    assert stored.count() == stored.select("pdf_filename").distinct().count() == 250
    # The earliest stored answer is the one replayed.
    first = stored.where(F.col("pdf_filename") == "cert_0000.pdf").first()
    assert first.clean_json == '{"certificate_id": "1000/25"}'


def test_rerun_adds_nothing(spark):
    texts, answers = _made_up_documents(spark, 30)
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    catalog = extraction.text_catalog(texts)
    backend = extraction.StoredAnswers(answers)
    built = extraction.run_increment(spark, catalog, ledger, backend, RUN_TS, None)
    assert built.count() == 30
    again = extraction.run_increment(spark, catalog, ledger, backend, RUN_TS, None)
    assert again.count() == 0
    assert extraction.read_ledger(spark, ledger).count() == 30


def test_increment_takes_first_names_by_code_point(spark):
    texts, answers = _made_up_documents(spark, 12)
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    added = extraction.run_increment(spark, extraction.text_catalog(texts), ledger,
                                     extraction.StoredAnswers(answers), RUN_TS, 5)
    assert sorted(r.pdf_filename for r in added.collect()) == [f"cert_{i:04d}.pdf" for i in range(5)]


def test_hosted_model_backend(spark):
    class EchoClient:
        """A made-up model client: answers with the certificate number found in the prompt."""

        def __init__(self, working: bool = False):
            self.working = working

        def complete(self, prompt: str) -> str:
            if "boom" in prompt and not self.working:
                raise RuntimeError("service unavailable")
            number = prompt.rsplit("N° ", 1)[1].split()[0]
            return f'Here you go: {{"certificate_id": "{number}"}}'

    texts = spark.createDataFrame(
        [("a.pdf", T0, "N° 1234/25 x"), ("b.pdf", T0, "boom N° 77/25 x"), ("c.pdf", T0, "N° 12/25 " + "y" * 20000)],
        "pdf_filename string, file_date timestamp, raw_text string")
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    rows = {r.pdf_filename: r for r in extraction.run_increment(
        spark, extraction.text_catalog(texts), ledger, extraction.HostedModel(EchoClient, 2),
        RUN_TS, None, texts=texts).collect()}
    assert rows["a.pdf"].clean_json == '{"certificate_id": "1234/25"}'
    assert set(rows) == {"a.pdf", "c.pdf"}
    assert rows["c.pdf"].is_truncated
    status = {r.pdf_filename: r.ai_status for r in parsing.parse_triage(
        extraction.read_ledger(spark, ledger)).collect()}
    assert status == {"a.pdf": "OK", "c.pdf": "ERR_INVALID_FORMAT"}
    # The document whose call failed is asked for again, and only that one.
    retried = extraction.run_increment(
        spark, extraction.text_catalog(texts), ledger, extraction.HostedModel(lambda: EchoClient(True), 2),
        RUN_TS, None, texts=texts).collect()
    assert [(r.pdf_filename, r.clean_json) for r in retried] == [("b.pdf", '{"certificate_id": "77/25"}')]


def test_pattern_backend_held_out_accuracy(spark, sf001):
    """The offline pattern backend reads the printed lines; it is scored on the hand labels."""
    t = Tables(spark, sf001)
    ledger = extraction.ledger_in_plan(t.textos_certificados,
                                       extraction.PatternExtractor(t.textos_certificados), RUN_TS)
    accepted = parsing.accepted_records(parsing.parse_triage(ledger))
    scores = {r.field: r.accuracy_pct for r in evaluation.accuracy_by_field(
        evaluation.extraction_accuracy(t.etiquetas_oro, accepted)).collect()}
    labelled = {r.field: r.labelled / r.labels * 100 for r in evaluation.accuracy_by_field(
        evaluation.extraction_accuracy(t.etiquetas_oro, accepted)).collect()}
    # Serials and temperatures are printed on every readable certificate.
    assert scores["serial"] >= 80.0
    assert scores["temperature"] >= 80.0
    assert scores["humidity"] <= labelled["humidity"]


def test_drain_skips_names_already_in_the_ledger(spark):
    texts, answers = _made_up_documents(spark, 130)
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    catalog = extraction.text_catalog(texts)
    backend = extraction.StoredAnswers(answers)
    # A ledger that already holds one late name and one early name.
    early_and_late = catalog.where(F.col("pdf_filename").isin("cert_0003.pdf", "cert_0120.pdf"))
    assert extraction.run_increment(spark, early_and_late, ledger, backend, RUN_TS, None).count() == 2
    runs = [tuple(r) for r in extraction.drain(spark, catalog, ledger, backend, RUN_TS).orderBy("run").collect()]
    assert runs == [(1, 100, 102), (2, 28, 130), (3, 0, 130)]
    stored = extraction.read_ledger(spark, ledger)
    assert stored.count() == stored.select("pdf_filename").distinct().count() == 130


def test_a_drain_run_handles_only_its_batch(spark, monkeypatch):
    texts, answers = _made_up_documents(spark, 130)
    ledger = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    plans, rows = [], extraction.ledger_rows

    def recorded(*args, **options):
        out = rows(*args, **options)
        plans.append(spark._jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "simple"))
        return out

    monkeypatch.setattr(extraction, "ledger_rows", recorded)
    monkeypatch.setattr(extraction, "RUNS_PER_EXCERPT", 2)
    runs = extraction.drain(spark, extraction.text_catalog(texts), ledger, extraction.StoredAnswers(answers), RUN_TS, n=30)
    assert [tuple(r) for r in runs.orderBy("run").collect()] == [(1, 30, 30), (2, 30, 60), (3, 30, 90), (4, 30, 120), (5, 10, 130), (6, 0, 130)]
    # No run sorts, joins or shuffles the names that are still pending.
    assert len(plans) == 6 and not any(node in plan for plan in plans for node in ("Sort", "Join", "Exchange", "TakeOrdered"))
    assert extraction.read_ledger(spark, ledger).select("pdf_filename").distinct().count() == 130
