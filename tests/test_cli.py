"""The command-line runner lists the jobs and runs one into Parquet."""

from __future__ import annotations

import os
import tempfile

from labaudit.__main__ import job_names, main


def test_job_list_covers_the_jobs():
    names = job_names()
    assert "audit_certificates" in names and "nightly_transform_run" in names
    assert all(not n.startswith("_") for n in names)


def test_run_one_job_to_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "freshness")
    assert main(["source_freshness", sf001, "--out", out]) == 0
    rows = {r.table: r.status for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"ordenes", "cambios_estados_ordenes"}


def test_daily_increments_continue_one_ledger(spark, sf001):
    ledger = os.path.join(tempfile.mkdtemp(prefix="cli-"), "ledger")
    for day in ("2026-01-10", "2026-01-11T00:00:00+00:00"):
        assert main(["inference_ledger_increment", sf001, "--ledger", ledger, "--run-ts", day]) == 0
    stored = spark.read.parquet(ledger)
    assert stored.count() == stored.select("pdf_filename").distinct().count() == 200
    assert stored.select("_processed_at").distinct().count() == 2
