"""Calls to a paid model survive failed runs, and failing documents don't hold up the others.

Clients, texts and answers are made up for the tests. Each client notes its calls in a shared folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest

from labaudit.plans import extraction

NOON = dt.datetime(2026, 1, 10, 12, tzinfo=dt.timezone.utc)


def counted_client(folder: str, failing: str = "", deadly: str = ""):
    """A client for every prompt but those with ``failing`` in them; ``deadly`` ends the whole worker process."""
    class Client:
        def complete(self, prompt: str) -> str:
            name = prompt.rsplit("name:", 1)[1].split()[0]
            open(f"{folder}/{name}.{uuid.uuid4().hex}", "w").close()
            if deadly and deadly in prompt:
                os._exit(1)
            if failing and failing in prompt:
                raise RuntimeError("made-up refusal")
            return f'{{"certificate_id": "{name}"}}'

    return Client


@pytest.fixture
def setup(spark, tmp_path):
    texts = spark.createDataFrame(
        [(f"{i:03}.pdf", NOON, f"{'bad ' if i < 6 else ''}{'last ' if i == 59 else ''}name:{i:03} end") for i in range(60)],
        "pdf_filename string, file_date timestamp, raw_text string")
    (tmp_path / "calls").mkdir()
    calls = lambda: Counter(f.split(".")[0] for f in os.listdir(tmp_path / "calls"))

    def run(n, **client):
        model = extraction.HostedModel(counted_client(str(tmp_path / "calls"), **client), concurrency=1)
        rows = extraction.run_increment(spark, extraction.text_catalog(texts), f"{tmp_path}/ledger", model, NOON, n, texts=texts)
        return sorted(r.pdf_filename for r in rows.collect())

    return run, calls


def test_a_run_that_dies_half_way_pays_only_for_what_is_missing(setup):
    run, calls = setup
    with pytest.raises(Exception):
        run(None, deadly="last")
    before = calls()
    assert sum(before.values()) > 10
    assert len(run(None)) == 60
    # A killed worker loses at most the part it was working on.
    assert len(calls()) == 60 and sum(calls().values()) <= 60 + 10
    assert run(None) == [] and sum(calls().values()) <= 60 + 10


def test_failing_documents_do_not_fill_every_batch(setup):
    run, calls = setup
    assert run(6, failing="bad") == []
    assert run(6, failing="bad") == [f"{i:03}.pdf" for i in range(6, 12)]
    assert len(run(None, failing="bad")) == 48
    assert run(6) == [f"{i:03}.pdf" for i in range(6)]
    assert calls()["000"] == 3 and calls()["020"] == 1


def test_an_answer_is_not_paid_for_again_when_the_ledger_cannot_be_written(setup, tmp_path, monkeypatch):
    run, calls = setup
    # A made-up disk fault: the row for the last document cannot be built, after all calls were made.
    broken = lambda response: extraction.F.when(extraction.F.col("pdf_filename") == "059.pdf", extraction.F.raise_error(extraction.F.lit("full")))
    with monkeypatch.context() as patch:
        patch.setattr(extraction.jsonfields, "clean_json", broken)
        with pytest.raises(Exception):
            run(None)
    assert len(run(None)) == 60 and set(calls().values()) == {1}
