"""Streaming jobs: results independent of arrival batching and order; restarts add nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from labaudit import jobs
from labaudit.streaming import milestones

from compare import spark_rows


def _split_table(spark, source_root, name, target_root, parts):
    """Write a table as a folder of files, one write per part, in the order given.

    Files are picked up in write order, so ``parts`` sets the arrival order.
    """
    df = spark.read.parquet(f"{source_root}/{name}.parquet")
    path = f"{target_root}/{name}.parquet"
    for condition in parts:
        df.where(condition).coalesce(1).write.mode("append").parquet(path)


def _copy_table(spark, source_root, name, target_root):
    spark.read.parquet(f"{source_root}/{name}.parquet").write.parquet(f"{target_root}/{name}.parquet")


def test_streaming_milestones_equal_batch_milestones(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-src-")
    loads = sorted(r[0] for r in spark.read.parquet(f"{sf001}/cambios_estados_ordenes.parquet")
                   .select("_ingested_at").distinct().collect())
    # Newest loads arrive first: the newest row per change id must still win.
    parts = [F.col("_ingested_at") == F.lit(t) for t in reversed(loads)]
    _split_table(spark, sf001, "cambios_estados_ordenes", root, parts)
    streamed = jobs.streaming_order_milestones(spark, root, max_files_per_trigger=2)
    batch = jobs.order_milestones(spark, sf001)
    assert streamed.columns == batch.columns
    assert spark_rows(streamed) == spark_rows(batch)


def test_stream_ledger_keeps_earliest_answer_whatever_the_order(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-src-")
    _copy_table(spark, sf001, "textos_certificados", root)
    # Later answers arrive first.
    cut = F.lit("2024-11-28 12:00:00").cast("timestamp")
    _split_table(spark, sf001, "respuestas_llm", root,
                 [F.col("_processed_at") >= cut, F.col("_processed_at") < cut])
    got = jobs.stream_inference_ledger(spark, root, max_files_per_trigger=1)
    want = jobs.stream_inference_ledger(spark, sf001)
    assert spark_rows(got) == spark_rows(want)


def test_new_documents_restart_adds_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-src-")
    _split_table(spark, sf001, "listado_archivos", root,
                 [F.col("tamano_bytes") % 3 == k for k in range(3)])
    run_dir = tempfile.mkdtemp(prefix="stream-run-")
    first = jobs.stream_new_documents(spark, root, max_files_per_trigger=1, run_dir=run_dir)
    n = first.count()
    again = jobs.stream_new_documents(spark, root, max_files_per_trigger=1, run_dir=run_dir)
    assert again.count() == n
    assert first.select("pdf_filename").distinct().count() == n
    whole = jobs.stream_new_documents(spark, sf001)
    assert spark_rows(whole) == spark_rows(first)


def test_new_documents_extract_their_text(spark):
    from labaudit.sources import documents
    from labaudit.sources.tables import stream_table
    from labaudit.streaming.documents import extract_new_texts, stream_new_documents

    store = tempfile.mkdtemp(prefix="store-")
    for name, text in (("a.pdf", "page one\fpage two"), ("B.PDF", "only")):
        with open(f"{store}/{name}", "w") as out:  # made-up text-layer files for the test
            out.write(text)
    root = tempfile.mkdtemp(prefix="listing-")
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame(
        [("remoto", "/srv/a.pdf", 10, t0), ("remoto", "/srv/B.PDF", 4, t0), ("remoto", "/srv/c.txt", 1, t0)],
        "origen string, ruta string, tamano_bytes bigint, modificado timestamp",
    ).write.parquet(f"{root}/listado_archivos.parquet")
    run = tempfile.mkdtemp(prefix="run-")
    new = stream_new_documents(stream_table(spark, root, "listado_archivos"), f"{run}/new",
                               f"{run}/ckpt", extract_new_texts(store, f"{run}/texts",
                                                                documents.plain_text_pages))
    assert sorted(r.pdf_filename for r in new.collect()) == ["B.PDF", "a.pdf"]
    texts = {r.pdf_filename: r.raw_text for r in spark.read.parquet(f"{run}/texts").collect()}
    assert texts == {"a.pdf": "page one\npage two\n", "B.PDF": "only\n"}


def test_milestones_follow_moved_edited_and_missing_changes(spark, tmp_path):
    """Made-up changes in many small batches: moves between orders, edits, late old rows, missing ids."""
    day = lambda n: f"2026-01-{n:02} 08:00:00"
    loads = [
        [(1, 10, 1, 5, day(1)), (2, 10, 3, 6, day(2)), (3, None, 1, 7, day(3)), (4, 30, 4, 1, day(4))],
        [(1, 10, 1, 5, day(1)), (2, 20, 3, 6, day(2)), (3, None, 1, 7, day(3)), (None, 10, 8, 9, day(5))],
        [(1, 10, 1, None, day(6)), (2, 10, 3, 6, day(2)), (4, 40, 4, 1, day(4))],
        [(4, 40, 4, 1, day(4)), (4, 40, 4, 1, day(4))],
    ]
    schema = ("id bigint, id_orden bigint, id_estado bigint, id_usuario bigint, created_at string, motivo string, "
              "notificado int, notificado_cc int, _ingested_at timestamp")
    for n in (1, 0, 2, 3):  # the second load arrives first
        stamp = dt.datetime(2026, 2, n + 1, tzinfo=dt.timezone.utc)
        rows = spark.createDataFrame([(*r, None, 0, 0, stamp) for r in loads[n]], schema)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/cambios_estados_ordenes.parquet")
        streamed = jobs.streaming_order_milestones(spark, f"{tmp_path}/in", 1, f"{tmp_path}/run")
        assert spark_rows(streamed) == spark_rows(jobs.order_milestones(spark, f"{tmp_path}/in"))
    assert {r.order_id for r in streamed.collect()} == {"10", "40", None}


class _CountedState:
    """Stands in for a processor's handle and states, and counts the calls."""

    def __init__(self):
        self.held, self.calls = {}, 0
        self.getValueState = self.getMapState = lambda *_: self

    def _called(self, result=None):
        self.calls += 1
        return result

    def get(self):
        return self._called(self.held.get("value"))

    def update(self, value):
        self.held["value"] = self._called(value)

    def updateValue(self, key, value):
        self.held[key] = self._called(value)

    def iterator(self):
        return self._called(iter(list(self.held.items())))


def test_neighbouring_changes_share_calls_to_the_state():
    """Made-up changes 0 to 99 of order 7, loaded twice; later one is edited and one moves to order 8."""
    columns = ["change_entry", "loaded", "order_entry", "order_id", "change_id", "state_id", "user_id", "created_at"]
    changes = [(0, load, 0, "7", str(i), "1", "5", None) for load in (1, 2) for i in range(100)]
    state = _CountedState()
    newest = milestones.NewestChange()
    newest.init(state)
    load = lambda rows: [tuple(m) for frame in newest.handleInputRows((0,), iter([pd.DataFrame(rows, columns=columns)]), None)
                         for m in frame.itertuples(index=False)]
    assert len(load(changes)) == 100 and state.calls <= 2
    assert load(changes) == []
    later = load([(0, 3, 0, "7", "1", "2", "5", None), (0, 3, 0, "8", "2", "1", "5", None), (0, 3, 0, "7", "3", "1", "5", None)])
    assert [(m[1], m[2], m[-1]) for m in later] == [("7", "1", True), ("7", "2", False), ("8", "2", True)]


def test_a_busy_order_passes_page_by_page(monkeypatch):
    """Made-up moves of one order in frames of four, with pages of four changes."""
    monkeypatch.setattr(milestones, "PAGE_SIZE", 4)
    state = _CountedState()
    orders = milestones.ChangesOfOrder()
    orders.init(state)

    def apply(*moves):
        frames = [pd.DataFrame([(0, order, str(i), "1", "5", None, present) for order, i, present in moves[k:k + 4]],
                               columns=milestones._MOVE_COLUMNS) for k in range(0, len(moves), 4)]
        passed = list(orders.handleInputRows((0,), iter(frames), None))
        assert all(len(frame) <= 4 for frame in passed)
        return sorted((m.order_id, m.change_id, m.present) for frame in passed for m in frame.itertuples())

    assert apply(*[("7", i, True) for i in range(10)], ("8", 50, True)) == sorted([("7", str(i), True) for i in range(10)] + [("8", "50", True)])
    assert apply(("8", 50, False)) == [("8", None, False)]
    assert apply(*[("7", i, False) for i in range(9)], ("7", 9, True), ("7", 11, True)) == [("7", "11", True), ("7", "9", True)]
