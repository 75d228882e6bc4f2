"""Seeds, stored-table helpers, file landing and the daily run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from labaudit import jobs
from labaudit.sources import documents, seeds, sinks


def test_seed_scan_keeps_serials_as_text(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "golden.csv")
    with open(path, "w") as out:  # made-up labels for the test
        out.write("pdf_filename,true_order_id,true_serial_number,true_temperature,true_humidity\n"
                  "cert_1_25.pdf,0001,007123,23.5,\n"
                  "x.pdf,2,AB-9,,41\n")
    rows = {r.pdf_filename: r for r in seeds.seed_scan(spark, path, seeds.GOLDEN_LABELS_SCHEMA).collect()}
    assert rows["cert_1_25.pdf"].true_serial_number == "007123"
    assert rows["cert_1_25.pdf"].true_humidity is None
    assert rows["x.pdf"].true_temperature is None and rows["x.pdf"].true_humidity == 41.0


def test_seed_scan_dates(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "bands.csv")
    with open(path, "w") as out:
        out.write("valid_from,valid_to,min_temp_u,min_hum_u\n1900-01-01,2019-11-03,0.087,1.22\n")
    row = seeds.seed_scan(spark, path, seeds.UNCERTAINTY_BANDS_SCHEMA).first()
    assert (row.valid_from, row.valid_to) == (dt.date(1900, 1, 1), dt.date(2019, 11, 3))


def test_incremental_by_key_adds_only_new_keys(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="inc-"), "table")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert sinks.incremental_by_key(first, target, "k").count() == 2
    second = spark.createDataFrame([("b", 20), ("c", 3)], "k string, v int")
    added = sinks.incremental_by_key(second, target, "k").collect()
    assert [tuple(r) for r in added] == [("c", 3)]
    stored = {r.k: r.v for r in spark.read.parquet(target).collect()}
    assert stored == {"a": 1, "b": 2, "c": 3}


def test_publish_view(spark):
    sinks.publish_view(spark.createDataFrame([(1,)], "x int"), "labaudit_test_view")
    assert spark.sql("SELECT sum(x) FROM labaudit_test_view").first()[0] == 1


def test_land_new_files_copies_unknown_pdfs(spark):
    remote = tempfile.mkdtemp(prefix="remote-")
    store = tempfile.mkdtemp(prefix="store-")
    for name, data in (("a.pdf", b"%PDF a"), ("B.PDF", b"%PDF b"), ("c.txt", b"text"),
                       ("known.pdf", b"%PDF changed")):
        with open(os.path.join(remote, name), "wb") as out:
            out.write(data)
    known = spark.createDataFrame([("known.pdf",)], "pdf_filename string")
    landed = {r.pdf_filename: r.landed for r in
              documents.land_new_files(spark, remote, store, known).collect()}
    assert landed == {"a.pdf": True, "B.PDF": True}
    assert sorted(os.listdir(store)) == ["B.PDF", "a.pdf"]
    with open(os.path.join(store, "a.pdf"), "rb") as f:
        assert f.read() == b"%PDF a"
    catalog = {r.pdf_filename for r in documents.file_catalog_scan(spark, remote).collect()}
    assert catalog == {"a.pdf", "B.PDF", "known.pdf"}


def test_sync_keeps_every_name_and_opens_only_new_files(spark):
    remote, store, opened = (tempfile.mkdtemp(prefix=p) for p in ("remote-", "store-", "opened-"))
    texts = os.path.join(tempfile.mkdtemp(prefix="texts-"), "texts")
    # Made-up text-layer files; one is empty and one is not UTF-8.
    for name, data in (("_x.pdf", b"under"), (".y.pdf", b"dot"), ("a b+%20.pdf", b"odd name"),
                       ("empty.pdf", b""), ("bad.pdf", b"\xff\xfe")):
        with open(os.path.join(remote, name), "wb") as out:
            out.write(data)

    def reader(content):
        with open(os.path.join(opened, os.urandom(8).hex()), "w"):
            pass
        if not content:
            raise ValueError("empty file")
        return documents.plain_text_pages(content)

    added = {r.pdf_filename: r.raw_text for r in
             documents.sync_certificates(spark, remote, store, texts, reader).collect()}
    assert added.pop("bad.pdf").startswith("ERROR_PDF: ")
    assert added == {"_x.pdf": "under\n", ".y.pdf": "dot\n", "a b+%20.pdf": "odd name\n",
                     "empty.pdf": "ERROR_PDF: empty file"}
    assert len(os.listdir(opened)) == 5
    with open(os.path.join(remote, "late.pdf"), "wb") as out:
        out.write(b"late")
    again = documents.sync_certificates(spark, remote, store, texts, reader).collect()
    assert [(r.pdf_filename, r.raw_text) for r in again] == [("late.pdf", "late\n")]
    assert len(os.listdir(opened)) == 6
    assert documents.sync_certificates(spark, remote, store, texts, reader).count() == 0


def test_page_joining():
    assert documents.join_pages(["a", "", "b"]) == "a\nb\n"
    assert documents.join_pages([]) == ""

    def broken(_content):
        raise ValueError("EOF marker not found")

    assert documents.read_document_text(lambda: b"x", broken) == "ERROR_PDF: EOF marker not found"


def test_nightly_run(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    steps = {r.step: r.rows for r in jobs.nightly_transform_run(spark, root).collect()}
    assert list(steps) == ["snapshot_ingest", "order_milestones", "inference_ledger_increment",
                           "audit_certificates", "extraction_accuracy"]
    assert steps["inference_ledger_increment"] <= 100
    assert steps["order_milestones"] > 0 and steps["audit_certificates"] > 0


def test_nightly_run_continues_from_the_night_before(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run_dir = tempfile.mkdtemp(prefix="nightly-")
    brands = spark.read.parquet(f"{root}/marcas.parquet").drop("_ingested_at")
    nights = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in (10, 11)]
    # The second night finds the brands table empty.
    steps = [{r.step: r.rows for r in jobs.nightly_transform_run(
        spark, root, night, run_dir, {"marcas": lambda: brands.where(keep)}).collect()}
        for night, keep in zip(nights, ("true", "false"))]
    ledger = spark.read.parquet(f"{run_dir}/stg_pdf__extracted")
    added = [s["inference_ledger_increment"] for s in steps]
    assert added[0] > 0 and ledger.count() == sum(added) == ledger.select("pdf_filename").distinct().count()
    assert steps[1]["audit_certificates"] >= steps[0]["audit_certificates"] > 0
    loads = spark.read.parquet(f"{run_dir}/raw/ordenes").select("_ingested_at").distinct().count()
    assert loads == 2
    assert spark.read.parquet(f"{run_dir}/raw/marcas").select("_ingested_at").distinct().count() == 1


def test_sync_plan_edge_cases(spark):
    from labaudit.plans import files

    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    # Made-up listing of a file server and a store.
    listing = spark.createDataFrame([
        ("remoto", "/srv/certs/new.pdf", 10, t1),
        ("remoto", "/srv/certs/_tmp.pdf", 0, t1),          # zero bytes and "_": still a PDF
        ("remoto", "/srv/certs/UP.PDF", 5, t1),
        ("remoto", "/srv/certs/part.pdf.part", 5, t1),     # not a PDF
        ("remoto", "/srv/certs/known.pdf", 7, t1),         # changed, but already staged
        ("stage", "known.pdf", 7, t0),
        ("stage", "lost.pdf", 3, t0),                      # staged, text never inserted
    ], "origen string, ruta string, tamano_bytes bigint, modificado timestamp")
    texts = spark.createDataFrame([("known.pdf", t0, "text")],
                                  "pdf_filename string, file_date timestamp, raw_text string")
    got = {r.pdf_filename: (r.modified_at, r.needs_copy, r.needs_text)
           for r in files.certificate_file_sync(listing, texts).collect()}
    # Collected timestamps are naive UTC wall-clock values in the test session.
    n0, n1 = t0.replace(tzinfo=None), t1.replace(tzinfo=None)
    assert got == {"new.pdf": (n1, True, True), "_tmp.pdf": (n1, True, True),
                   "UP.PDF": (n1, True, True), "lost.pdf": (n0, False, True)}
    rejected = [r.base_name for r in files.rejected_remote_files(listing).collect()]
    assert rejected == ["part.pdf.part"]


def test_unreadable_and_truncated_texts(spark):
    from labaudit.plans import files

    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up stored texts, one of them inserted twice.
    texts = spark.createDataFrame([
        ("empty.pdf", t0, ""), ("spaces.pdf", t0, "   "),
        ("bad.pdf", t0, "ERROR_PDF: EOF marker not found"), ("bad.pdf", t0, "ERROR_PDF: EOF marker not found"),
        ("lower.pdf", t0, "error_pdf: not a marker"),
        ("cap.pdf", t0, "x" * 10000), ("long.pdf", t0, "ñ" * 10001),
    ], "pdf_filename string, file_date timestamp, raw_text string")
    unreadable = {r.pdf_filename: (r.reason, r.message) for r in files.unreadable_documents(texts).collect()}
    assert unreadable == {"empty.pdf": ("empty", None), "bad.pdf": ("read_error", "EOF marker not found")}
    truncated = [tuple(r) for r in files.truncated_documents(texts).collect()]
    assert truncated == [("long.pdf", 10001, 1)]
