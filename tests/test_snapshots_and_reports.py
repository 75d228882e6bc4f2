"""Snapshot-log jobs, audit edge cases and approximate reports on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

from labaudit import jobs
from labaudit.plans import audit, evaluation, reports, snapshots

D1, D2, D3, D4 = (dt.datetime(2026, 1, d, 3, 0, 0) for d in (1, 2, 3, 4))
ORDER_SCHEMA = ("id bigint, id_instrumento_cliente bigint, remito_in bigint, remito_out bigint, "
                "id_ultimo_estado bigint, prioridad int, calibracion_in_situ string, created_at string, "
                "fecha_ingreso string, fecha_calibracion string, fecha_aprobado string, "
                "fecha_certificado string, fecha_entrega string, fechapactada date, "
                "_ingested_at timestamp_ntz")


def _order(i, state, load, onsite="si"):
    return (i, 7, None, None, state, 3, onsite, "2025-12-30 10:00:00", None, None, None, None, None,
            dt.date(2026, 1, 5), load)


def test_history_versions(spark):
    rows = [_order(1, 1, D1), _order(1, 1, D2), _order(1, 2, D3), _order(1, 1, D4),  # returns to 1
            _order(2, 1, D1), _order(2, 1, D1),                                         # a copy, then gone
            _order(3, 1, D1), _order(3, 1, D3),                                         # absent on D2
            _order(4, 5, D2), _order(4, 5, D3), _order(4, 5, D4)]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = sorted((r.id, r.valid_from, r.valid_to, r.is_current, r.id_ultimo_estado)
                 for r in snapshots.order_history_scd2(df).collect())
    assert got == [
        (1, D1, D3, False, 1), (1, D3, D4, False, 2), (1, D4, None, True, 1),
        (2, D1, D2, False, 1),
        (3, D1, D2, False, 1), (3, D3, D4, False, 1),
        (4, D2, None, True, 5),
    ]


def test_load_summary(spark):
    rows = [_order(1, 1, D1), _order(2, 1, D1), _order(2, 1, D1),
            _order(1, 2, D2), _order(3, 1, D2)]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = sorted(tuple(r)[1:] for r in snapshots.snapshot_load_summary(df, "ordenes").collect())
    assert got == [(D1, 3, 2, 2, 0, 0), (D2, 2, 2, 1, 1, 1)]


def test_backdated_changes(spark):
    schema = ("id bigint, id_orden bigint, id_estado bigint, id_usuario bigint, created_at string, "
              "motivo string, notificado int, notificado_cc int, _ingested_at timestamp_ntz")
    rows = [
        (1, 10, 1, 5, "2025-12-31 23:00:00", None, 0, 0, D1),   # on time
        (2, 10, 2, 5, "2025-12-31 23:00:00", None, 0, 0, D3),   # missed D1 and D2
        (3, 10, 3, 5, "2026-01-02 04:00:00", None, 0, 0, D3),   # after D2's load time: none missed
        (4, 10, 4, 5, "2026-01-01 03:00:00", None, 0, 0, D2),   # exactly at D1: missed D1
        (5, 10, 5, 5, None, None, 0, 0, D3),                    # no time: left out
        (6, 10, 5, 5, "2025-06-01 00:00:00", None, 0, 0, D4),   # missed three loads
        (0, 11, 1, 1, "2026-01-04 05:00:00", None, 0, 0, D4),
    ]
    got = {r.id: r.missed_loads for r in snapshots.backdated_state_changes(
        spark.createDataFrame(rows, schema)).collect()}
    assert got == {2: 2, 4: 1, 6: 3}


def test_ingest_twice_appends_twice(spark, sf001):
    log = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw")
    first = {r.table: (r.status, r.rows) for r in jobs.snapshot_ingest(spark, sf001, D1, log).collect()}
    second = {r.table: (r.status, r.rows) for r in jobs.snapshot_ingest(spark, sf001, D2, log).collect()}
    assert first == second and all(s == "LOADED" for s, _ in first.values())
    stored = spark.read.parquet(f"{log}/ordenes")
    stamps = {r[0]: r[1] for r in stored.groupBy("_ingested_at").count().collect()}
    assert stamps == {D1: first["ordenes"][1], D2: first["ordenes"][1]}
    assert dict(stored.dtypes)["created_at"] == "string"


def test_empty_source_is_skipped(spark):
    empty = spark.createDataFrame([], "id bigint, nombre string")
    log = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw")
    got = snapshots.snapshot_ingest(spark, {"marcas": lambda: empty}, log, D1).collect()
    assert [tuple(r) for r in got] == [("marcas", "SKIPPED", 0)]


def test_ingest_text_datetimes_cut_fractions(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1, 10, 11, 12, 987000))],
                               "id bigint, ts timestamp_ntz")
    row = snapshots.ingest_normalize(df, D1).first()
    assert row.ts == "2026-01-01 10:11:12" and row._ingested_at == D1


def test_audit_keeps_certificate_without_order(spark):
    accepted = spark.createDataFrame(
        [("x.pdf", "5555", "SN", dt.date(2022, 10, 4), 20.0, 0.2, 30.0, None)],
        "pdf_filename string, order_id string, serial_number string, calibration_date date, "
        "nominal_temperature_c double, temperature_uncertainty_c double, "
        "nominal_humidity_pct double, humidity_uncertainty_pct double")
    orders = spark.createDataFrame([], "order_id string, instrument_id string, entry_note_id string, "
                                       "is_onsite_calibration boolean, calibrated_at timestamp_ntz")
    dim = spark.createDataFrame([], "instrument_id string, serial_number string, "
                                    "instrument_brand string, instrument_model string")
    ms = spark.createDataFrame([], "order_id string, user_calibrated string, user_approved string")
    limits = spark.createDataFrame([(1, "temperature", 18.0, 27.0, "v00"), (2, "humidity", 20.0, 50.0, "v00")],
                                   "magnitude_id int, magnitude string, lower_limit double, "
                                   "upper_limit double, procedure_version string")
    bands = spark.createDataFrame([(dt.date(2022, 9, 28), dt.date(2022, 10, 4), 0.202, 2.8),
                                   (dt.date(2022, 10, 5), dt.date(2025, 7, 25), 0.2, 2.8)],
                                  "valid_from date, valid_to date, min_temp_u double, min_hum_u double")
    row = audit.audit_certificates(accepted, orders, dim, ms, limits, bands).first()
    assert row.order_id == "5555" and row.instrument_brand is None
    assert row.is_duty_segregation_compliant is None
    assert (row.has_missing_entry_note, row.is_date_synchronized, row.is_serial_synchronized) == (
        False, False, False)
    assert (row.is_temp_within_limits, row.is_humidity_within_limits) == (True, True)
    # 0.2 is below the 0.202 floor in force on 2022-10-04; no humidity uncertainty is stated.
    assert (row.is_temp_uncertainty_valid, row.is_hum_uncertainty_valid) == (False, False)


def test_accuracy_keeps_rejected_label(spark):
    labels = spark.createDataFrame([("a.pdf", "1", "SN", 23.0, None), ("B.pdf", "2", "Q", 10.0, 40.0)],
                                   "pdf_filename string, true_order_id string, true_serial_number string, "
                                   "true_temperature double, true_humidity double")
    accepted = spark.createDataFrame([("a.pdf", "sn ", 23.1, None), ("b.pdf", "Q", 10.0, 40.0)],
                                     "pdf_filename string, serial_number string, "
                                     "nominal_temperature_c double, nominal_humidity_pct double")
    got = {r.pdf_filename: (r.is_serial_match, r.is_temperature_match, r.is_humidity_match)
           for r in evaluation.extraction_accuracy(labels, accepted).collect()}
    # File names compare exactly, so "B.pdf" finds no reading; NULL against NULL is a miss.
    assert got == {"a.pdf": (True, False, False), "B.pdf": (False, False, False)}


def test_quantiles_within_rank_bound(spark):
    rng = random.Random(11)
    values = [("High", rng.uniform(-2, 30)) for _ in range(3000)] + [(None, float(i)) for i in range(7)]
    ms = spark.createDataFrame([(str(i), v) for i, (_, v) in enumerate(values)],
                               "order_id string, days_certificate_delay double")
    orders = spark.createDataFrame([(str(i), p) for i, (p, _) in enumerate(values)],
                                   "order_id string, priority_level string")
    got = {r.priority_level: r for r in reports.turnaround_quantiles_approx(ms, orders).collect()}
    for level in ("High", None):
        group = sorted(v for p, v in values if p == level)
        n = len(group)
        row = got[level]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in group
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_instruments_error_bound(spark):
    rng = random.Random(5)
    # One customer sends most instruments; another has none known (NULL group).
    instruments = [(str(i), "2207" if i < 4000 else str(i % 50)) for i in range(6000)]
    orders = [(str(rng.randrange(6000)),) for _ in range(20000)] + [("99999",)]
    got = {r.customer_id: r.instruments for r in reports.approx_distinct_instruments_per_customer(
        spark.createDataFrame(orders, "instrument_id string"),
        spark.createDataFrame(instruments, "instrument_id string, customer_id string")).collect()}
    owner = dict(instruments)
    exact = {}
    for (i,) in orders:
        exact.setdefault(owner.get(i), set()).add(i)
    assert set(got) == set(exact)
    for c, ids in exact.items():
        assert abs(got[c] - len(ids)) <= 0.05 * len(ids) + 1


def test_limits_resolution_without_matching_rows(spark):
    limits = spark.createDataFrame(
        [(1, "temperature", 18.0, 27.0, "v00"), (1, "temperature", 17.5, 26.5, "v00"),
         (1, "Temperature", 10.0, 40.0, "v00"), (2, "humidity ", 0.0, 100.0, "v00")],
        "magnitude_id int, magnitude string, lower_limit double, upper_limit double, "
        "procedure_version string")
    got = {r.magnitude: (r.lower_limit, r.upper_limit) for r in audit.resolve_limits(limits).collect()}
    # Largest lower and largest upper bound, each on its own; names compare exactly.
    assert got == {"temperature": (18.0, 27.0), "humidity": (None, None)}
    none = {r.magnitude: (r.lower_limit, r.upper_limit)
            for r in audit.resolve_limits(limits, version="v09").collect()}
    assert none == {"temperature": (None, None), "humidity": (None, None)}
