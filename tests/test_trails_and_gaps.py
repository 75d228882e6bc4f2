"""Amendments, reissues, coverage, band gaps and ungrounded answers on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from labaudit import jobs
from labaudit.operators.dedup import changed_rows
from labaudit.plans import audit, evaluation, files, milestones, snapshots, staging
from labaudit.plans.extraction import StoredAnswers
from labaudit.plans.nightly import Nights
from labaudit.sources.tables import Tables

DAY = lambda n: dt.date(2026, 1, 1) + dt.timedelta(days=n)
LOAD = lambda n: dt.datetime(2026, 1, n, 3)


def test_amendments_list_each_changed_value_once(spark):
    rows = [(LOAD(1), 1, "a", 1, DAY(0)), (LOAD(1), 1, "a", 1, DAY(0)), (LOAD(1), 2, "x", None, None), (LOAD(1), 3, "gone", 1, None),
            (LOAD(2), 1, "A", None, DAY(1)), (LOAD(2), 2, "x", None, None),
            (LOAD(3), 1, "A", None, DAY(1)), (LOAD(3), 2, "x ", 0, None), (LOAD(3), 3, "back", 2, None)]
    log = spark.createDataFrame(rows, "_ingested_at timestamp_ntz, id bigint, name string, n int, due date")
    got = sorted(tuple(r)[1:] for r in snapshots.record_amendments(log, "t").collect())
    assert got == sorted([(1, "name", LOAD(2), "a", "A"), (1, "n", LOAD(2), "1", None), (1, "due", LOAD(2), "2026-01-01", "2026-01-02"),
                          (2, "name", LOAD(3), "x", "x "), (2, "n", LOAD(3), None, "0")])
    summary = {r.loaded_at: r.changed_ids for r in snapshots.snapshot_load_summary(log, "t").collect()}
    assert summary == {LOAD(n): len({g[0] for g in got if g[2] == LOAD(n)}) for n in (1, 2, 3)}
    assert snapshots.record_amendments(log.limit(0), "t").count() == 0


@pytest.mark.parametrize("spans", [[(0, 30), (5, 8), (33, 35), (34, 40), (41, 42), (50, 49), (45, 45)], [(0, 3), (4, 9)], [(3, 1)], []])
def test_gaps_are_the_days_that_no_band_covers(spark, spans):
    bands = spark.createDataFrame([(DAY(a), DAY(b)) for a, b in spans], "valid_from date, valid_to date")
    certificates = spark.createDataFrame([(DAY(43),), (DAY(43),), (DAY(2),), (None,)], "calibration_date date")
    valid = [(a, b) for a, b in spans if a <= b]
    covered = {d for a, b in valid for d in range(a, b + 1)}
    want = {}
    for d in sorted(set(range(min(covered, default=0), max(covered, default=-1))) - covered):
        first = max(c for c in covered if c < d) + 1
        want[DAY(d)] = (DAY(first), DAY(min(c for c in covered if c > d) - 1), 2 if d == 43 else 0)
    got = {r.day: (r.gap_from, r.gap_to, r.certificates) for r in audit.uncertainty_band_gaps(bands, certificates).collect()}
    assert got == want


def test_values_are_looked_up_in_what_the_model_saw(spark):
    text = "Serie AB-12 temp 23,5 hum 40 n 100" + " " * 9960 + "LATEEDGE"
    edge = text[:10000].split()[-1]
    answers = spark.createDataFrame([
        ("m", "a", '{"serial_number": " ab-12 ", "raw_temperature": 23.50, "raw_humidity": "41", "raw_hum_u": 1e2, "order_id": 7.10}'),
        ("m2", "a", f'{{"serial_number": "LATEEDGE", "certificate_id": "{edge}", "order_id": "  ", "raw_temp_u": null, "raw_hum_u": [9]}}'),
        ("m", "no text", '{"order_id": "1"}'), ("m", "a2", None)], "modelo string, pdf_filename string, clean_json string")
    texts = spark.createDataFrame([("a", text), ("a", text), ("a2", "")], "pdf_filename string, raw_text string")
    got = sorted(tuple(r) for r in evaluation.ungrounded_values(answers, texts).collect())
    assert got == [("m", "a", "order_id", "7.1"), ("m", "a", "raw_humidity", "41"), ("m2", "a", "serial_number", "LATEEDGE")]


def test_reissues_follow_their_original(spark):
    at = dt.datetime(2025, 1, 1)
    names = ["x_R10.PDF", "x_r2.pdf", "x.pdf", "x_rev.pdf", "x_r1234567890.pdf"]
    parsed = spark.createDataFrame([("7", n, at, "OK" if n != "x_r2.pdf" else "WARN_TRUNCATED") for n in names] + [(None, "y.pdf", at, "ERR")],
                                   "order_id string, pdf_filename string, file_timestamp timestamp, ai_status string")
    flags = ", ".join(f"{f} boolean" for f in audit.AUDIT_FLAGS)
    audited = spark.createDataFrame([("x_R10.PDF", *[True] * 8)], f"pdf_filename string, {flags}")
    got = [(r.pdf_filename, r.revision, r.is_date_synchronized) for r in audit.reissue_chain(parsed, audited).orderBy("position").collect()]
    assert got == [("x.pdf", 0, None), ("x_r1234567890.pdf", 0, None), ("x_rev.pdf", 0, None), ("x_r2.pdf", 2, None), ("x_R10.PDF", 10, True)]


def test_changed_lines_of_reissues(spark):
    at = dt.datetime(2025, 1, 1)
    parsed = spark.createDataFrame([(o, n, at, "OK") for o, n in [("7", "x.pdf"), ("7", "x_r1.pdf"), ("7", "x_r2.pdf"), ("8", "y.pdf"), (None, "z_r1.pdf")]],
                                   "order_id string, pdf_filename string, file_timestamp timestamp, ai_status string")
    texts = spark.createDataFrame([("x.pdf", "a\n b\t\r\n\nb\nTemp 20"), ("x_r1.pdf", "b\nTemp 21\na\nA"), ("x_r1.pdf", "b\nTemp 21\na\nA"),
                                   ("x_r2.pdf", ""), ("y.pdf", "a"), ("z_r1.pdf", "q")], "pdf_filename string, raw_text string")
    got = sorted(tuple(r) for r in audit.reissue_text_changes(parsed, texts).collect())
    first = [("x_r1.pdf", line, "x.pdf", old, new) for line, old, new in [("A", 0, 1), ("Temp 20", 1, 0), ("Temp 21", 0, 1), ("b", 2, 1)]]
    assert got == first + [("x_r2.pdf", line, "x_r1.pdf", 1, 0) for line in ("A", "Temp 21", "a", "b")]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_changed_lines_equal_a_count_per_file(spark, tables, request):
    folder = request.getfixturevalue(tables)
    texts = {r.pdf_filename: r.raw_text or "" for r in Tables(spark, folder).textos_certificados.collect()}
    lines = lambda name: Counter(line for line in (part.strip(" \t\r") for part in texts[name].split("\n")) if line)
    chain = {(r.order_id, r.position): r.pdf_filename for r in jobs.certificate_reissue_chain(spark, folder).collect()}
    want = set()
    for (order, position), name in chain.items():
        if position > 1:
            old, new = lines(chain[order, position - 1]), lines(name)
            want |= {(name, line, chain[order, position - 1], old[line], new[line]) for line in old | new if old[line] != new[line]}
    got = [tuple(r) for r in jobs.reissue_text_changes(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_coverage_names_the_first_missing_step(spark):
    listing = spark.createDataFrame([("remoto", "/a/new.pdf"), ("remoto", "/a/b/old.PDF"), ("remoto", "/a/skip.txt"), ("stage", "old.PDF"),
                                     ("stage", "lost.pdf"), ("remoto", "/a/new.pdf")], "origen string, ruta string").selectExpr("*", "timestamp '2025-01-01' modificado")
    texts = spark.createDataFrame([("old.PDF",), ("mute.pdf",), ("bad.pdf",), ("bad.pdf",)], "pdf_filename string")
    answered = spark.createDataFrame([("old.PDF", "OK", "1"), ("bad.pdf", "ERR", None)], "pdf_filename string, ai_status string, order_id string")
    got = {r.pdf_filename: r.stage for r in files.certificate_coverage(listing, texts, answered).collect()}
    assert got == {"new.pdf": "not_copied", "lost.pdf": "no_text", "mute.pdf": "not_answered", "bad.pdf": "rejected", "old.PDF": "audited"}


def test_conflicting_limits_take_the_largest_bounds(spark):
    limits = spark.createDataFrame([("t", "v0", 1.0, 9.0), ("t", "v0", 2.0, 8.0), ("t ", "v0", 0.0, 0.0), ("t", "v1", 0.0, 0.0)],
                                   "magnitude string, procedure_version string, lower_limit double, upper_limit double")
    assert [tuple(r) for r in audit.limit_conflicts(limits).collect()] == [("t", "v0", 2, 2.0, 9.0)]


def test_a_night_goes_on_where_it_broke_off(spark, sf001, tmp_path, monkeypatch):
    class CountedAnswers(StoredAnswers):
        asked = 0

        def complete(self, batch, capped=False):
            CountedAnswers.asked += 1
            return super().complete(batch, capped)

    # Two loads of each table and few orders are enough for two nights.
    t = Tables(spark, sf001)
    small = {n: t[n].where("_ingested_at < '2026-01-03'") for n in jobs.SNAPSHOT_TABLES}
    for name in ("textos_certificados", "respuestas_llm", "etiquetas_oro", "limites_ambientales", "bandas_incertidumbre"):
        small[name] = t[name]
    for name, rows in small.items():
        rows.write.parquet(f"{tmp_path}/in/{name}.parquet")
    run = lambda: jobs.consecutive_nightly_runs(spark, f"{tmp_path}/in", run_dir=f"{tmp_path}/out", backend=CountedAnswers(t.respuestas_llm))

    def breaks(*_):
        raise OSError("made-up fault")

    for step in ("milestones.order_milestones", "evaluation.extraction_accuracy", "audit.is_fully_compliant"):
        with monkeypatch.context() as patch:
            patch.setattr(f"labaudit.plans.nightly.{step}", breaks)
            with pytest.raises(OSError):
                run()
    assert CountedAnswers.asked == 1
    first, second = sorted(tuple(r) for r in run().collect())
    texts = t.textos_certificados.where("file_date < '2026-01-02'").join(t.respuestas_llm.where("modelo = 'lm-large'"), "pdf_filename")
    rows = small["ordenes"].where("_ingested_at < '2026-01-02'").count()
    assert first[1] == sum(small[n].where("_ingested_at < '2026-01-02'").count() for n in jobs.SNAPSHOT_TABLES) > rows
    assert first[2] == first[3] == texts.select("pdf_filename").distinct().count() and first[6] == 0
    assert second[3] == first[3] + second[2] and CountedAnswers.asked == 2
    assert sorted(tuple(r) for r in run().collect()) == [first, second] and CountedAnswers.asked == 2


def test_changed_rows_leave_out_what_the_log_holds(spark):
    schema = "_ingested_at timestamp_ntz, id bigint, a string, b int"
    log = spark.createDataFrame([(LOAD(1), 1, "same", None), (LOAD(1), 1, "same", None), (LOAD(1), 2, "back", 1), (LOAD(2), 2, "there", 1),
                                 (LOAD(1), 3, "gone", 1), (LOAD(1), 4, "x", None), (LOAD(1), None, "y", 1)], schema)
    load = spark.createDataFrame([(LOAD(3), 1, "same", None), (LOAD(3), 2, "back", 1), (LOAD(3), 2, "back", 1), (LOAD(3), 4, "x", 0),
                                  (LOAD(3), 5, None, None), (LOAD(3), None, "y", 1)], schema)
    got = {r.id: (r.a, r.b, r.before and tuple(r.before)) for r in changed_rows(load, log, "id", ["a", "b"]).collect()}
    assert got == {2: ("back", 1, ("there", 1)), 4: ("x", 0, ("x", None)), 5: (None, None, None)}


def test_a_night_computes_milestones_of_changed_orders_only(spark, tmp_path):
    schema = ("id bigint, id_orden bigint, id_estado bigint, id_usuario bigint, created_at string, motivo string, "
              "notificado int, notificado_cc int, _ingested_at timestamp_ntz")
    row = lambda load, i, order, state, user=7, day=1: (i, order, state, user, f"2025-01-{day:02d} 10:00:00", None, 0, 0, LOAD(load))
    still = [(i, 100 + i // 4, 1 + i % 4) for i in range(40, 80)]
    loads = {1: [(1, 1, 3), (2, 1, 8), (3, 2, 3), (4, 3, 1), (5, None, 1)],
             # A new row, another user, a row that moves away from order 2, and a deleted one.
             2: [(1, 1, 3, 9), (2, 1, 8), (3, 3, 3), (5, None, 1), (6, 4, 1)],
             # The row moves back, and an order gets a change after a night without any.
             3: [(1, 1, 3, 9), (2, 1, 8), (3, 2, 3), (5, None, 1, 7, 2), (6, 4, 1)]}
    runs = Nights(spark, f"{tmp_path}/out", None, None, None, None, None)
    touched, last = {1: 15, 2: 4, 3: 3}, None
    for n, rows in loads.items():
        night = dt.date(2026, 1, n)
        load = spark.createDataFrame([row(n, *r) for r in [*rows, (None, 4, 3), *still]], schema)
        runs.load(night, {"cambios_estados_ordenes": lambda: load})
        got = runs.milestones(night, last)
        want = milestones.order_milestones(staging.current_state_changes(runs.raw("cambios_estados_ordenes")))
        assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        assert spark.read.parquet(f"{tmp_path}/out/order_milestones/night={night}").count() == touched[n]
        last = night


def test_a_night_audits_only_certificates_that_something_changed_for(spark, tmp_path, monkeypatch):
    """Made-up orders, instruments and certificates; each audit equals one of everything that was loaded so far."""
    schemas = {
        "marcas": "id bigint, nombre string", "modelos": "id bigint, id_marca bigint, id_tipo_instrumento bigint, nombre string",
        "instrumentos_clientes": "id bigint, id_cliente bigint, id_modelo bigint, nro_serie string, id_interno_empresa string",
        "ordenes": "id bigint, id_instrumento_cliente bigint, remito_in bigint, remito_out bigint, id_ultimo_estado bigint, prioridad int, "
                   "calibracion_in_situ string, created_at string, fecha_ingreso string, fecha_calibracion string, fecha_aprobado string, "
                   "fecha_certificado string, fecha_entrega string, fechapactada date",
        "cambios_estados_ordenes": "id bigint, id_orden bigint, id_estado bigint, id_usuario bigint, created_at string, motivo string, "
                                   "notificado int, notificado_cc int"}
    day = "2025-01-01 10:00:00"
    rows = {"marcas": {1: ("A",), 2: ("B",)}, "modelos": {1: (1, 1, "m"), 2: (2, 1, "n")},
            "instrumentos_clientes": {i: (5, 1 + i % 2, f"s{i}", None) for i in range(1, 61)},
            "ordenes": {i: (i, 1, 1, 1, 0, "no", day, day, day, day, day, day, None) for i in range(1, 61)},
            "cambios_estados_ordenes": {2 * i + j: (i, 3 + 5 * j, 7 + j, day, None, 0, 0) for i in range(1, 61) for j in (0, 1)}}
    limits = lambda low: spark.createDataFrame([("temperature", "v00", low, 25.0)], "magnitude string, procedure_version string, lower_limit double, upper_limit double")
    bands = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2025, 12, 31), 0.1, 1.0)], "valid_from date, valid_to date, min_temp_u double, min_hum_u double")
    labels = spark.createDataFrame([], "pdf_filename string, true_order_id string, true_serial_number string, true_temperature double, true_humidity double")
    certificate = lambda i: (f"{i}.pdf", str(i), f"s{i}", dt.date(2025, 1, 1), 20.0, 0.2, 50.0, 2.0)
    certificates = ("pdf_filename string, order_id string, serial_number string, calibration_date date, nominal_temperature_c double, "
                    "temperature_uncertainty_c double, nominal_humidity_pct double, humidity_uncertainty_pct double")
    # Per night: changed rows (None: deleted), new certificates, and how many are audited.
    steps = [({}, [*range(1, 41), 99], 41),
             ({"ordenes": {3: (3, None, *rows["ordenes"][3][2:]), 4: None}}, [41], 2),
             ({"marcas": {2: ("B2",)}, "instrumentos_clientes": {2: (5, 1, "fixed", None)}}, [], 22),
             ({"cambios_estados_ordenes": {2 * 6 + 1: (7, 8, 7, day, None, 0, 0)}, "ordenes": {99: rows["ordenes"][2]}}, [50], 4),
             ({}, [], 0), ({}, [], 43)]
    audited, whole = [], audit.audit_certificates
    monkeypatch.setattr(audit, "audit_certificates", lambda accepted, *rest: audited.append(accepted.count()) or whole(accepted, *rest))
    last = None
    for n, (changes, new, count) in enumerate(steps, 1):
        night, rules = dt.date(2026, 1, n), limits(18.0 if n < len(steps) else 22.0)
        runs = Nights(spark, f"{tmp_path}/out", None, None, labels, rules, bands)
        for name, changed in changes.items():
            rows[name] |= changed
        runs.load(night, {name: lambda name=name: spark.createDataFrame(
            [(i, *row, LOAD(n)) for i, row in rows[name].items() if row], f"{schemas[name]}, _ingested_at timestamp_ntz") for name in rows})
        spark.createDataFrame([certificate(i) for i in new], certificates).write.parquet(f"{tmp_path}/out/certificates/night={night}")
        got = runs.audit(night, last)
        raw = runs.raw
        want = whole(runs.accepted(night, last), staging.current_orders(raw("ordenes")), staging.instrument_dimension(
            staging.current_customer_instruments(raw("instrumentos_clientes")), staging.current_models(raw("modelos")), staging.current_brands(raw("marcas"))),
            milestones.order_milestones(staging.current_state_changes(raw("cambios_estados_ordenes"))), rules, bands)
        assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
        assert audited.pop() == count
        last = night
