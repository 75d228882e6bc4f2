"""Orders recovered from texts, reliability of findings and the register, against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from labaudit import jobs
from labaudit.plans import audit, recovery
from labaudit.plans.evaluation import JUDGED_CHECKS
from labaudit.sources.tables import Tables


def _stands(text: str, part: str, end: int = 0) -> bool:
    """Plain search; ``end`` is the number of ASCII digits that must follow the part."""
    at = text.find(part)
    while at >= 0:
        stop = at + len(part) + end
        tail = text[at + len(part):stop]
        alone = not (at and text[at - 1].isalnum()) and not text[stop:stop + 1].isalnum()
        if alone and len(tail) == end and all("0" <= c <= "9" for c in tail):
            return True
        at = text.find(part, at + 1)
    return False


def _recovered(texts, known, orders, serials):
    out = {}
    for name, text in texts.items():
        if name in known:
            continue
        scores = {}
        for o in orders:
            serial = (serials.get(o.instrument_id) or "").strip(" \t\r\n").lower()
            scores[o.order_id] = (_stands(text, f"{o.order_id}/", 2) + bool(serial and _stands(text.lower(), serial))
                                  + bool(o.calibrated_at and _stands(text, o.calibrated_at.strftime("%d/%m/%Y"))))
        fits = {o: s for o, s in scores.items() if s >= 2}
        best = [o for o, s in fits.items() if s == max(fits.values())]
        out[name] = (len(fits), best[0] if len(best) == 1 else None)
    return out


def test_recovery_on_odd_texts(spark):
    noon = dt.datetime(2025, 3, 7, 12)
    orders = spark.createDataFrame([("7", "a", noon), ("12345", "b", noon), ("8", "c", noon), ("9", "d", None), ("10", "e", noon), ("11", None, noon)],
                                   "order_id string, instrument_id string, calibrated_at timestamp_ntz")
    instruments = spark.createDataFrame([("a", " AB-1.2\t"), ("b", r"x\E(1"), ("c", "--"), ("d", "ñ7"), ("e", " ")], "instrument_id string, serial_number string")
    texts = {  # made-up texts
        "number and date": "12345/25 of 07/03/2025", "serial and date": "S/N ab-1.2, 07/03/2025", "no letters": "-- 07/03/2025",
        "literal": r"12345/25 X\e(1", "dot is no wildcard": "ab-1x2 07/03/2025", "glued": "12345/251 A07/03/2025", "chain": "3/7/25 07/03/2025",
        "tie": "7/25 8/25 07/03/2025", "all three win": "7/25 8/25 ab-1.2 07/03/2025", "accent": "9/25 Ñ7", "empty": "", "known": "7/25 ab-1.2"}
    stored = spark.createDataFrame([*texts.items(), ("empty", ""), ("null", None)], "pdf_filename string, raw_text string")
    parsed = spark.createDataFrame([("known", "7"), ("tie", "404"), ("empty", None)], "pdf_filename string, order_id string")
    got = {r.pdf_filename: (r.candidates, r.order_id) for r in recovery.recover_orders(stored, parsed, orders, instruments).collect()}
    serials = {r.instrument_id: r.serial_number for r in instruments.collect()}
    assert got == _recovered({**texts, "null": ""}, {"known"}, orders.collect(), serials)
    assert got["serial and date"] == (1, "7") and got["literal"] == (1, "12345") and got["tie"][1] is None and got["all three win"][1] == "7"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_recovery_equals_comparing_all_orders(spark, tables, request):
    folder = request.getfixturevalue(tables)
    orders = jobs.current_orders(spark, folder).collect()
    serials = {r.instrument_id: r.serial_number for r in jobs.current_customer_instruments(spark, folder).collect()}
    ids = {o.order_id for o in orders}
    known = {r.pdf_filename for r in jobs.parse_triage_extractions(spark, folder).collect() if r.order_id in ids}
    texts = {r.pdf_filename: r.raw_text or "" for r in Tables(spark, folder).textos_certificados.collect()}
    got = {r.pdf_filename: (r.candidates, r.order_id) for r in jobs.certificate_order_recovery(spark, folder).collect()}
    assert got == _recovered(texts, known, orders, serials) and got


def test_findings_count_every_label_once(spark, sf001):
    got = {(r.modelo, r.check_name): r for r in jobs.audit_finding_reliability(spark, sf001).collect()}
    labels = Tables(spark, sf001).etiquetas_oro.collect()
    orders = {o.order_id: o.instrument_id for o in jobs.current_orders(spark, sf001).collect()}
    serials = {i.instrument_id: i.serial_number for i in jobs.instrument_dimension(spark, sf001).collect()}
    limits = {r.magnitude: (r.lower_limit, r.upper_limit) for r in jobs.environmental_limits_resolution(spark, sf001).collect()}
    flags = {r.pdf_filename: r for r in jobs.audit_certificates(spark, sf001).collect()}
    for check, column in JUDGED_CHECKS:
        want = Counter()
        for label in labels:
            value, row = label[column], flags.get(label.pdf_filename)
            if value is None:
                want["unlabelled"] += 1
            elif row is None:
                want["not_audited"] += 1
            else:
                if column == "true_serial_number":
                    truth = (serials.get(orders.get(label.true_order_id)) or "\0").strip(" ").lower() == value.strip(" ").lower()
                else:
                    low, high = limits["temperature" if column == "true_temperature" else "humidity"]
                    truth = low <= value <= high
                want[{(1, 1): "true_passes", (0, 0): "true_failures", (0, 1): "false_alarms", (1, 0): "missed_failures"}[row[check], truth]] += 1
        assert Counter({k: v for k, v in got["lm-large", check].asDict().items() if isinstance(v, int) and v}) == want
    assert len(got) == 9 and all(sum(v for v in r if isinstance(v, int)) == len(labels) for r in got.values())


def test_register_follows_the_audits_of_all_nights(spark, tmp_path):
    """Made-up audits of four nights; the register is continued night by night, and again without effect."""
    from labaudit.plans.nightly import Nights

    flags = ", ".join(f"{f} boolean" for f in audit.AUDIT_FLAGS)
    row = lambda name, date, note: (name, "7", None, note, date, *[True] * 5)
    nights = [dt.date(2026, 1, n) for n in (1, 2, 5, 6)]
    audits = [[row("a", False, True), row("b", True, None)], [row("a", False, False), row("b", False, False)],
              [row("a", True, True), row("b", None, False)], [row("a", False, True), row("b", False, False), row("c", False, False)]]
    runs = Nights(spark, str(tmp_path), *[None] * 5)
    failing = defaultdict(list)
    for i, (night, last, rows) in enumerate(zip(nights, [None, *nights], audits)):
        spark.createDataFrame(rows, f"pdf_filename string, order_id string, {flags}").write.parquet(f"{tmp_path}/audits/night={night}")
        runs.register(night, last)
        runs.register(night, last)
        for name, _, _, note, date, *_ in rows:
            for check, fails in (("has_missing_entry_note", note is True), ("is_date_synchronized", date is False)):
                if fails:
                    failing[name, check].append(i)
    want = {(*key, nights[i], next((nights[j] for j in range(i, 4) if j not in at), None), "7")
            for key, at in failing.items() for i in at if i - 1 not in at}
    got = [tuple(r) for r in runs.whole_register(nights).collect()]
    assert len(got) == len(want) and set(got) == want
