"""Milestones, the audit and their reports against values worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from labaudit.plans import audit, milestones, reports

T = lambda day, hour=0: dt.datetime(2025, 3, day, hour)
D = lambda day: dt.date(2025, 3, day)

# (order, state, user, time): order 1 is emitted and approved twice and has ties, 2 runs backwards, 3 has no users.
CHANGES = [
    ("1", "1", "9", T(1)), ("1", "1", "10", T(2)), ("1", "2", "5", T(3)), ("1", "3", "5", T(5)), ("1", "3", "6", T(5)),
    ("1", "4", "7", T(6)), ("1", "4", "8", T(7)), ("1", "8", "5", T(8)), ("1", "8", "5", T(9, 12)), ("1", "5", "7", T(10)), ("1", "7", "1", T(30)),
    ("2", "2", "5", T(4)), ("2", "3", "5", T(3)), ("2", "8", "6", T(2)), ("2", "4", "6", T(3)), ("2", "5", "6", T(2)),
    ("3", "3", None, T(1)), ("3", "4", None, T(2)), ("4", "6", "5", T(1)), ("4", "3", None, None),
]


@pytest.fixture(scope="module")
def pivot(spark):
    rows = [(str(100 + i), *r) for i, r in enumerate(CHANGES)]
    changes = spark.createDataFrame(rows, "state_change_id string, order_id string, state_id string, user_id string, changed_at timestamp_ntz")
    return milestones.order_milestones(changes).cache()


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(
        [("1", "i1", "High", None, False, T(5)), ("2", "i2", "High", None, True, T(3)), ("3", "i3", "Normal", "n", False, T(1))],
        "order_id string, instrument_id string, priority_level string, entry_note_id string, is_onsite_calibration boolean, calibrated_at timestamp_ntz")


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.createDataFrame([("i1", "S 1", "A", "m"), ("i2", "s2", "B", "m")],
                                 "instrument_id string, serial_number string, instrument_brand string, instrument_model string")


@pytest.fixture(scope="module")
def audited(spark, pivot, orders, dimension):
    certificates = spark.createDataFrame(
        [("a", "1", " s 1 ", D(5), 20.0, 0.1, 50.0, 1.0), ("b", "2", "S2", D(3), 25.0, 0.2, 70.0, 3.0),
         ("c", "2", "other", D(4), 25.1, None, None, 2.0), ("d", "99", None, None, 20.0, 0.5, 50.0, 5.0)],
        "pdf_filename string, order_id string, serial_number string, calibration_date date, nominal_temperature_c double,"
        "temperature_uncertainty_c double, nominal_humidity_pct double, humidity_uncertainty_pct double")
    limits = spark.createDataFrame([("temperature", 15.0, 25.0, "v00"), ("humidity", 30.0, 70.0, "v00"), ("humidity", 0.0, 99.0, "v01")],
                                   "magnitude string, lower_limit double, upper_limit double, procedure_version string")
    bands = spark.createDataFrame([(D(1), D(3), 0.2, 3.0), (D(4), D(4), 0.1, 2.5)],
                                  "valid_from date, valid_to date, min_temp_u double, min_hum_u double")
    return audit.audit_certificates(certificates, orders, dimension, pivot, limits, bands, carry=(
        "calibration_date", "instrument_id", "document_serial", "database_serial")).cache()


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_milestones(pivot):
    got = {r.order_id: r for r in pivot.collect()}
    one = got["1"]
    assert tuple(one)[1:8] == (T(1), T(3), T(5), T(7), T(9, 12), T(10), None)
    # The smallest id as text enters; of equal times the first change calibrates; the last one emits.
    assert tuple(one)[8:14] == ("10", "5", "5", "8", "5", "7")
    assert tuple(one)[14:] == (2.0, 2.0, 2.0, 2.5, 0.5, 5.0)
    assert got["4"].ts_canceled == T(1) and got["4"].ts_calibrated is None and got["4"].days_to_emit is None


def test_milestone_reports(pivot, orders, dimension, spark):
    assert rows(reports.self_approval_by_user(pivot)) == [("5", 2, 1, 0.5)]
    assert rows(reports.calibrator_approver_pairs(pivot)) == [("5", "5", 1), ("5", "6", 1)]
    assert rows(reports.stage_duration_anomalies(pivot)) == [("2", ["days_in_process", "days_to_approve", "days_certificate_delay"])]
    assert rows(reports.turnaround_stats_by_priority(pivot, orders)) == [
        ("High", 2, 0.5, 2.0, 5.0), ("Normal", 1, None, None, None), (None, 1, None, None, None)]
    assert rows(reports.turnaround_by_brand(pivot, orders, dimension)) == [("A", 1, 5.0, 5.0), ("B", 1, -1.0, -1.0)]
    accepted = spark.createDataFrame([("2",), ("2",), (None,)], "order_id string")
    assert rows(reports.emitted_orders_without_certificate(pivot, accepted)) == [("1", T(7)), ("3", T(2))]


def test_audit_flags(audited):
    got = {r.pdf_filename: tuple(r[f] for f in audit.AUDIT_FLAGS) for r in audited.collect()}
    assert got == {
        # duty, missing note, date, serial, temperature, humidity and both uncertainties
        "a": (False, True, True, True, True, True, None, None),
        "b": (True, False, True, True, True, True, True, True),
        "c": (True, False, False, False, False, False, False, False),
        "d": (None, False, False, False, True, True, None, None)}


def test_audit_reports(audited, spark):
    assert rows(reports.audit_failure_summary_by_brand(audited)) == [
        ("A", 1, 1, 1, 0, 0, 0, 0, 0, 0), ("B", 2, 0, 0, 1, 1, 1, 1, 1, 1), (None, 1, 0, 0, 1, 1, 0, 0, 0, 0)]
    assert rows(reports.compliance_rate_by_month(audited)) == [(None, 1, 0, 0.0), (D(1), 3, 1, 1 / 3)]
    owners = spark.createDataFrame([("i1", "c1"), ("i2", "c1")], "instrument_id string, customer_id string")
    assert rows(reports.customer_compliance_scorecard(audited, owners)) == [("c1", 3, 1, 1 / 3), (None, 1, 0, 0.0)]
    assert rows(reports.serial_mismatch_report(audited)) == [("c", "2", "other", "s2"), ("d", "99", None, None)]
    assert rows(reports.monthly_certificate_volume_by_brand(audited)) == [(None, None, 1), (D(1), "A", 1), (D(1), "B", 2)]
