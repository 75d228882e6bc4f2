"""Physical plans: JVM-only jobs, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from labaudit import jobs

# Jobs that only build a plan (the others store tables or run streams when called).
PLAN_ONLY = [
    "current_brands", "current_models", "current_customer_instruments", "current_orders",
    "current_state_changes", "instrument_dimension", "pending_documents", "inference_batch_selection",
    "parse_triage_extractions", "review_queue", "triage_status_counts",
    "environmental_limits_resolution", "uncertainty_floor_lookup", "accuracy_by_field_model",
    "extraction_error_breakdown", "model_disagreements", "audit_failure_summary_by_brand",
    "compliance_rate_by_month", "customer_compliance_scorecard", "serial_mismatch_report",
    "calibration_date_mismatch_report", "monthly_certificate_volume_by_brand",
    "certificates_per_order", "certificates_without_order", "emitted_orders_without_certificate",
    "self_approval_by_user", "calibrator_approver_pairs", "turnaround_stats_by_priority",
    "turnaround_quantiles_approx", "stage_duration_anomalies", "state_sequence_anomalies",
    "user_daily_activity", "late_deliveries", "promised_date_compliance_by_priority",
    "open_orders_backlog", "instrument_calibration_intervals", "instruments_overdue",
    "approx_distinct_instruments_per_customer", "top_models_by_calibrations",
    "source_deleted_rows", "duplicate_snapshot_rows", "snapshot_load_summary",
    "backdated_state_changes", "source_freshness", "referential_integrity_report",
    "order_id_not_null_check", "order_id_unique_check", "pdf_file_catalog", "rejected_remote_files",
    "certificate_file_sync", "text_table_reconciliation", "unreadable_documents", "truncated_documents",
    "orders_without_state_log", "turnaround_by_brand", "record_amendments", "certificate_coverage",
    "certificate_reissue_chain", "ungrounded_extractions", "uncertainty_band_gaps", "limit_conflicts",
]


def plan_text(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_plan_stays_in_the_jvm(spark, sf001, name):
    plan = plan_text(spark, getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct"):
        assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(spark, jobs.pdf_file_catalog(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("tamano_bytes" not in s for s in schemas)
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", plan)
    assert any("EqualTo(origen,remoto)" in p for p in pushed)


def test_model_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(spark, jobs.parse_triage_extractions(spark, sf001))
    assert "EqualTo(modelo,lm-large)" in plan


def test_audit_joins_share_the_order_partitioning(spark, sf001):
    from labaudit.sources.tables import Tables
    df = jobs._audit(Tables(spark, sf001))
    plan = plan_text(spark, df)
    assert "CartesianProduct" not in plan
    # Orders, milestones and certificates meet on order_id without a second exchange of the
    # milestone side: the pivot's own partitioning is reused.
    assert plan.count("hashpartitioning(order_id") >= 2


@pytest.mark.parametrize("name", ["snapshot_load_summary", "record_amendments", "order_history_scd2"])
def test_large_logs_are_not_shuffled_by_load(spark, sf001, name):
    from labaudit.plans import snapshots
    from labaudit.sources.tables import Tables
    log = Tables(spark, sf001).ordenes
    # Without automatic broadcasts, small tables are planned like large ones.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(snapshots, name)(*[log, "ordenes"][:1 if name == "order_history_scd2" else 2])
        plan = plan_text(spark, df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(_ingested_at" not in plan and "hashpartitioning(_last_no" not in plan
