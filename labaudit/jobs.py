"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Every job reads the laboratory's tables under ``root`` (one Parquet dataset per
table), runs its plan and returns the result as a DataFrame. Jobs whose
purpose includes a stored table (milestones, ledger, audit, accuracy, history,
raw snapshot log) write it to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what was stored.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labaudit.functions import jsonfields, text
from labaudit.functions.decode import instant
from labaudit.operators.batching import first_n_by
from labaudit.operators.broadcast import materialize_once
from labaudit.plans import (
    audit,
    evaluation,
    extraction,
    files,
    nightly,
    parsing,
    quality,
    recovery,
    reports,
    snapshots,
    staging,
)
from labaudit.plans import milestones as milestones_plan
from labaudit.session import new_run_dir
from labaudit.sources.sinks import path_exists, publish_table
from labaudit.sources import documents
from labaudit.sources.tables import SNAPSHOT_TABLES, Tables, stream_table
from labaudit.streaming import documents as streaming_documents
from labaudit.streaming import ledger as streaming_ledger
from labaudit.streaming import milestones as streaming_milestones


# ---------------------------------------------------------------- staging


def current_brands(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot row per brand."""
    return staging.current_brands(Tables(spark, root).marcas)


def current_models(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot row per instrument model."""
    return staging.current_models(Tables(spark, root).modelos)


def current_customer_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot row per customer instrument."""
    return staging.current_customer_instruments(Tables(spark, root).instrumentos_clientes)


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot row per work order, typed and decoded."""
    return staging.current_orders(Tables(spark, root).ordenes)


def current_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot row per order state change, typed."""
    return staging.current_state_changes(Tables(spark, root).cambios_estados_ordenes)


def _instrument_dimension(t: Tables) -> DataFrame:
    return staging.instrument_dimension(
        staging.current_customer_instruments(t.instrumentos_clientes),
        staging.current_models(t.modelos),
        staging.current_brands(t.marcas),
    )


def instrument_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Customer instruments with brand and model names, without the lab's own."""
    return _instrument_dimension(Tables(spark, root))


# ---------------------------------------------------------------- milestones


def _milestones(t: Tables) -> DataFrame:
    return milestones_plan.order_milestones(
        staging.current_state_changes(t.cambios_estados_ordenes))


def order_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Pivot the state log into milestone times, users and durations; store it."""
    out = new_run_dir(spark, "order_milestones")
    return publish_table(_milestones(Tables(spark, root)), f"{out}/int_orders_pivoted")


# ---------------------------------------------------------------- extraction ledger

# Default clock of a daily run (every job that stamps rows takes it as a parameter).
DEFAULT_RUN_TS = dt.datetime(2026, 1, 10, 0, 0, 0, tzinfo=dt.timezone.utc)

# Stored answers made before this instant form the ledger of the pending report.
DEFAULT_LEDGER_CUTOFF = dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _production_backend(t: Tables) -> extraction.ModelBackend:
    """The production model, replayed from its stored answers."""
    return extraction.StoredAnswers(t.respuestas_llm, extraction.PRODUCTION_MODEL)


def _ledger(t: Tables, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The full ledger a backfill would store, as a plan."""
    return extraction.ledger_in_plan(t.textos_certificados, _production_backend(t), run_ts)


def _parsed(t: Tables, keep: tuple[str, ...] = ()) -> DataFrame:
    return parsing.parse_triage(_ledger(t), keep=keep)


def _accepted(t: Tables) -> DataFrame:
    return parsing.accepted_records(_parsed(t))


def pending_documents(spark: SparkSession, root: str,
                      cutoff: dt.datetime = DEFAULT_LEDGER_CUTOFF) -> DataFrame:
    """Stored texts with no production answer stored before ``cutoff``."""
    t = Tables(spark, root)
    ledger = (t.respuestas_llm
              .where((F.col("modelo") == F.lit(extraction.PRODUCTION_MODEL))
                     & (F.col("_processed_at") < instant(cutoff)))
              .select("pdf_filename"))
    catalog = extraction.text_catalog(t.textos_certificados)
    return (catalog.join(ledger, "pdf_filename", "left_anti")
                   .select("pdf_filename", "file_date"))


def inference_batch_selection(spark: SparkSession, root: str, n: int = extraction.DEFAULT_BATCH_SIZE,
                              cutoff: dt.datetime = DEFAULT_LEDGER_CUTOFF) -> DataFrame:
    """The pending names one capped run would send, first by code point."""
    t = Tables(spark, root)
    ledger = (t.respuestas_llm
              .where((F.col("modelo") == F.lit(extraction.PRODUCTION_MODEL))
                     & (F.col("_processed_at") < instant(cutoff)))
              .select("pdf_filename"))
    pending = extraction.text_catalog(t.textos_certificados).join(ledger, "pdf_filename", "left_anti")
    batch = first_n_by(pending, "pdf_filename", n)
    return batch.select(
        "pdf_filename",
        F.least(F.col("text_chars"), F.lit(text.PROMPT_TEXT_CAP)).cast("int").alias("prompt_chars"),
        "is_truncated")


def inference_ledger_increment(spark: SparkSession, root: str,
                               n: int = extraction.DEFAULT_BATCH_SIZE,
                               run_ts: dt.datetime = DEFAULT_RUN_TS,
                               ledger_path: str | None = None) -> DataFrame:
    """One daily run into the ledger at ``ledger_path`` (a new ledger when not given)."""
    t = Tables(spark, root)
    ledger_path = ledger_path or f"{new_run_dir(spark, 'ledger')}/stg_pdf__extracted"
    return extraction.run_increment(
        spark, extraction.text_catalog(t.textos_certificados), ledger_path,
        _production_backend(t), run_ts, n, texts=t.textos_certificados)


def inference_ledger_build(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                           ledger_path: str | None = None) -> DataFrame:
    """Backfill: every pending name in one run, no cap."""
    return inference_ledger_increment(spark, root, None, run_ts, ledger_path)


def ledger_drain_runs(spark: SparkSession, root: str, n: int = extraction.DEFAULT_BATCH_SIZE,
                      run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Capped runs from an empty ledger until nothing is pending: added and total per run."""
    t = Tables(spark, root)
    ledger_path = f"{new_run_dir(spark, 'drain')}/stg_pdf__extracted"
    return extraction.drain(spark, extraction.text_catalog(t.textos_certificados), ledger_path,
                            _production_backend(t), run_ts, n, texts=t.textos_certificados)


def llm_field_extraction(spark: SparkSession, root: str,
                         client_factory: Callable[[], object] = extraction.PatternClient,
                         run_ts: dt.datetime = DEFAULT_RUN_TS, run_dir: str | None = None) -> DataFrame:
    """Send every stored certificate text with the extraction prompt to a model; one raw answer each.

    ``client_factory`` makes the client of each task (see ``extraction.HostedModel``). Without one, a
    stand-in that looks for the printed lines in the prompt answers. Give the same ``run_dir`` again
    to go on where a run stopped.
    """
    t = Tables(spark, root)
    out = run_dir or new_run_dir(spark, "field_extraction")
    backend = extraction.HostedModel(client_factory)
    return extraction.run_increment(spark, extraction.text_catalog(t.textos_certificados), f"{out}/stg_pdf__extracted",
                                    backend, run_ts, n=None, texts=t.textos_certificados)


# ---------------------------------------------------------------- parsing


def parse_triage_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields and triage status per ledger answer."""
    return _parsed(Tables(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Rejected or truncated certificates with the raw answer, for manual review."""
    return parsing.review_queue(_parsed(Tables(spark, root), keep=("llm_raw_response",)))


def _parsed_by_model(t: Tables) -> DataFrame:
    """Each stored model's earliest answer per text, parsed; carries ``modelo``."""
    catalog = extraction.text_catalog(t.textos_certificados)
    answers = extraction.earliest_answers(t.respuestas_llm, None)
    ledger = catalog.join(answers, "pdf_filename", "inner").select(
        "pdf_filename", "modelo", F.col("file_date").alias("file_timestamp"), "is_truncated",
        jsonfields.clean_json("llm_raw_response").alias("clean_json"))
    return parsing.parse_triage(ledger, keep=("modelo",))


def triage_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Certificates per model and triage status."""
    return parsing.triage_status_counts(_parsed_by_model(Tables(spark, root)))


# ---------------------------------------------------------------- audit


def _audit(t: Tables) -> DataFrame:
    return audit.audit_certificates(
        _accepted(t),
        staging.current_orders(t.ordenes),
        _instrument_dimension(t),
        _milestones(t),
        t.limites_ambientales,
        t.bandas_incertidumbre,
    )


def audit_certificates(spark: SparkSession, root: str) -> DataFrame:
    """The compliance audit of every accepted certificate; stored."""
    out = new_run_dir(spark, "audit")
    return publish_table(_audit(Tables(spark, root)), f"{out}/fct_audit")


def environmental_limits_resolution(spark: SparkSession, root: str,
                                    version: str = audit.PROCEDURE_VERSION) -> DataFrame:
    """Allowed ambient range per magnitude for a procedure version."""
    return audit.resolve_limits(Tables(spark, root).limites_ambientales, version)


def uncertainty_floor_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Minimum uncertainties in force on each accepted certificate's calibration date."""
    t = Tables(spark, root)
    return audit.uncertainty_floor_lookup(_accepted(t), t.bandas_incertidumbre).select(
        "pdf_filename", "calibration_date", "min_temp_u", "min_hum_u")


# ---------------------------------------------------------------- evaluation


def _accuracy(t: Tables) -> DataFrame:
    return evaluation.extraction_accuracy(t.etiquetas_oro, _accepted(t))


def extraction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Production readings against the hand labels, one row per label; stored."""
    out = new_run_dir(spark, "accuracy")
    return publish_table(_accuracy(Tables(spark, root)), f"{out}/fct_ai_accuracy")


def accuracy_by_field_model(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per model and field against all labels."""
    t = Tables(spark, root)
    accepted = parsing.accepted_records(_parsed_by_model(t))
    return evaluation.accuracy_by_field_model(t.etiquetas_oro, accepted, t.respuestas_llm)


def extraction_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """The production model's misses by kind."""
    return evaluation.error_breakdown(_accuracy(Tables(spark, root)))


def model_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings of other models that differ from the production model's."""
    return evaluation.model_disagreements(_parsed_by_model(Tables(spark, root)),
                                          extraction.PRODUCTION_MODEL)


# ---------------------------------------------------------------- audit reports

# Default reference instants of the reports that take one.
DEFAULT_AS_OF = dt.datetime(2026, 1, 8, 0, 0, 0)
DEFAULT_NOW = dt.datetime(2026, 1, 10, 0, 0, 0)


def _audit_with(t: Tables, *carry: str) -> DataFrame:
    return audit.audit_certificates(
        _accepted(t), staging.current_orders(t.ordenes), _instrument_dimension(t),
        _milestones(t), t.limites_ambientales, t.bandas_incertidumbre, carry=carry)


def audit_failure_summary_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, audited certificates failing each check."""
    return reports.audit_failure_summary_by_brand(_audit_with(Tables(spark, root)))


def compliance_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of fully compliant certificates."""
    return reports.compliance_rate_by_month(_audit_with(Tables(spark, root), "calibration_date"))


def customer_compliance_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, audited and fully compliant certificates."""
    t = Tables(spark, root)
    # The instrument view feeds both the dimension and the owner lookup; build it once.
    instruments = materialize_once(staging.current_customer_instruments(t.instrumentos_clientes))
    audited = audit.audit_certificates(
        _accepted(t), staging.current_orders(t.ordenes),
        staging.instrument_dimension(instruments, staging.current_models(t.modelos),
                                     staging.current_brands(t.marcas)),
        _milestones(t), t.limites_ambientales, t.bandas_incertidumbre, carry=("instrument_id",))
    return reports.customer_compliance_scorecard(audited, instruments)


def serial_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Certificates whose printed serial differs from the order system's."""
    return reports.serial_mismatch_report(
        _audit_with(Tables(spark, root), "document_serial", "database_serial"))


def calibration_date_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Certificates whose printed date differs from the order's calibration date."""
    t = Tables(spark, root)
    return reports.calibration_date_mismatch_report(_accepted(t), staging.current_orders(t.ordenes))


def monthly_certificate_volume_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Accepted certificates per calibration month and brand."""
    return reports.monthly_certificate_volume_by_brand(
        _audit_with(Tables(spark, root), "calibration_date"))


def certificates_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Orders named by several accepted certificates."""
    return reports.certificates_per_order(_accepted(Tables(spark, root)))


def certificates_without_order(spark: SparkSession, root: str) -> DataFrame:
    """Accepted certificates naming no current order."""
    t = Tables(spark, root)
    return reports.certificates_without_order(_accepted(t), staging.current_orders(t.ordenes))


def emitted_orders_without_certificate(spark: SparkSession, root: str) -> DataFrame:
    """Orders emitted in the state log without an accepted certificate."""
    t = Tables(spark, root)
    return reports.emitted_orders_without_certificate(_milestones(t), _accepted(t))


# ---------------------------------------------------------------- milestone reports


def self_approval_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per calibrating user, orders they also approved."""
    return reports.self_approval_by_user(_milestones(Tables(spark, root)))


def calibrator_approver_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Order counts per calibrator and approver."""
    return reports.calibrator_approver_pairs(_milestones(Tables(spark, root)))


def turnaround_stats_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Mean and worst turnaround per priority."""
    t = Tables(spark, root)
    return reports.turnaround_stats_by_priority(_milestones(t), staging.current_orders(t.ordenes))


def turnaround_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate certificate-delay percentiles per priority."""
    t = Tables(spark, root)
    return reports.turnaround_quantiles_approx(_milestones(t), staging.current_orders(t.ordenes))


def stage_duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose milestones run backwards in time."""
    return reports.stage_duration_anomalies(_milestones(Tables(spark, root)))


def state_sequence_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders with unusual state paths."""
    t = Tables(spark, root)
    return reports.state_sequence_anomalies(staging.current_state_changes(t.cambios_estados_ordenes))


def user_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """State changes per user and day."""
    t = Tables(spark, root)
    return reports.user_daily_activity(staging.current_state_changes(t.cambios_estados_ordenes))


# ---------------------------------------------------------------- order reports


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered after the promised date."""
    return reports.late_deliveries(staging.current_orders(Tables(spark, root).ordenes))


def promised_date_compliance_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """On-time delivery rate per priority."""
    return reports.promised_date_compliance_by_priority(
        staging.current_orders(Tables(spark, root).ordenes))


def open_orders_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Undelivered orders per current state."""
    return reports.open_orders_backlog(staging.current_orders(Tables(spark, root).ordenes))


def instrument_calibration_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Time between consecutive calibrations of each instrument."""
    return reports.instrument_calibration_intervals(
        staging.current_orders(Tables(spark, root).ordenes))


def instruments_overdue(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Instruments last calibrated more than a year before ``as_of``."""
    t = Tables(spark, root)
    return reports.instruments_overdue(
        staging.current_orders(t.ordenes),
        staging.current_customer_instruments(t.instrumentos_clientes), as_of)


def approx_distinct_instruments_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct instruments sent per customer."""
    t = Tables(spark, root)
    return reports.approx_distinct_instruments_per_customer(
        staging.current_orders(t.ordenes),
        staging.current_customer_instruments(t.instrumentos_clientes))


def top_models_by_calibrations(spark: SparkSession, root: str) -> DataFrame:
    """The twenty brand and model combinations with the most calibrated orders."""
    t = Tables(spark, root)
    return reports.top_models_by_calibrations(staging.current_orders(t.ordenes),
                                              _instrument_dimension(t))


def duplicate_instrument_groups(spark: SparkSession, root: str) -> DataFrame:
    """Instruments registered more than once, grouped transitively."""
    t = Tables(spark, root)
    return reports.duplicate_instrument_groups(
        staging.current_customer_instruments(t.instrumentos_clientes))


# ---------------------------------------------------------------- snapshot log


def snapshot_ingest(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_NOW,
                    log_root: str | None = None,
                    sources: dict[str, Callable[[], DataFrame]] | None = None) -> DataFrame:
    """Load the five operational tables into the raw snapshot log; rows per table.

    ``sources`` reads each table, for example with ``snapshots.jdbc_snapshot_scan``. Tables
    that it lacks are read from the newest load of their stored snapshots.
    """
    t = Tables(spark, root)
    log_root = log_root or f"{new_run_dir(spark, 'raw')}/raw"
    stored = {name: (lambda name=name: snapshots.latest_load(t[name])) for name in SNAPSHOT_TABLES}
    return snapshots.snapshot_ingest(spark, stored | (sources or {}), log_root, run_ts)


def order_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each work order with validity intervals; stored."""
    out = new_run_dir(spark, "history")
    history = snapshots.order_history_scd2(Tables(spark, root).ordenes)
    return publish_table(history, f"{out}/order_history")


def _per_snapshot_table(t: Tables, build) -> DataFrame:
    parts = [build(t[name], name) for name in SNAPSHOT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_deleted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ids missing from the newest load of each snapshot table."""
    return _per_snapshot_table(Tables(spark, root), snapshots.source_deleted_rows)


def duplicate_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ids loaded more than once within one load."""
    return _per_snapshot_table(Tables(spark, root), snapshots.duplicate_snapshot_rows)


def snapshot_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per table and load: rows, ids, new, dropped and changed ids."""
    return _per_snapshot_table(Tables(spark, root), snapshots.snapshot_load_summary)


def backdated_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """State changes that first appeared in a later load than their time allows."""
    return snapshots.backdated_state_changes(Tables(spark, root).cambios_estados_ordenes)


def source_freshness(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Age and status of the newest order and state-change loads."""
    t = Tables(spark, root)
    return snapshots.source_freshness(
        {"ordenes": t.ordenes, "cambios_estados_ordenes": t.cambios_estados_ordenes}, now)


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references between the current rows of the snapshot tables."""
    t = Tables(spark, root)
    # Orders, instruments and models are both referring and referred to; each
    # current view is built once and read by both checks.
    orders = materialize_once(staging.current_orders(t.ordenes).select("order_id", "instrument_id"))
    instruments = materialize_once(staging.current_customer_instruments(t.instrumentos_clientes)
                                   .select("instrument_id", "model_id"))
    models = materialize_once(staging.current_models(t.modelos).select("model_id", "brand_id"))
    brands = staging.current_brands(t.marcas)
    changes = staging.current_state_changes(t.cambios_estados_ordenes)
    checks = [
        ("ordenes.id_instrumento_cliente", orders, "instrument_id", instruments, "instrument_id"),
        ("instrumentos_clientes.id_modelo", instruments, "model_id", models, "model_id"),
        ("modelos.id_marca", models, "brand_id", brands, "brand_id"),
        ("cambios_estados_ordenes.id_orden", changes, "order_id", orders, "order_id"),
    ]
    parts = []
    for name, child, ref, parent, key in checks:
        refs = child.select(F.col(ref).alias("_ref")).where(F.col("_ref").isNotNull())
        hit = parent.select(F.col(key).alias("_ref"), F.lit(True).alias("_hit")).distinct()
        parts.append(refs.join(hit, "_ref", "left").agg(
            F.count(F.lit(1)).alias("references"),
            F.count_if(F.col("_hit").isNull()).alias("orphans"))
            .select(F.lit(name).alias("reference"), "references", "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- data tests


def order_id_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows with a missing id."""
    return quality.check_not_null(Tables(spark, root).ordenes, "id")


def order_id_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Order ids repeated within one load."""
    return quality.check_unique(Tables(spark, root).ordenes, ["id", "_ingested_at"])


# ---------------------------------------------------------------- files


def pdf_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Remote certificate PDFs with their modification time."""
    return files.pdf_file_catalog(Tables(spark, root).listado_archivos)


def rejected_remote_files(spark: SparkSession, root: str) -> DataFrame:
    """Remote files skipped because they are not PDFs."""
    return files.rejected_remote_files(Tables(spark, root).listado_archivos)


def certificate_file_sync(spark: SparkSession, root: str) -> DataFrame:
    """Files to copy from the server, and stored files still lacking text."""
    t = Tables(spark, root)
    return files.certificate_file_sync(t.listado_archivos, t.textos_certificados)


def text_table_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Staged files without text, duplicated texts, texts without a staged file."""
    t = Tables(spark, root)
    return files.text_table_reconciliation(t.listado_archivos, t.textos_certificados)


def unreadable_documents(spark: SparkSession, root: str) -> DataFrame:
    """Files whose text is empty or a read error."""
    return files.unreadable_documents(Tables(spark, root).textos_certificados)


def truncated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Texts longer than the prompt cap."""
    return files.truncated_documents(Tables(spark, root).textos_certificados)


# ---------------------------------------------------------------- streams


def stream_new_documents(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                         run_dir: str | None = None, store: str | None = None,
                         reader: documents.PageReader = documents.pypdf_pages) -> DataFrame:
    """Process each remote certificate PDF of the streamed file listing once.

    With ``store``, the folder that holds the files, their texts are appended to ``texts`` in ``run_dir``.
    """
    out = run_dir or new_run_dir(spark, "new_documents")
    listing = stream_table(spark, root, "listado_archivos", max_files_per_trigger)
    return streaming_documents.stream_new_documents(
        listing, f"{out}/new_files", f"{out}/_checkpoint",
        store and streaming_documents.extract_new_texts(store, f"{out}/texts", reader))


def stream_inference_ledger(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                            run_dir: str | None = None) -> DataFrame:
    """Stream stored production answers into the ledger, earliest answer per file."""
    out = run_dir or new_run_dir(spark, "stream_ledger")
    t = Tables(spark, root)
    answers = stream_table(spark, root, "respuestas_llm", max_files_per_trigger)
    return streaming_ledger.stream_inference_ledger(
        answers, t.textos_certificados, f"{out}/ledger", f"{out}/_checkpoint")


def streaming_order_milestones(spark: SparkSession, root: str,
                               max_files_per_trigger: int | None = None,
                               run_dir: str | None = None) -> DataFrame:
    """Keep order milestones current as state-change snapshot rows stream in."""
    out = run_dir or new_run_dir(spark, "stream_milestones")
    changes = stream_table(spark, root, "cambios_estados_ordenes", max_files_per_trigger)
    return streaming_milestones.streaming_order_milestones(
        changes, f"{out}/milestones", f"{out}/_checkpoint")


# ---------------------------------------------------------------- documents


def document_text_extraction(spark: SparkSession, store: str, text_table: str,
                             reader: documents.PageReader = documents.pypdf_pages) -> DataFrame:
    """Extract the text of every stored certificate file lacking one into the text table.

    ``store`` is the folder of stored PDFs, ``text_table`` the text table's
    location. Returns the rows this run appended.
    """
    return documents.text_table_append(spark, store, text_table, reader)


# ---------------------------------------------------------------- nightly run


def nightly_transform_run(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                          run_dir: str | None = None,
                          sources: dict[str, Callable[[], DataFrame]] | None = None,
                          backend: extraction.ModelBackend | None = None) -> DataFrame:
    """The daily entry point: load snapshots, then rebuild every model in dependency order.

    Give the same ``run_dir`` every night: the loads and the ledger in it grow, so each
    run sends the next documents to the model. Without it a run starts a new folder.
    ``sources`` reads the operational tables (see ``snapshot_ingest``); ``backend`` is the
    model, by default the stored production answers.

    The raw snapshot log is the tables under ``root`` plus all loads in ``run_dir``.
    Stops before the transformations when a load fails; an empty source is skipped. Stored
    tables: milestones, the ledger (one capped increment), the audit and the
    accuracy facts. Returns one row per step with its row count and location.
    """
    out = run_dir or new_run_dir(spark, "nightly")
    t = Tables(spark, root)
    loads = snapshot_ingest(spark, root, run_ts, log_root=f"{out}/raw", sources=sources)
    failed = [r["table"] for r in loads.where(F.col("status") == snapshots.STATUS_FAILED).collect()]
    steps = [("snapshot_ingest", int(loads.agg(F.sum("rows")).first()[0] or 0), f"{out}/raw")]
    if failed:
        raise RuntimeError(f"loading {', '.join(failed)} failed (causes are in the log); transformations skipped")

    def raw(name: str) -> DataFrame:
        loaded = f"{out}/raw/{name}"
        if not path_exists(spark, loaded):
            return t[name]
        return t[name].unionByName(spark.read.schema(t[name].schema).parquet(loaded))

    orders = staging.current_orders(raw("ordenes"))
    dim = staging.instrument_dimension(
        staging.current_customer_instruments(raw("instrumentos_clientes")),
        staging.current_models(raw("modelos")), staging.current_brands(raw("marcas")))
    ms = publish_table(
        milestones_plan.order_milestones(staging.current_state_changes(raw("cambios_estados_ordenes"))),
        f"{out}/int_orders_pivoted")
    steps.append(("order_milestones", ms.count(), f"{out}/int_orders_pivoted"))

    ledger_path = f"{out}/stg_pdf__extracted"
    added = extraction.run_increment(
        spark, extraction.text_catalog(t.textos_certificados), ledger_path,
        backend or _production_backend(t), run_ts, extraction.DEFAULT_BATCH_SIZE, texts=t.textos_certificados)
    steps.append(("inference_ledger_increment", added.count(), ledger_path))

    parsed = parsing.parse_triage(extraction.read_ledger(spark, ledger_path))
    accepted = parsing.accepted_records(parsed)
    fct_audit = publish_table(
        audit.audit_certificates(accepted, orders, dim, ms, t.limites_ambientales, t.bandas_incertidumbre),
        f"{out}/fct_audit")
    steps.append(("audit_certificates", fct_audit.count(), f"{out}/fct_audit"))
    fct_accuracy = publish_table(evaluation.extraction_accuracy(t.etiquetas_oro, accepted),
                                 f"{out}/fct_ai_accuracy")
    steps.append(("extraction_accuracy", fct_accuracy.count(), f"{out}/fct_ai_accuracy"))
    return spark.createDataFrame(steps, "step string, rows bigint, location string")


def _run_nights(spark: SparkSession, root: str, model: str, run_dir: str | None, backend: extraction.ModelBackend | None,
                register: bool = False) -> tuple[nightly.Nights, list[dt.date]]:
    """Run every night that has a load; its stores and the nights in order."""
    t = Tables(spark, root)
    day = F.to_date(snapshots.STAMP)
    path = F.col("_metadata.file_path")
    days = [t[name].select(F.lit(name).alias("name"), day.alias("night"), path.alias("file")).distinct() for name in SNAPSHOT_TABLES]
    # Loads are appended, so most files hold few nights; a night reads only its own.
    held = defaultdict(list)
    for r in reduce(DataFrame.union, days).collect():
        held[r["name"], r["night"]].append(r["file"])
    nights = sorted({night for _, night in held})
    runs = nightly.Nights(spark, run_dir or new_run_dir(spark, "nights"), t.textos_certificados,
                          backend or extraction.StoredAnswers(t.respuestas_llm, model),
                          t.etiquetas_oro, t.limites_ambientales, t.bandas_incertidumbre)
    for night, last in zip(nights, [None, *nights]):
        runs.run(night, {name: (lambda name=name: t[name].where(path.isin(held[name, night]) & (day == F.lit(night))))
                         for name in SNAPSHOT_TABLES}, last)
        if register:
            runs.register(night, last)
    return runs, nights


def consecutive_nightly_runs(spark: SparkSession, root: str, model: str = extraction.PRODUCTION_MODEL,
                             run_dir: str | None = None, backend: extraction.ModelBackend | None = None) -> DataFrame:
    """Run the nightly job for every date with a load, each on the stores of the last; one report row per night.

    Give the same ``run_dir`` again to go on where a run broke off, or when new loads have come in.
    ``backend`` is the model, by default the stored answers of ``model``.
    """
    runs, nights = _run_nights(spark, root, model, run_dir, backend)
    if not nights:
        return spark.createDataFrame([], nightly.REPORT)
    return spark.read.schema(nightly.REPORT).parquet(*[f"{runs.folder}/reports/night={night}" for night in nights])


def nonconformity_register(spark: SparkSession, root: str, model: str = extraction.PRODUCTION_MODEL,
                           run_dir: str | None = None, backend: extraction.ModelBackend | None = None) -> DataFrame:
    """When each failed check of a certificate first appeared in the nightly audits, and when it was put right.

    Arguments are those of ``consecutive_nightly_runs``, whose nights it runs or goes on with.
    """
    runs, nights = _run_nights(spark, root, model, run_dir, backend, register=True)
    return runs.whole_register(nights) if nights else spark.createDataFrame([], nightly.REGISTER)


# ---------------------------------------------------------------- further reports


def record_amendments(spark: SparkSession, root: str) -> DataFrame:
    """Every value of the five operational tables that changed between two loads, old and new."""
    return _per_snapshot_table(Tables(spark, root), snapshots.record_amendments)


def certificate_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How far each certificate file got between the issuing server and the audit."""
    t = Tables(spark, root)
    return files.certificate_coverage(t.listado_archivos, t.textos_certificados, _parsed(t))


def certificate_reissue_chain(spark: SparkSession, root: str) -> DataFrame:
    """The original and the reissues of each order's certificate, with their audit flags."""
    t = Tables(spark, root)
    return audit.reissue_chain(_parsed(t), _audit(t))


def reissue_text_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each reissued certificate changed against the issue before it, line by line."""
    t = Tables(spark, root)
    return audit.reissue_text_changes(_parsed(t), t.textos_certificados)


def ungrounded_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Values a model answered that don't occur in the certificate text it was given."""
    t = Tables(spark, root)
    answers = extraction.earliest_answers(t.respuestas_llm, None)
    return evaluation.ungrounded_values(
        answers.withColumn("clean_json", jsonfields.clean_json("llm_raw_response")), t.textos_certificados)


def certificate_order_recovery(spark: SparkSession, root: str) -> DataFrame:
    """The order of each certificate that the audit cannot tie to one, found by what its text prints."""
    t = Tables(spark, root)
    return recovery.recover_orders(t.textos_certificados, _parsed(t), staging.current_orders(t.ordenes),
                                   staging.current_customer_instruments(t.instrumentos_clientes))


def audit_finding_reliability(spark: SparkSession, root: str) -> DataFrame:
    """False alarms and missed violations that misread certificates cause, per model and check."""
    t = Tables(spark, root)
    labels = evaluation.labels_as_certificates(t.etiquetas_oro).withColumn("is_label", F.lit(True))
    read = parsing.accepted_records(_parsed_by_model(t)).withColumn("is_label", F.lit(False))
    # Readings and labels go through one audit, so both meet the same orders and rules.
    audited = materialize_once(audit.audit_certificates(
        read.unionByName(labels, allowMissingColumns=True), staging.current_orders(t.ordenes), _instrument_dimension(t),
        _milestones(t), t.limites_ambientales, t.bandas_incertidumbre, carry=("document_serial",),
        by=("modelo", "is_label", "nominal_temperature_c", "nominal_humidity_pct")))
    return evaluation.finding_reliability(audited.where("is_label"), audited.where("not is_label"), t.respuestas_llm)


def uncertainty_band_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days that no uncertainty band covers, with the certificates calibrated on each."""
    t = Tables(spark, root)
    return audit.uncertainty_band_gaps(t.bandas_incertidumbre, _accepted(t))


def limit_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Magnitudes with several ambient limit rows for one procedure version."""
    return audit.limit_conflicts(Tables(spark, root).limites_ambientales)


def orders_without_state_log(spark: SparkSession, root: str) -> DataFrame:
    """Current orders that have no state change at all."""
    t = Tables(spark, root)
    return reports.orders_without_state_log(
        staging.current_orders(t.ordenes), staging.current_state_changes(t.cambios_estados_ordenes))


def turnaround_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Mean and worst certificate delay per instrument brand."""
    t = Tables(spark, root)
    return reports.turnaround_by_brand(_milestones(t), staging.current_orders(t.ordenes),
                                       _instrument_dimension(t))
