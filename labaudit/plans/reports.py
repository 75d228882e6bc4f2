"""Reports over the audit, the milestones and the current orders.

All reports are aggregations or filters over the composed models; grouping
keys with a NULL value form their own group, as in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labaudit.functions.decode import wall_clock
from labaudit.functions.durations import days_between
from labaudit.operators.components import connected_components
from labaudit.operators.sequence import previous_in_sequence
from labaudit.plans.audit import is_fully_compliant
from labaudit.plans.milestones import DURATIONS

# ---------------------------------------------------------------- audit reports

FAILURE_COUNTS = (
    ("duty_fail", "is_duty_segregation_compliant"),
    ("date_fail", "is_date_synchronized"),
    ("serial_fail", "is_serial_synchronized"),
    ("temp_fail", "is_temp_within_limits"),
    ("humidity_fail", "is_humidity_within_limits"),
    ("temp_u_fail", "is_temp_uncertainty_valid"),
    ("hum_u_fail", "is_hum_uncertainty_valid"),
)


def audit_failure_summary_by_brand(audit: DataFrame) -> DataFrame:
    """Per brand: certificates and how many fail each check (NULL is not a failure)."""
    fails = {name: F.count_if(F.col(flag) == F.lit(False)).alias(name)
             for name, flag in FAILURE_COUNTS}
    return (audit.groupBy("instrument_brand")
                 .agg(F.count(F.lit(1)).alias("certificates"),
                      fails["duty_fail"],
                      F.count_if(F.col("has_missing_entry_note")).alias("missing_entry_note"),
                      fails["date_fail"], fails["serial_fail"], fails["temp_fail"],
                      fails["humidity_fail"], fails["temp_u_fail"], fails["hum_u_fail"]))


def _compliance(grouped) -> DataFrame:
    return (grouped.agg(F.count(F.lit(1)).alias("certificates"),
                        F.count_if(is_fully_compliant()).alias("compliant"))
                   .withColumn("rate", F.col("compliant") / F.col("certificates")))


def compliance_rate_by_month(audit_with_date: DataFrame) -> DataFrame:
    """Share of certificates passing every check, per calibration month."""
    month = F.trunc("calibration_date", "month").alias("month")
    return _compliance(audit_with_date.groupBy(month))


def customer_compliance_scorecard(audit_with_instrument: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per customer of the certificate's instrument: certificates and fully compliant ones."""
    owners = instruments.select("instrument_id", "customer_id")
    joined = audit_with_instrument.join(owners, "instrument_id", "left")
    return _compliance(joined.groupBy("customer_id"))


def serial_mismatch_report(audit_with_serials: DataFrame) -> DataFrame:
    """Certificates whose printed serial does not match the order system's, with both values."""
    return (audit_with_serials.where(F.col("is_serial_synchronized") == F.lit(False))
            .select("pdf_filename", "order_id", "document_serial", "database_serial"))


def calibration_date_mismatch_report(accepted: DataFrame, orders: DataFrame) -> DataFrame:
    """Certificates whose printed date differs from the order's calibration date."""
    recorded = orders.select("order_id", F.to_date("calibrated_at").alias("recorded_date"))
    return (accepted.select("pdf_filename", "order_id", F.col("calibration_date").alias("document_date"))
            .join(recorded, "order_id", "inner")
            .where(F.col("document_date") != F.col("recorded_date"))
            .select("pdf_filename", "order_id", "document_date", "recorded_date",
                    F.datediff("document_date", "recorded_date").alias("days_apart")))


def monthly_certificate_volume_by_brand(audit_with_date: DataFrame) -> DataFrame:
    """Accepted certificates per calibration month and brand."""
    return (audit_with_date.groupBy(F.trunc("calibration_date", "month").alias("month"),
                                    "instrument_brand")
            .agg(F.count(F.lit(1)).alias("certificates")))


def certificates_per_order(accepted: DataFrame) -> DataFrame:
    """Orders named by two or more accepted certificates, with the file names sorted."""
    return (accepted.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("certificates"),
                 F.array_sort(F.collect_list("pdf_filename")).alias("files"))
            .where(F.col("certificates") >= 2))


def certificates_without_order(accepted: DataFrame, orders: DataFrame) -> DataFrame:
    """Accepted certificates whose order number is no current order (text comparison)."""
    return (accepted.join(orders.select("order_id"), "order_id", "left_anti")
            .select("pdf_filename", "order_id", "certificate_id"))


def emitted_orders_without_certificate(milestones: DataFrame, accepted: DataFrame) -> DataFrame:
    """Orders emitted in the state log with no accepted certificate file."""
    return (milestones.where(F.col("ts_emitted").isNotNull())
            .select("order_id", "ts_emitted")
            .join(accepted.select("order_id"), "order_id", "left_anti"))


# ---------------------------------------------------------------- milestone reports


def self_approval_by_user(milestones: DataFrame) -> DataFrame:
    """Per calibrating user: orders calibrated, self-approved, and the share."""
    return (milestones.where(F.col("user_calibrated").isNotNull())
            .groupBy(F.col("user_calibrated").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("orders_calibrated"),
                 F.count_if(F.col("user_approved") == F.col("user_calibrated")).alias("self_approved"))
            .withColumn("share", F.col("self_approved") / F.col("orders_calibrated")))


def calibrator_approver_pairs(milestones: DataFrame) -> DataFrame:
    """Order counts per (calibrator, approver) pair."""
    return (milestones.where(F.col("user_calibrated").isNotNull() & F.col("user_approved").isNotNull())
            .groupBy(F.col("user_calibrated").alias("calibrator"),
                     F.col("user_approved").alias("approver"))
            .agg(F.count(F.lit(1)).alias("orders")))


def _with_priority(milestones: DataFrame, orders: DataFrame) -> DataFrame:
    return milestones.join(orders.select("order_id", "priority_level"), "order_id", "left")


def turnaround_stats_by_priority(milestones: DataFrame, orders: DataFrame) -> DataFrame:
    """Per priority: orders, mean days in process and certificate delay, worst delay."""
    return (_with_priority(milestones, orders).groupBy("priority_level")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("days_in_process").alias("avg_days_in_process"),
                 F.avg("days_certificate_delay").alias("avg_days_certificate_delay"),
                 F.max("days_certificate_delay").alias("max_days_certificate_delay")))


# Relative rank accuracy of the approximate percentiles (1 / accuracy of n).
PERCENTILE_ACCURACY = 10000


def turnaround_quantiles_approx(milestones: DataFrame, orders: DataFrame,
                                accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of certificate delay per priority (mergeable sketches)."""
    q = F.percentile_approx("days_certificate_delay", [0.5, 0.9, 0.99], accuracy)
    return (_with_priority(milestones, orders)
            .where(F.col("days_certificate_delay").isNotNull())
            .groupBy("priority_level")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("priority_level", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def stage_duration_anomalies(milestones: DataFrame) -> DataFrame:
    """Orders with negative stage durations, naming those stages in milestone order."""
    names = F.array(*[F.when(F.col(name) < 0, F.lit(name)) for name, _, _ in DURATIONS])
    return (milestones.select("order_id", F.filter(names, lambda x: x.isNotNull()).alias("negative_stages"))
            .where(F.size("negative_stages") > 0))


def state_sequence_anomalies(state_changes: DataFrame, unmapped_state: str = "7",
                             entry_state: str = "1") -> DataFrame:
    """Orders with the unmapped state, repeated states or no entry state.

    Two aggregations with map-side combining: changes per (order, state), then
    per order. The per-order list holds at most one entry per distinct state.
    """
    per_state = (state_changes.where(F.col("order_id").isNotNull())
                 .groupBy("order_id", "state_id").agg(F.count(F.lit(1)).alias("n")))
    repeated = F.when((F.col("n") >= 2) & F.col("state_id").isNotNull(),
                      F.struct(F.col("state_id").cast("bigint").alias("k"), F.col("state_id").alias("s")))
    per_order = per_state.groupBy("order_id").agg(
        F.coalesce(F.max(F.col("state_id") == F.lit(unmapped_state)), F.lit(False))
         .alias("has_unmapped_state"),
        F.array_sort(F.collect_list(repeated)).alias("_rep"),
        (~F.coalesce(F.max(F.col("state_id") == F.lit(entry_state)), F.lit(False)))
         .alias("missing_entered"))
    return (per_order.select("order_id", "has_unmapped_state",
                             F.transform("_rep", lambda x: x["s"]).alias("repeated_states"),
                             "missing_entered")
            .where(F.col("has_unmapped_state") | (F.size("repeated_states") > 0)
                   | F.col("missing_entered")))


def user_daily_activity(state_changes: DataFrame) -> DataFrame:
    """State changes per user and day."""
    return (state_changes.where(F.col("changed_at").isNotNull())
            .groupBy("user_id", F.to_date("changed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("changes")))


# ---------------------------------------------------------------- order reports


def late_deliveries(orders: DataFrame) -> DataFrame:
    """Delivered orders that left after the promised date, with days late."""
    delivered_day = F.to_date("delivered_at")
    return (orders.where(F.col("delivered_at").isNotNull() & F.col("promised_date").isNotNull()
                         & (delivered_day > F.col("promised_date")))
            .select("order_id", "promised_date", "delivered_at",
                    F.datediff(delivered_day, F.col("promised_date")).alias("days_late")))


def promised_date_compliance_by_priority(orders: DataFrame) -> DataFrame:
    """On-time delivery rate per priority."""
    return (orders.where(F.col("delivered_at").isNotNull() & F.col("promised_date").isNotNull())
            .groupBy("priority_level")
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count_if(F.to_date("delivered_at") <= F.col("promised_date")).alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("delivered")))


def open_orders_backlog(orders: DataFrame, canceled_state: str = "6") -> DataFrame:
    """Undelivered, not canceled orders per current state, with the oldest creation time."""
    return (orders.where(F.col("delivered_at").isNull()
                         & ~F.col("last_state_id").eqNullSafe(F.lit(canceled_state)))
            .groupBy("last_state_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.min("created_at").alias("oldest_created_at")))


def instrument_calibration_intervals(orders: DataFrame) -> DataFrame:
    """Per calibrated order, the previous calibration of the same instrument and the gap in days."""
    calibrated = orders.where(F.col("instrument_id").isNotNull() & F.col("calibrated_at").isNotNull())
    with_prev = previous_in_sequence(
        calibrated.select("instrument_id", "order_id", "calibrated_at"),
        key="instrument_id", time="calibrated_at", tie=F.col("order_id").cast("bigint"),
        out="previous_calibrated_at")
    return with_prev.select(
        "instrument_id", "order_id", "calibrated_at", "previous_calibrated_at",
        days_between("previous_calibrated_at", "calibrated_at").alias("days_since_previous"))


def instruments_overdue(orders: DataFrame, instruments: DataFrame, as_of: dt.datetime,
                        max_age_days: int = 365) -> DataFrame:
    """Instruments whose latest calibration is older than ``max_age_days`` on ``as_of``."""
    as_of_col = wall_clock(as_of)
    last = (orders.where(F.col("instrument_id").isNotNull())
            .groupBy("instrument_id").agg(F.max("calibrated_at").alias("last_calibrated_at")))
    limit = as_of_col - F.make_interval(days=F.lit(max_age_days))
    return (instruments.select("instrument_id", "customer_id")
            .join(last, "instrument_id", "inner")
            .where(F.col("last_calibrated_at") < limit)
            .select("instrument_id", "customer_id", "last_calibrated_at",
                    F.datediff(F.to_date(as_of_col), F.to_date("last_calibrated_at")).alias("days_since")))


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.02


def approx_distinct_instruments_per_customer(orders: DataFrame, instruments: DataFrame,
                                             rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct instruments sent per customer (HyperLogLog++ sketches).

    Sketches merge map-side, so a customer holding a large share of the orders
    costs one small sketch per input partition, not one large group.
    """
    owners = instruments.select("instrument_id", "customer_id")
    return (orders.where(F.col("instrument_id").isNotNull()).select("instrument_id")
            .join(owners, "instrument_id", "left")
            .groupBy("customer_id")
            .agg(F.approx_count_distinct("instrument_id", rsd).alias("instruments")))


def top_models_by_calibrations(orders: DataFrame, dimension: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` brand and model combinations with the most calibrated orders."""
    counts = (orders.where(F.col("calibrated_at").isNotNull()).select("instrument_id")
              .join(dimension.select("instrument_id", "instrument_brand", "instrument_model"),
                    "instrument_id", "left")
              .groupBy("instrument_brand", "instrument_model")
              .agg(F.count(F.lit(1)).alias("orders")))
    order = [F.col("orders").desc(), F.col("instrument_brand").asc_nulls_last(),
             F.col("instrument_model").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "instrument_brand", "instrument_model", "orders")


def duplicate_instrument_groups(instruments: DataFrame) -> DataFrame:
    """Instruments registered more than once, linked by serial or internal code, transitively.

    Two instruments are linked when their serials are equal after lower-casing
    and removing white space (both non-empty), or their internal codes are
    equal and not NULL. Each shared value becomes a star: every member links
    to the smallest member holding that value, one edge per member, so a value
    shared by a third of all instruments adds edges, not pairs. Groups are the
    connected components; ``group_id`` is the smallest instrument id.
    """
    ids = instruments.select(F.col("instrument_id").cast("bigint").alias("node"),
                             F.regexp_replace(F.lower("serial_number"), r"(?U)\s", "").alias("serial_key"),
                             F.col("internal_id").alias("internal_key"))
    stars = []
    for key, valid in (("serial_key", F.col("serial_key") != F.lit("")),
                       ("internal_key", F.col("internal_key").isNotNull())):
        members = ids.where(F.col(key).isNotNull() & valid).select("node", F.col(key).alias("k"))
        hub = members.groupBy("k").agg(F.min("node").alias("hub"))
        stars.append(members.join(hub, "k").select(F.col("node").alias("src"), F.col("hub").alias("dst")))
    edges = stars[0].unionByName(stars[1]).where(F.col("src") != F.col("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .where(F.col("group_size") >= 2)
            .select(F.col("node").cast("string").alias("instrument_id"),
                    F.col("component").cast("string").alias("group_id"),
                    "group_size"))


def orders_without_state_log(orders: DataFrame, state_changes: DataFrame) -> DataFrame:
    """Current orders with no row in the current state log (entered outside the workflow)."""
    logged = state_changes.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (orders.join(logged, "order_id", "left_anti")
            .select("order_id", "last_state_id", "created_at"))


def turnaround_by_brand(milestones: DataFrame, orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per instrument brand: orders with a certificate delay, its mean and worst value in days."""
    delays = milestones.where(F.col("days_certificate_delay").isNotNull()).select(
        "order_id", "days_certificate_delay")
    brands = (orders.select("order_id", "instrument_id")
              .join(dimension.select("instrument_id", "instrument_brand"), "instrument_id", "left"))
    return (delays.join(brands, "order_id", "left")
            .groupBy("instrument_brand")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("days_certificate_delay").alias("avg_days_certificate_delay"),
                 F.max("days_certificate_delay").alias("max_days_certificate_delay")))
