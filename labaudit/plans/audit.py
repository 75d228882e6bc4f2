"""The compliance audit: every accepted certificate checked against the order system.

Per certificate: who calibrated and who approved (duty segregation), whether
the order has an entry note, whether the printed date and serial agree with
the order system, whether the ambient conditions were within the procedure's
limits and whether the stated uncertainties reach the floor in force on the
calibration date.

Plan shape: the certificate joins the current order and the order's
milestones on the same ``order_id`` key, so both joins share one partitioning
(the milestone table is already partitioned by ``order_id``), then the
instrument dimension on ``instrument_id``. Limits are one-row scalar
subqueries; floors come from a size-checked range lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labaudit.functions import rules
from labaudit.operators.ranges import validity_join

# Procedure version whose ambient limits apply, and the two limited magnitudes.
PROCEDURE_VERSION = "v00"
TEMPERATURE = "temperature"
HUMIDITY = "humidity"

AUDIT_FLAGS = [
    "is_duty_segregation_compliant",
    "has_missing_entry_note",
    "is_date_synchronized",
    "is_serial_synchronized",
    "is_temp_within_limits",
    "is_humidity_within_limits",
    "is_temp_uncertainty_valid",
    "is_hum_uncertainty_valid",
]
AUDIT_COLUMNS = ["order_id", "pdf_filename", "instrument_brand", "instrument_model", *AUDIT_FLAGS]


def resolve_limits(limits: DataFrame, version: str = PROCEDURE_VERSION,
                   magnitudes: Sequence[str] = (TEMPERATURE, HUMIDITY)) -> DataFrame:
    """One row per magnitude with its resolved bounds; every magnitude is always returned."""
    aggs = []
    for i, m in enumerate(magnitudes):
        hit = F.col("magnitude") == F.lit(m)
        aggs += [F.max(F.when(hit, F.col("lower_limit"))).alias(f"lo{i}"),
                 F.max(F.when(hit, F.col("upper_limit"))).alias(f"hi{i}")]
    wide = limits.where(F.col("procedure_version") == F.lit(version)).agg(*aggs)
    escaped = [m.replace("'", "''") for m in magnitudes]
    stack = ", ".join(f"'{m}', lo{i}, hi{i}" for i, m in enumerate(escaped))
    return wide.select(F.expr(
        f"stack({len(magnitudes)}, {stack}) AS (magnitude, lower_limit, upper_limit)"))


def limit_conflicts(limits: DataFrame) -> DataFrame:
    """Magnitudes with several limit rows for one procedure version, and the bounds that the audit uses.

    Each bound is the largest one, so the two may come from different rows. Names compare exactly.
    """
    return (limits.groupBy("magnitude", "procedure_version")
            .agg(F.count(F.lit(1)).alias("limit_rows"), F.max("lower_limit").alias("lower_limit"), F.max("upper_limit").alias("upper_limit"))
            .where("limit_rows > 1"))


def uncertainty_band_gaps(bands: DataFrame, accepted: DataFrame) -> DataFrame:
    """Days between the first and the last uncertainty band that none covers, with the certificates of each.

    In order of their first days, a band leaves a gap where it begins later than the day after all
    earlier ones have ended. Bands that end before they begin cover nothing.
    """
    earlier = Window.orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (bands.where("valid_from <= valid_to")
            .select(F.date_add(F.max("valid_to").over(earlier), 1).alias("gap_from"), F.date_sub("valid_from", 1).alias("gap_to"))
            .where("gap_from <= gap_to"))
    per_day = accepted.groupBy(F.col("calibration_date").alias("day")).agg(F.count(F.lit(1)).alias("certificates"))
    return (gaps.select(F.explode(F.sequence("gap_from", "gap_to")).alias("day"), "gap_from", "gap_to")
            .join(per_day, "day", "left").fillna(0, "certificates"))


def issue_order(parsed: DataFrame) -> DataFrame:
    """The certificate files of each order with their ``position`` in issue order, from 1.

    ``name_r2.pdf`` is the second reissue and a name without such an ending the original.
    """
    number = F.regexp_extract("pdf_filename", r"(?i)_r([0-9]{1,9})(?:\.pdf)?$", 1)
    files = parsed.where("order_id is not null").select(
        "order_id", F.coalesce(F.nullif(number, F.lit("")).cast("int"), F.lit(0)).alias("revision"), "pdf_filename", "file_timestamp", "ai_status")
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("revision", "file_timestamp", "pdf_filename"))
    return files.withColumn("position", place)


def reissue_chain(parsed: DataFrame, audited: DataFrame) -> DataFrame:
    """The files of each order in issue order, with the audit flags of each; NULL where it was not audited."""
    return (issue_order(parsed).join(audited.select("pdf_filename", *AUDIT_FLAGS), "pdf_filename", "left")
            .select("order_id", "position", "revision", "pdf_filename", "file_timestamp", "ai_status", *AUDIT_FLAGS))


def reissue_text_changes(parsed: DataFrame, texts: DataFrame) -> DataFrame:
    """Lines that a reissued certificate has more or less often than the issue before it.

    Lines count without outer white space, empty ones not at all; where a line stands doesn't matter.
    Both texts of a pair add to one count per line, so no text is compared as a whole.
    """
    before = F.lag("pdf_filename").over(Window.partitionBy("order_id").orderBy("position"))
    pairs = issue_order(parsed).select("pdf_filename", before.alias("previous_filename")).where("previous_filename is not null")
    side = lambda name, old, new: F.struct(F.col(name).alias("source"), F.lit(old).alias("old"), F.lit(new).alias("new"))
    sides = pairs.select("*", F.inline(F.array(side("previous_filename", 1, 0), side("pdf_filename", 0, 1))))
    # Repeated rows of a text are copies.
    stored = texts.select(F.col("pdf_filename").alias("source"), "raw_text").dropDuplicates(["source"])
    lines = stored.join(sides, "source").select(
        "pdf_filename", "previous_filename", "old", "new", F.explode(F.split("raw_text", "\n")).alias("line"))
    return (lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).where("line != ''")
            .groupBy("pdf_filename", "line", "previous_filename")
            .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count")).where("old_count != new_count"))


def limit_row(limits: DataFrame, version: str = PROCEDURE_VERSION) -> Column:
    """Temperature and humidity bounds of a version as one struct-valued scalar subquery.

    The subquery is a global aggregate, so it always yields exactly one row,
    and Spark evaluates it once for the whole query.
    """
    aggs = []
    for m, prefix in ((TEMPERATURE, "t"), (HUMIDITY, "h")):
        hit = F.col("magnitude") == F.lit(m)
        aggs += [F.max(F.when(hit, F.col("lower_limit"))).alias(f"{prefix}_lo"),
                 F.max(F.when(hit, F.col("upper_limit"))).alias(f"{prefix}_hi")]
    row = limits.where(F.col("procedure_version") == F.lit(version)).agg(*aggs)
    return row.select(F.struct("t_lo", "t_hi", "h_lo", "h_hi").alias("bounds")).scalar()


def audit_certificates(accepted: DataFrame, orders: DataFrame, dimension: DataFrame,
                       milestones: DataFrame, limits: DataFrame, bands: DataFrame,
                       version: str = PROCEDURE_VERSION,
                       carry: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """One row per accepted certificate with the eight audit flags.

    Inputs: accepted parsed certificates, current orders, the instrument
    dimension, order milestones, the ambient limits and the uncertainty bands.
    Certificates whose order does not exist are kept (their order checks fail).
    ``carry`` appends inputs of the checks to the output (``calibration_date``,
    ``calibrated_at``, ``instrument_id``, ``document_serial``,
    ``database_serial``), so reports need not join the certificates again; ``by``
    does so with further columns of ``accepted``, such as the model.
    """
    certs = accepted.select(
        "pdf_filename", "order_id", F.col("serial_number").alias("document_serial"),
        "calibration_date", "nominal_temperature_c", "temperature_uncertainty_c",
        "nominal_humidity_pct", "humidity_uncertainty_pct", *by)
    order_cols = orders.select("order_id", "instrument_id", "entry_note_id",
                               "is_onsite_calibration", "calibrated_at")
    users = milestones.select("order_id", "user_calibrated", "user_approved")
    dim = dimension.select("instrument_id", F.col("serial_number").alias("database_serial"),
                           "instrument_brand", "instrument_model")
    enriched = (certs.join(order_cols, "order_id", "left")
                     .join(users, "order_id", "left")
                     .join(dim, "instrument_id", "left"))
    floors = bands.select("valid_from", "valid_to", "min_temp_u", "min_hum_u")
    enriched = validity_join(enriched, floors, "calibration_date")

    # The limits subquery is projected once and its fields read from that column.
    enriched = enriched.withColumn("_limits", limit_row(limits, version))
    t_lo, t_hi, h_lo, h_hi = (F.col("_limits")[k] for k in ("t_lo", "t_hi", "h_lo", "h_hi"))

    return enriched.select(
        "order_id",
        "pdf_filename",
        "instrument_brand",
        "instrument_model",
        rules.is_duty_segregation_compliant("user_calibrated", "user_approved")
             .alias("is_duty_segregation_compliant"),
        rules.has_missing_entry_note("entry_note_id", "is_onsite_calibration")
             .alias("has_missing_entry_note"),
        rules.is_date_synchronized("calibration_date", "calibrated_at")
             .alias("is_date_synchronized"),
        rules.is_serial_synchronized("document_serial", "database_serial")
             .alias("is_serial_synchronized"),
        rules.is_within_limits("nominal_temperature_c", t_lo, t_hi).alias("is_temp_within_limits"),
        rules.is_within_limits("nominal_humidity_pct", h_lo, h_hi).alias("is_humidity_within_limits"),
        rules.is_uncertainty_valid("temperature_uncertainty_c", "min_temp_u")
             .alias("is_temp_uncertainty_valid"),
        rules.is_uncertainty_valid("humidity_uncertainty_pct", "min_hum_u")
             .alias("is_hum_uncertainty_valid"),
        *carry,
        *by,
    )


def uncertainty_floor_lookup(accepted: DataFrame, bands: DataFrame) -> DataFrame:
    """Per accepted certificate, the minimum uncertainties in force on its calibration date."""
    certs = accepted.select("pdf_filename", "calibration_date")
    floors = bands.select("valid_from", "valid_to", "min_temp_u", "min_hum_u")
    return validity_join(certs, floors, "calibration_date")


def failed_checks(audited: DataFrame) -> DataFrame:
    """One row per certificate and check that it fails; a check that could not be judged is no failure."""
    failed = F.array(*[F.when(F.col(f) if f == "has_missing_entry_note" else ~F.col(f), F.lit(f)) for f in AUDIT_FLAGS])
    return audited.select("pdf_filename", "order_id", F.explode(F.array_compact(failed)).alias("check_name"))


def is_fully_compliant(prefix: str = "") -> Column:
    """All seven ``is_*`` flags true and no missing entry note; a NULL flag is not compliant."""
    checks = [F.coalesce(F.col(prefix + f), F.lit(False)) for f in AUDIT_FLAGS
              if f.startswith("is_")]
    ok = ~F.coalesce(F.col(prefix + "has_missing_entry_note"), F.lit(True))
    for c in checks:
        ok = ok & c
    return ok
