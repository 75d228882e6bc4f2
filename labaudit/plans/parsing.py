"""Parse ledger answers into typed certificate fields and triage them.

The triage status decides whether a certificate may be audited. The first
matching rule wins:

* ``ERR_JSON_NULL``      - no valid JSON object in the answer;
* ``ERR_MISSING_ID``     - no certificate number under any accepted key;
* ``ERR_INVALID_FORMAT`` - the number is not four digits, ``/``, two digits;
* ``WARN_TRUNCATED``     - the text was cut for the prompt;
* ``OK``                 - accepted for the audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labaudit.functions import jsonfields, parse

STATUS_OK = "OK"
STATUS_JSON_NULL = "ERR_JSON_NULL"
STATUS_MISSING_ID = "ERR_MISSING_ID"
STATUS_INVALID_FORMAT = "ERR_INVALID_FORMAT"
STATUS_TRUNCATED = "WARN_TRUNCATED"

PARSED_COLUMNS = [
    "pdf_filename", "file_timestamp", "is_truncated", "certificate_id", "order_id",
    "serial_number", "calibration_date", "nominal_temperature_c",
    "temperature_uncertainty_c", "nominal_humidity_pct", "humidity_uncertainty_pct",
    "ai_status",
]


def triage_status(clean_json: Column, raw_id: Column, truncated: Column,
                  pattern: str = parse.CERTIFICATE_ID_PATTERN) -> Column:
    """Ordered triage rules; the first that matches gives the status."""
    return (F.when(clean_json.isNull(), STATUS_JSON_NULL)
             .when(raw_id.isNull(), STATUS_MISSING_ID)
             .when(~parse.is_valid_certificate_id(raw_id, pattern), STATUS_INVALID_FORMAT)
             .when(F.coalesce(truncated, F.lit(False)), STATUS_TRUNCATED)
             .otherwise(STATUS_OK))


def parse_triage(ledger: DataFrame, id_pattern: str = parse.CERTIFICATE_ID_PATTERN,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ledger row: typed fields and ``ai_status``.

    ``keep`` names extra ledger columns to carry along (such as the raw answer).
    Everything is a column expression; the JSON text is parsed once per row.
    """
    parsed = ledger.select(
        "pdf_filename", "file_timestamp", "is_truncated", "clean_json", *keep,
        jsonfields.safe_parse_json("clean_json").alias("_v"))
    raw_id = jsonfields.json_key_fallback("_v")
    fields = parsed.select(
        "pdf_filename", "file_timestamp", "is_truncated", "clean_json", *keep,
        raw_id.alias("_raw_id"),
        jsonfields.json_field("_v", "serial_number").alias("serial_number"),
        jsonfields.json_field("_v", "calibration_date").alias("_date"),
        jsonfields.json_field("_v", "raw_temperature").alias("_t"),
        jsonfields.json_field("_v", "raw_temp_u").alias("_tu"),
        jsonfields.json_field("_v", "raw_humidity").alias("_h"),
        jsonfields.json_field("_v", "raw_hum_u").alias("_hu"),
    )
    return fields.select(
        "pdf_filename",
        "file_timestamp",
        "is_truncated",
        parse.certificate_id("_raw_id", id_pattern).alias("certificate_id"),
        parse.order_id_from_certificate("_raw_id", id_pattern).alias("order_id"),
        "serial_number",
        parse.parse_day_first_date("_date").alias("calibration_date"),
        parse.parse_decimal_comma("_t").alias("nominal_temperature_c"),
        parse.parse_decimal_comma("_tu").alias("temperature_uncertainty_c"),
        parse.parse_decimal_comma("_h").alias("nominal_humidity_pct"),
        parse.parse_decimal_comma("_hu").alias("humidity_uncertainty_pct"),
        triage_status(F.col("clean_json"), F.col("_raw_id"), F.col("is_truncated"),
                      id_pattern).alias("ai_status"),
        *keep,
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Certificates that may be audited: status ``OK`` only (truncated ones are excluded)."""
    return parsed.where(F.col("ai_status") == STATUS_OK)


def review_queue(parsed_with_answer: DataFrame) -> DataFrame:
    """Rejected or truncated certificates, with the raw answer, for manual review."""
    return (parsed_with_answer.where(F.col("ai_status") != STATUS_OK)
            .select("pdf_filename", "file_timestamp", "ai_status", "llm_raw_response"))


def triage_status_counts(parsed_by_model: DataFrame) -> DataFrame:
    """Number of certificates per model and status."""
    return (parsed_by_model.groupBy("modelo", "ai_status")
            .agg(F.count(F.lit(1)).alias("documents")))
