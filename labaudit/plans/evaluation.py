"""Extraction quality: model readings against hand-made labels.

One row per label; a label whose file was rejected, not answered or not found
gets NULL predictions and counts as a miss on every field. Accuracy is always
divided by all labels, so blank labels count as misses too; the number of
labels with a value is reported alongside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labaudit.functions import rules
from labaudit.functions.text import PROMPT_TEXT_CAP

ACCURACY_COLUMNS = [
    "pdf_filename", "true_serial_number", "predicted_serial_number", "is_serial_match",
    "true_temperature", "predicted_temperature", "is_temperature_match",
    "true_humidity", "predicted_humidity", "is_humidity_match",
]

# Fields scored per model: (field, truth column, match flag).
SCORED_FIELDS = (
    ("serial", "true_serial_number", "is_serial_match"),
    ("temperature", "true_temperature", "is_temperature_match"),
    ("humidity", "true_humidity", "is_humidity_match"),
)


# Audit checks whose verdict the labels allow to judge: (check, truth column that it needs).
JUDGED_CHECKS = (
    ("is_serial_synchronized", "true_serial_number"),
    ("is_temp_within_limits", "true_temperature"),
    ("is_humidity_within_limits", "true_humidity"),
)


def labels_as_certificates(labels: DataFrame) -> DataFrame:
    """The labels in the form of perfectly read certificates, so that the audit gives the true verdicts."""
    none = lambda kind: F.lit(None).cast(kind)
    return labels.select(
        "pdf_filename", F.col("true_order_id").alias("order_id"), F.col("true_serial_number").alias("serial_number"),
        none("date").alias("calibration_date"), F.col("true_temperature").cast("double").alias("nominal_temperature_c"),
        none("double").alias("temperature_uncertainty_c"), F.col("true_humidity").cast("double").alias("nominal_humidity_pct"),
        none("double").alias("humidity_uncertainty_pct"))


def finding_reliability(truth: DataFrame, audited: DataFrame, models: DataFrame) -> DataFrame:
    """Per model and check: how often the audit of its readings agrees with the true verdict.

    ``truth`` is the audit of ``labels_as_certificates`` with the label's values (``nominal_temperature_c``,
    ``nominal_humidity_pct``, ``document_serial``), ``audited`` the audit of each model's readings with
    ``modelo``. Every label counts once per model and check. Labels that a model's audit lacks follow from
    the totals, so labels and models are never paired.
    """
    value = dict(zip([check for check, _ in JUDGED_CHECKS], ["document_serial", "nominal_temperature_c", "nominal_humidity_pct"]))
    rows = lambda *more: F.inline(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.col(value[check]).isNotNull().alias("labelled"), F.col(check).alias("truth"),
                 *[F.col(f"{name}_{check}").alias(name) for name in more]) for check in value]))
    totals = truth.select(rows()).groupBy("check_name").agg(
        F.count_if(~F.col("labelled")).alias("unlabelled"), F.count_if("labelled").alias("labelled"))
    flags = audited.select("modelo", "pdf_filename", *[F.col(check).alias(f"flag_{check}") for check in value])
    pairs = truth.drop("modelo").join(flags, "pdf_filename").select("modelo", rows("flag")).where("labelled")
    outcome = {"true_passes": "flag and truth", "true_failures": "not flag and not truth",
               "false_alarms": "not flag and truth", "missed_failures": "flag and not truth"}
    counts = pairs.groupBy("modelo", "check_name").agg(*[F.count_if(F.expr(rule)).alias(name) for name, rule in outcome.items()])
    # Every model has a row for every check, also when nothing of it was audited or no label exists.
    every = models.select("modelo").distinct().select("modelo", F.explode(F.array(*map(F.lit, value))).alias("check_name"))
    return (every.join(F.broadcast(totals), "check_name", "left").join(counts, ["modelo", "check_name"], "left")
            .fillna(0, ["unlabelled", "labelled", *outcome])
            .select("modelo", "check_name", "unlabelled", (F.col("labelled") - sum(F.col(name) for name in outcome)).alias("not_audited"), *outcome))


def extraction_accuracy(labels: DataFrame, accepted: DataFrame,
                        by: tuple[str, ...] = (), how: str = "left") -> DataFrame:
    """Labels left-joined to accepted readings on the exact file name, with match flags.

    ``by`` names extra columns of ``accepted`` (such as the model) to carry
    into the result; ``how="inner"`` keeps only labels with a reading.
    """
    preds = accepted.select(
        *by, "pdf_filename",
        F.col("serial_number").alias("predicted_serial_number"),
        F.col("nominal_temperature_c").alias("predicted_temperature"),
        F.col("nominal_humidity_pct").alias("predicted_humidity"))
    joined = labels.join(preds, "pdf_filename", how)
    return joined.select(
        *by,
        "pdf_filename",
        "true_serial_number",
        "predicted_serial_number",
        rules.text_match("true_serial_number", "predicted_serial_number").alias("is_serial_match"),
        F.col("true_temperature").cast("double").alias("true_temperature"),
        "predicted_temperature",
        rules.tolerance_match("true_temperature", "predicted_temperature")
             .alias("is_temperature_match"),
        F.col("true_humidity").cast("double").alias("true_humidity"),
        "predicted_humidity",
        rules.tolerance_match("true_humidity", "predicted_humidity").alias("is_humidity_match"),
    )


def _stack_fields(wide: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Turn per-field count columns ``<field>_labelled`` and ``<field>_matched`` into rows."""
    stack = ", ".join(f"'{f}', {f}_labelled, {f}_matched" for f, _, _ in SCORED_FIELDS)
    return (wide.select(*by, "labels",
                        F.expr(f"stack({len(SCORED_FIELDS)}, {stack}) AS (field, labelled, matched)"))
                .select(*by, "field", "labels", "labelled", "matched",
                        F.try_divide(F.lit(100.0) * F.col("matched"), "labels").alias("accuracy_pct")))


def accuracy_by_field(matrix: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per field (and ``by`` group): labels, labelled values, matches and accuracy in percent.

    One aggregation pass over the match matrix; fields become rows afterwards.
    """
    aggs = [F.count(F.lit(1)).alias("labels")]
    for field, truth, flag in SCORED_FIELDS:
        aggs += [F.count(truth).alias(f"{field}_labelled"),
                 F.count_if(F.col(flag)).alias(f"{field}_matched")]
    wide = matrix.groupBy(*by).agg(*aggs) if by else matrix.agg(*aggs)
    return _stack_fields(wide, by)


def accuracy_by_field_model(labels: DataFrame, accepted_by_model: DataFrame,
                            models: DataFrame) -> DataFrame:
    """Per model and field: accuracy against all labels, as a percentage.

    Every model is scored against every label without pairing them row by
    row: label totals are global (one-row scalar subqueries), and matches are
    counted from the inner join of labels with each model's accepted readings.
    A label a model did not answer, or did not answer acceptably, is a miss.
    """
    totals = labels.agg(F.count(F.lit(1)).alias("labels"),
                        *[F.count(truth).alias(f"{field}_labelled")
                          for field, truth, _ in SCORED_FIELDS])
    hits = extraction_accuracy(labels, accepted_by_model, by=("modelo",), how="inner")
    matched = hits.groupBy("modelo").agg(*[F.count_if(F.col(flag)).alias(f"{field}_matched")
                                           for field, _, flag in SCORED_FIELDS])
    wide = models.select("modelo").distinct().join(matched, "modelo", "left").select(
        "modelo",
        totals.select("labels").scalar().alias("labels"),
        *[totals.select(f"{field}_labelled").scalar().alias(f"{field}_labelled")
          for field, _, _ in SCORED_FIELDS],
        *[F.coalesce(F.col(f"{field}_matched"), F.lit(0)).cast("bigint").alias(f"{field}_matched")
          for field, _, _ in SCORED_FIELDS])
    return _stack_fields(wide, ("modelo",))


def error_breakdown(matrix: DataFrame) -> DataFrame:
    """Misses by kind: nothing extracted, some fields missing, or only wrong values."""
    missed = matrix.where(~(F.col("is_serial_match") & F.col("is_temperature_match")
                            & F.col("is_humidity_match")))
    nulls = (F.col("predicted_serial_number").isNull().cast("int")
             + F.col("predicted_temperature").isNull().cast("int")
             + F.col("predicted_humidity").isNull().cast("int"))
    kind = (F.when(nulls == 3, "all_null")
             .when(nulls > 0, "partial_null")
             .otherwise("wrong_value"))
    return missed.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("misses"))


def model_disagreements(parsed_by_model: DataFrame, production: str) -> DataFrame:
    """Accepted readings of another model that differ from the production model's, per field."""
    ok = parsed_by_model.where(F.col("ai_status") == "OK").select(
        "pdf_filename", "modelo", "serial_number", "nominal_temperature_c", "nominal_humidity_pct")
    prod = ok.where(F.col("modelo") == F.lit(production)).select(
        "pdf_filename",
        F.col("serial_number").alias("p_serial"),
        F.col("nominal_temperature_c").alias("p_temp"),
        F.col("nominal_humidity_pct").alias("p_hum"))
    other = ok.where(F.col("modelo") != F.lit(production))
    pairs = other.join(prod, "pdf_filename", "inner")

    def one_null(a, b):
        return a.isNull() != b.isNull()

    serial = (F.coalesce(rules.normalized_serial("serial_number") != rules.normalized_serial("p_serial"),
                         F.lit(False))
              | one_null(F.col("serial_number"), F.col("p_serial")))
    temp = (F.coalesce(F.abs(F.col("nominal_temperature_c") - F.col("p_temp")) > F.lit(rules.MATCH_TOLERANCE),
                       F.lit(False))
            | one_null(F.col("nominal_temperature_c"), F.col("p_temp")))
    hum = (F.coalesce(F.abs(F.col("nominal_humidity_pct") - F.col("p_hum")) > F.lit(rules.MATCH_TOLERANCE),
                      F.lit(False))
           | one_null(F.col("nominal_humidity_pct"), F.col("p_hum")))
    return (pairs.select("pdf_filename", F.col("modelo").alias("other_model"),
                         serial.alias("serial_differs"), temp.alias("temperature_differs"),
                         hum.alias("humidity_differs"))
            .where(F.col("serial_differs") | F.col("temperature_differs") | F.col("humidity_differs")))


#: Fields that a model reads from a certificate.
ANSWERED_FIELDS = ("certificate_id", "order_id", "serial_number", "calibration_date",
                   "raw_temperature", "raw_temp_u", "raw_humidity", "raw_hum_u")


def _answered_value(parsed: Column, field: str) -> Column:
    """A field's string as it is, or its number as plain decimal text; other kinds of values give NULL."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))
    plain = F.regexp_replace(F.try_variant_get(parsed, f"$.{field}", "decimal(38,18)").cast("string"), r"\.?0+$", "")
    return (F.when(kind == "STRING", F.try_variant_get(parsed, f"$.{field}", "string"))
            .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), plain))


def ungrounded_values(answers: DataFrame, texts: DataFrame, cap: int = PROMPT_TEXT_CAP) -> DataFrame:
    """Answered values that the part of the text which the model saw doesn't contain.

    ``answers`` has ``modelo``, ``pdf_filename`` and ``clean_json``. Case and outer spaces don't matter,
    and a comma equals a point. All values of a file are looked up in one plain copy of its text.
    """
    plain = lambda text: F.lower(F.translate(text, ",", "."))
    parsed = answers.select("pdf_filename", "modelo", F.try_parse_json("clean_json").alias("parsed"))
    values = F.array(*[F.struct("modelo", F.lit(f).alias("field"), _answered_value(F.col("parsed"), f).alias("value")) for f in ANSWERED_FIELDS])
    told = (parsed.select("pdf_filename", F.filter(values, lambda v: F.trim(v["value"]) != "").alias("values"))
            .groupBy("pdf_filename").agg(F.flatten(F.collect_list("values")).alias("values")))
    # The text becomes a variable of the outer function, so that it is made plain once and not for each value.
    missing = F.flatten(F.transform(F.array(plain(F.substring("raw_text", 1, cap))), lambda text: F.filter(
        "values", lambda v: ~F.contains(text, plain(F.trim(v["value"]))))))
    return (texts.select("pdf_filename", "raw_text").join(told, "pdf_filename").select("pdf_filename", F.inline(missing))
            .distinct().select("modelo", "pdf_filename", "field", "value"))
