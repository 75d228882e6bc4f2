"""Column functions on hand-built rows with hand-computed expected values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from labaudit.functions import decode, durations, jsonfields, parse, rules, text
from labaudit.plans.parsing import triage_status


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_priority_labels(spark):
    got = values(spark, [(1,), (2,), (3,), (None,), (0,), (9,)], "p int", decode.decode_priority("p"))
    assert got == ["High", "Urgent", "Normal", "Normal", "Normal", "Normal"]


def test_yes_no_flag(spark):
    rows = [(" SI ",), ("sí",), (None,), ("si",), ("no",), ("",), ("S",), ("\tsi",)]
    got = values(spark, rows, "t string", decode.yes_no_flag("t"))
    # Only spaces are trimmed, so a tab keeps the value from matching.
    assert got == [True, False, False, True, False, False, False, False]


def test_int_flag_keeps_null(spark):
    got = values(spark, [(1,), (2,), (None,), (0,)], "n int", decode.int_flag("n"))
    assert got == [True, False, None, False]


def test_key_as_text(spark):
    got = values(spark, [(123,), (None,), (1000,)], "k bigint", decode.as_text("k"))
    assert got == ["123", None, "1000"]


def test_datetime_from_text(spark):
    rows = [("2024-03-05 10:11:12",), (None,), ("garbage",)]
    got = values(spark, rows, "t string", decode.datetime_from_text("t"))
    assert got == [dt.datetime(2024, 3, 5, 10, 11, 12), None, None]


def test_truncation_boundary(spark):
    rows = [("a" * 10000,), ("a" * 10001,), ("",)]
    got = values(spark, rows, "t string", text.is_truncated("t"))
    assert got == [False, True, False]
    assert values(spark, [("a" * 10001,)], "t string", F.length(text.truncated_text("t"))) == [10000]


def test_prompt_starts_with_instructions(spark):
    got = values(spark, [("N° 1234/25",)], "t string", text.build_prompt("t"))
    assert got[0].startswith(text.PROMPT_HEADER) and got[0].endswith("N° 1234/25")


def test_pdf_names(spark):
    rows = [("/srv/a.pdf",), ("/srv/B.PDF",), ("/srv/c.txt",), ("/srv/d.pdf.part",), ("e.Pdf",)]
    got = values(spark, rows, "p string", text.is_pdf_name(text.base_name("p")))
    assert got == [True, True, False, False, True]
    assert values(spark, [("/x/y/z.pdf",), ("plain.pdf",)], "p string", text.base_name("p")) == [
        "z.pdf", "plain.pdf"]


@pytest.mark.parametrize("answer,expected", [
    ("no braces at all", None),
    ('{"a": {"b": 1}}', None),                       # nested object: cut at the first "}"
    ("{}", "{}"),
    ('prose {"certificate_id": "1234/25"} more', '{"certificate_id": "1234/25"}'),
    ('```json\n{"a": "x",\n "b": null}\n```', '{"a": "x",\n "b": null}'),
    ("{'a': 'x'}", None),                            # single quotes
    ('{"a": "x", "a": "y"}', None),                  # repeated key
    ('{"a": "1", "b": "2"', None),                   # cut off
])
def test_clean_json(spark, answer, expected):
    assert values(spark, [(answer,)], "r string", jsonfields.clean_json("r")) == [expected]


def test_certificate_id_fallback(spark):
    rows = [('{"certificate_id": null, "id": "1234/25"}',),
            ('{"certificate_id": "", "id": "1234/25"}',),
            ('{"certificate_nro": "4321/24"}',),
            ('{"Certificate_id": "1234/25"}',)]
    parsed = jsonfields.safe_parse_json("j")
    got = values(spark, rows, "j string", jsonfields.json_key_fallback(parsed))
    assert got == ["1234/25", "", "4321/24", None]


@pytest.mark.parametrize("raw,expected", [
    ("05/03/2024", dt.date(2024, 3, 5)),
    ("5/3/2024", dt.date(2024, 3, 5)),
    (" 05/03/2024 ", dt.date(2024, 3, 5)),
    ("31/02/2024", None),
    ("2024-03-05", None),
    ("05/03/24", None),
    ("n/a", None),
    (None, None),
])
def test_day_first_date(spark, raw, expected):
    assert values(spark, [(raw,)], "d string", parse.parse_day_first_date("d")) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("23,5", 23.5), ("-6.7", -6.7), ("1.234,5", None), ("23 C", None), ("23F", None),
    ("NaN", None), ("inf", None), ("1e3", None), ("+4", 4.0), (".5", 0.5), ("", None), (None, None),
])
def test_decimal_comma(spark, raw, expected):
    assert values(spark, [(raw,)], "x string", parse.parse_decimal_comma("x")) == [expected]


@pytest.mark.parametrize("raw,valid", [
    ("1234/25", True), ("123/25", False), ("12345/25", False), ("1234/25\n", False),
    (" 1234/25", False), ("１２３４/25", False), (None, False),
])
def test_certificate_id_validation(spark, raw, valid):
    got = values(spark, [(raw,)], "r string",
                 F.struct(parse.is_valid_certificate_id("r"), parse.order_id_from_certificate("r")))
    assert (got[0][0], got[0][1]) == (valid, raw[:4] if valid else None)


def test_triage_order(spark):
    rows = [(None, None, False), ("{}", None, False), ("{}", "12/3", True),
            ("{}", "1234/25", True), ("{}", "1234/25", False), ("{}", "1234/25", None)]
    got = values(spark, rows, "j string, r string, t boolean",
                 triage_status(F.col("j"), F.col("r"), F.col("t")))
    assert got == ["ERR_JSON_NULL", "ERR_MISSING_ID", "ERR_INVALID_FORMAT", "WARN_TRUNCATED", "OK", "OK"]


def test_duty_segregation_three_valued(spark):
    rows = [("a", "b"), ("a", "a"), (None, "a"), ("a", None)]
    got = values(spark, rows, "c string, a string", rules.is_duty_segregation_compliant("c", "a"))
    assert got == [True, False, None, None]


def test_missing_entry_note(spark):
    rows = [(None, False), (None, True), ("7", False), (None, None)]
    got = values(spark, rows, "n string, o boolean", rules.has_missing_entry_note("n", "o"))
    assert got == [True, False, False, False]


def test_limits_inclusive(spark):
    rows = [(18.0,), (27.0,), (27.1,), (None,)]
    got = values(spark, rows, "v double", rules.is_within_limits("v", F.lit(18.0), F.lit(27.0)))
    assert got == [True, True, False, False]
    missing = values(spark, [(20.0,)], "v double",
                     rules.is_within_limits("v", F.lit(None).cast("double"), F.lit(None).cast("double")))
    assert missing == [False]


def test_uncertainty_floor(spark):
    rows = [(0.2, 0.202), (0.2, 0.2), (0.2, None), (None, None), (None, 0.1)]
    got = values(spark, rows, "u double, f double", rules.is_uncertainty_valid("u", "f"))
    assert got == [False, True, None, False, False]


def test_serial_match(spark):
    rows = [(" AB-1 ", "ab-1"), (None, None), ("x", None), ("ab\t", "ab")]
    got = values(spark, rows, "a string, b string", rules.is_serial_synchronized("a", "b"))
    assert got == [True, False, False, False]


def test_tolerance_in_doubles(spark):
    rows = [(23.0, 23.1), (10.0, 10.1), (None, 1.0), (5.0, 5.0)]
    got = values(spark, rows, "a double, b double", rules.tolerance_match("a", "b"))
    assert got == [False, True, False, True]


def test_days_between(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [(t0, t0 + dt.timedelta(hours=12)), (t0 + dt.timedelta(hours=12), t0), (t0, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(durations.days_between("a", "b")).collect()]
    assert got == [0.5, -0.5, None]
