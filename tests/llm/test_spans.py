"""Spans of personal data and secrets against plain Python on made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from labaudit.llm import personal_data, secrets
from labaudit.llm.spans import SPAN, mask, near

# Invented fragments: none is a real address, number or credential.
FRAGMENTS = ["a.b@x-y.org", "@", ".", "é", "\n", " ", "-", "+", "+49 (30) 1234567", "4111 1111 1111 1111", "4111-1111", "10.0.0.255",
             "256.1", "1.2.3", "0", "77", "password", "API_key", "toKen", '"', "=", ": ", "abcdEFGH0123", "x/y_z.", "AKIA", "AKIAABCDEFGHIJ0123",
             "deadbeef", "0123456789abcdef", "F", "𝒳", "wörd", "s3://made-up/path", "aB3dEfGh1j" * 4]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def number(value: str) -> str:
    return re.sub("[^0-9]", "", value)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(number(m[0])) <= 19 and luhn(number(m[0]))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(number(m[0])) <= 15),
}
SECRET = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def plain_spans(text: str | None, kinds: dict) -> list[tuple[int, int, str]]:
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, ok)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "") if ok(m)]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def made_up(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(FRAGMENTS, k=draw.randint(1, 40))) for _ in range(1500)] + [None, "", "1" * 5000, "a." * 5000 + "@b.c"]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(8)


@pytest.mark.parametrize("find, column, kinds", [(personal_data.find_personal_data, "strict", PERSONAL), (secrets.find_secrets, "strong", SECRET)])
def test_certain_spans_equal_plain_matching(made_up, find, column, kinds):
    texts, rows = made_up
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r[column]] for r in find(rows).select("doc_id", column).collect()}
    wrong = [(t, got[i], plain_spans(t, kinds)) for i, t in enumerate(texts) if got[i] != plain_spans(t, kinds)]
    assert not wrong and {kind for spans in got.values() for _, _, kind in spans} == set(kinds)


def test_masking_replaces_the_spans_only(made_up):
    texts, rows = made_up
    found = secrets.find_secrets(rows).select("doc_id", "secrets", mask(F.col("text"), F.col("secrets")).alias("masked"))
    for r in found.collect():
        text, want, at = texts[r.doc_id], "", 0
        for s in r.secrets:
            if s.start >= at:
                want += text[at:s.start] + f"[{s.kind.upper()}]"
            at = max(at, s.end)
        assert r.masked == (None if text is None else want + text[at:])


def test_near_spans_equal_all_pairs(spark):
    draw = random.Random(6)
    spans = lambda: [(a := draw.randint(0, 60), 0, a + draw.randint(1, 9), "k", "v") for _ in range(draw.randint(0, 6))]
    rows = spark.createDataFrame([(i, spans(), spans()) for i in range(400)], f"i int, a array<{SPAN}>, b array<{SPAN}>")
    for scope in (-1, 0, 5):
        found = rows.select("a", "b", near(F.col("a"), F.col("b"), scope).alias("by"), near(F.col("a"), F.col("b"), scope, wanted=False).alias("off"))
        for r in found.collect():
            close = [s for s in r.a if any(s.start <= o.end + scope and o.start <= s.end + scope for o in r.b)]
            assert sorted(r.by) == sorted(close) and sorted(r.off) == sorted(s for s in r.a if s not in close)


def test_a_text_with_very_many_spans(spark):
    n = 100_000
    rows = spark.range(1).select(F.repeat(F.lit("id AKIAABCDEFGHIJ0123 tel 030 1234 5678 "), n).alias("text"))
    found = secrets.find_secrets(rows)
    got = found.select(F.size("secrets").alias("n"), mask(F.col("text"), F.col("secrets")).alias("masked")).first()
    assert got.n == n and got.masked == "id [ACCESS] tel 030 1234 5678 " * n
    assert personal_data.with_candidates(rows).select(F.size("candidates")).first()[0] == n


def test_columns_with_the_same_names(spark):
    rows = spark.createDataFrame([("deadbeef" * 2, 1, 2, 3)], "text string, _secrets int, _found int, _held int")
    for find, names in ((secrets.find_secrets, {"strong", "secrets"}), (personal_data.find_personal_data, {"strict", "spans"})):
        found = find(rows)
        assert set(found.columns) == {*rows.columns, *names} and found.select(*rows.columns).first() == rows.first()
