"""Reading the model's JSON answer: locate the object, validate it, read its keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# From the first "{" to the next "}", across lines.
FIRST_OBJECT_PATTERN = r"(?s)\{.*?\}"

# Keys that may hold the certificate number, in order of preference.
CERTIFICATE_ID_KEYS = ("certificate_id", "certificate_nro", "id")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_json_object(response: Column | str) -> Column:
    """Text from the first ``{`` to the next ``}``; NULL when there is none.

    A nested object or a ``}`` inside a string ends the match early, so such
    answers do not parse afterwards.
    """
    return F.regexp_substr(_c(response), F.lit(FIRST_OBJECT_PATTERN))


def safe_parse_json(text: Column | str) -> Column:
    """Parse JSON text into a variant; malformed text, repeated keys or single quotes give NULL."""
    return F.try_parse_json(_c(text))


def clean_json(response: Column | str) -> Column:
    """The answer's first JSON object as text, when it is valid JSON; else NULL."""
    obj = extract_json_object(response)
    return F.when(safe_parse_json(obj).isNotNull(), obj)


def json_field(parsed: Column | str, key: str) -> Column:
    """A top-level key of a parsed object as text (case-sensitive; JSON null is NULL)."""
    return F.try_variant_get(_c(parsed), f"$.{key}", "string")


def json_key_fallback(parsed: Column | str, keys: Sequence[str] = CERTIFICATE_ID_KEYS) -> Column:
    """The first present key among ``keys``, even when its value is empty or invalid."""
    return F.coalesce(*[json_field(parsed, k) for k in keys])
