"""Column builders that decode the order system's raw codes and texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Datetime text layout of the order system and of the raw snapshot log.
DATETIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Priority codes of work orders; any other code, NULL included, is normal.
PRIORITY_LABELS = {1: "High", 2: "Urgent"}
DEFAULT_PRIORITY = "Normal"


def as_text(c: Column | str) -> Column:
    """An integer key as decimal text; NULL stays NULL.

    Keys are compared as text downstream, so ``0123`` from a document never
    equals order ``123``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("bigint").cast("string")


# Exactly "YYYY-MM-DD HH:MM:SS".
DATETIME_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def datetime_from_text(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text into a zone-less timestamp; other text gives NULL.

    The value is read as a wall-clock time, independent of the session's zone;
    impossible dates such as February 30 give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DATETIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def wall_clock(value: dt.datetime) -> Column:
    """A zone-less timestamp literal with the wall-clock fields of ``value``."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def instant(value: dt.datetime) -> Column:
    """A timestamp literal for an instant; a value without a zone is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc)).cast("timestamp")


def decode_priority(code: Column | str, labels: dict[int, str] | None = None,
                    default: str = DEFAULT_PRIORITY) -> Column:
    """Priority code to label: 1 High, 2 Urgent, anything else Normal."""
    code = F.col(code) if isinstance(code, str) else code
    labels = PRIORITY_LABELS if labels is None else labels
    expr = None
    for value, label in labels.items():
        expr = (F.when(code == value, label) if expr is None
                else expr.when(code == value, label))
    return F.lit(default) if expr is None else expr.otherwise(default)


def yes_no_flag(text: Column | str, yes: str = "si") -> Column:
    """True only when the text, trimmed of spaces and lower-cased, is exactly ``yes``.

    Accented or other spellings and NULL give false.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.lower(F.trim(text)) == F.lit(yes), F.lit(False))


def int_flag(n: Column | str) -> Column:
    """``n = 1`` as a boolean; NULL stays NULL, other numbers give false."""
    n = F.col(n) if isinstance(n, str) else n
    return n == 1
