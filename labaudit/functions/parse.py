"""Typed values from the model's text fields: dates, decimals and certificate numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/four-digit year, one or two digits for day and month.
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_DATE_FORMAT = "d/M/yyyy"

# A plain decimal: optional sign, digits and at most one point.
PLAIN_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A certificate number: four digits, "/", two digits (the year).
CERTIFICATE_ID_PATTERN = r"\A[0-9]{4}/[0-9]{2}\z"

# Characters of a valid certificate number that give the order number.
ORDER_ID_DIGITS = 4


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_date(text: Column | str) -> Column:
    """Parse trimmed ``d/M/yyyy`` text; anything else, impossible dates included, is NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(DAY_FIRST_DATE_PATTERN),
                  F.try_to_date(t, DAY_FIRST_DATE_FORMAT))


def parse_decimal_comma(text: Column | str) -> Column:
    """Every comma becomes a point; then only sign, digits and one point are accepted.

    ``23,5`` is 23.5; ``1.234,5``, units, exponents, ``NaN`` and ``inf`` are NULL.
    """
    t = F.replace(_c(text), F.lit(","), F.lit("."))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def is_valid_certificate_id(raw: Column | str, pattern: str = CERTIFICATE_ID_PATTERN) -> Column:
    """Whether the raw number is exactly four ASCII digits, ``/`` and two digits."""
    return F.coalesce(_c(raw).rlike(pattern), F.lit(False))


def certificate_id(raw: Column | str, pattern: str = CERTIFICATE_ID_PATTERN) -> Column:
    """The raw number when valid, else NULL."""
    return F.when(is_valid_certificate_id(raw, pattern), _c(raw))


def order_id_from_certificate(raw: Column | str, pattern: str = CERTIFICATE_ID_PATTERN,
                              digits: int = ORDER_ID_DIGITS) -> Column:
    """The order number printed in a valid certificate number (its first four characters)."""
    return F.when(is_valid_certificate_id(raw, pattern), F.substring(_c(raw), 1, digits))
