"""Small array helpers that stay inside Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a run of anything but space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression named in a lambda would be computed again for every element;
    binding it to a lambda variable of its own avoids that.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def words_with_space(text: Column) -> Column:
    """The words of a text with the white space around them; joined, they are the text again."""
    space = r"[\x20\x09-\x0D]*"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(space + WORD + space), F.lit(0))


def total(values: Column) -> Column:
    """Sum of an array of integers as ``bigint``."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
