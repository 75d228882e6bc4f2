"""Compliance rules and extraction-match rules as column expressions.

NULL handling differs per rule on purpose:

* duty segregation is NULL ("cannot be judged") when either user is missing;
* uncertainty checks are false without a stated uncertainty and NULL without
  a floor in force;
* every other comparison with a missing side is false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed absolute difference between a labelled and a predicted measurement.
MATCH_TOLERANCE = 0.1


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def normalized_serial(serial: Column | str) -> Column:
    """Serial compared lower-cased and trimmed of spaces."""
    return F.lower(F.trim(_c(serial)))


def is_duty_segregation_compliant(calibrator: Column | str, approver: Column | str) -> Column:
    """The calibrating user differs from the approving user; NULL if either is missing."""
    return _c(calibrator) != _c(approver)


def has_missing_entry_note(entry_note: Column | str, onsite: Column | str) -> Column:
    """No entry note for work that was not on site (true is the bad case); false without an order."""
    return _false_if_null(_c(entry_note).isNull() & ~_c(onsite))


def is_date_synchronized(document_date: Column | str, calibrated_at: Column | str) -> Column:
    """The printed calibration date equals the date of the order's calibration time."""
    return _false_if_null(_c(document_date) == F.to_date(_c(calibrated_at)))


def is_serial_synchronized(document_serial: Column | str, database_serial: Column | str) -> Column:
    """Serials equal after lower-casing and trimming; false when either is missing."""
    return _false_if_null(normalized_serial(document_serial) == normalized_serial(database_serial))


def is_within_limits(value: Column | str, lower: Column, upper: Column) -> Column:
    """The value lies within the limits, both ends inclusive; false when anything is missing."""
    return _false_if_null(_c(value).between(lower, upper))


def is_uncertainty_valid(uncertainty: Column | str, floor: Column | str) -> Column:
    """The stated uncertainty is at least the floor in force.

    False without an uncertainty; NULL when no floor is in force.
    """
    u = _c(uncertainty)
    return F.when(u.isNull(), F.lit(False)).otherwise(u >= _c(floor))


def text_match(truth: Column | str, predicted: Column | str) -> Column:
    """Texts equal after lower-casing and trimming; false when either is missing."""
    return is_serial_synchronized(truth, predicted)


def tolerance_match(truth: Column | str, predicted: Column | str,
                    tolerance: float = MATCH_TOLERANCE) -> Column:
    """Absolute difference at most ``tolerance`` in doubles; false when either is missing."""
    return _false_if_null(F.abs(_c(truth) - _c(predicted)) <= F.lit(tolerance))
