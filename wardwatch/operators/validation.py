"""Validators for canonical events.

A validator maps the canonical-event columns to an ``array<string>`` of errors
(empty when the event passes).  ``validate`` runs a list of validators without
short-circuit and concatenates their errors in order, so the validator list is a
parameter just like in a plug-in design, but every check stays a built-in
expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


Validator = Callable[[], Column]

PATIENT_REQUIRED = "Patient ID is required"
MESSAGE_REQUIRED = "Message ID is required"
TIMESTAMP_REQUIRED = "Timestamp is required"
HEART_RATE_REQUIRED = "Valid heart rate is required"

# Inclusive bounds of the range check: (field, label, low, high).
VITAL_RANGES = [
    ("heart_rate", "Heart rate", 30.0, 250.0),
    ("oxygen_saturation", "Oxygen saturation", 70.0, 100.0),
    ("temperature", "Temperature", 35.0, 42.0),
]


def format_one_decimal(x: Column) -> Column:
    """Render a double with one decimal, ties to even; NaN and infinities as nan/inf/-inf."""
    return (F.when(F.isnan(x), F.lit("nan"))
            .when(x == F.lit(float("inf")), F.lit("inf"))
            .when(x == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(F.format_string("%.1f", F.bround(x, 1))))


def required_error() -> Column:
    """The first failing required field, or null.

    Works on canonical events: ``heart_rate`` is null unless the payload sent a
    JSON number, and ``timestamp_present`` says whether a reading time was sent.
    """
    pid = F.col("patient_id")
    hr = F.col("heart_rate")
    return (F.when(pid.isNull() | (pid == F.lit("")), F.lit(PATIENT_REQUIRED))
            .when(F.col("message_id") == F.lit(""), F.lit(MESSAGE_REQUIRED))
            .when(~F.col("timestamp_present"), F.lit(TIMESTAMP_REQUIRED))
            .when(hr.isNull() | (hr <= F.lit(0.0)), F.lit(HEART_RATE_REQUIRED)))


def required_fields() -> Column:
    return F.array_compact(F.array(required_error()))


def vital_ranges(ranges: Sequence[tuple[str, str, float, float]] = tuple(VITAL_RANGES)) -> Column:
    """Every numeric vital outside its bounds (NaN counts as outside); nulls pass."""
    checks = []
    for field, label, low, high in ranges:
        x = F.col(field)
        outside = x.isNotNull() & (F.isnan(x) | (x < F.lit(low)) | (x > F.lit(high)))
        checks.append(F.when(outside, F.concat(F.lit(f"{label} out of range: "), format_one_decimal(x))))
    return F.array_compact(F.array(*checks))


DEFAULT_VALIDATORS: list[Validator] = [required_fields, vital_ranges]


def validate(events: DataFrame, validators: Sequence[Validator] = tuple(DEFAULT_VALIDATORS)) -> DataFrame:
    """Add ``errors`` (all validators' errors, in order) and ``valid``."""
    errors = F.concat(*[v() for v in validators]) if len(validators) > 1 else validators[0]()
    return events.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def error_kind(error: Column) -> Column:
    """An error's kind: its text up to the first ': ', or the whole text."""
    return F.when(error.contains(": "), F.substring_index(error, ": ", 1)).otherwise(error)
