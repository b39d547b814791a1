"""Enrichers for valid events.

Each enricher is a ``DataFrame -> DataFrame`` step that fills or stamps one
field; ``enrich`` applies a list of them in order, each seeing the previous
output.  Supplied values are never overwritten, except ``processed_at``, which
is always the job clock.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Enricher = Callable[[DataFrame], DataFrame]

HRV_MIN, HRV_MAX = 20.0, 200.0


def hrv_from_heart_rate(hr: Column) -> Column:
    """6000 / heart rate, clamped to [20, 200]; null unless heart rate > 0."""
    return F.when(hr > 0, F.greatest(F.lit(HRV_MIN), F.least(F.lit(HRV_MAX), F.lit(6000.0) / hr)))


def bmi_from(weight: Column, height: Column) -> Column:
    """weight / height^2 rounded to 2 decimals (ties to even); null unless height > 0."""
    return F.when(weight.isNotNull() & (height > 0), F.bround(weight / (height * height), 2))


def enrich_hrv(df: DataFrame) -> DataFrame:
    return df.withColumn("hrv", F.coalesce(F.col("hrv"), hrv_from_heart_rate(F.col("heart_rate"))))


def enrich_bmi(df: DataFrame) -> DataFrame:
    return df.withColumn("bmi", F.coalesce(F.col("bmi"), bmi_from(F.col("weight_kg"), F.col("height_m"))))


def enrich_activity_default(df: DataFrame) -> DataFrame:
    a = F.col("activity_level")
    return df.withColumn("activity_level", F.when(a.isNull() | (a == F.lit("")), F.lit("unknown")).otherwise(a))


def processed_at_enricher(clock: Column | None = None) -> Enricher:
    """Stamp ``processed_at`` with the clock in epoch milliseconds (default: now)."""
    def enrich_processed_at(df: DataFrame) -> DataFrame:
        c = F.current_timestamp() if clock is None else clock
        return df.withColumn("processed_at", F.unix_millis(c))
    return enrich_processed_at


def default_enrichers(clock: Column | None = None) -> list[Enricher]:
    return [enrich_hrv, enrich_bmi, enrich_activity_default, processed_at_enricher(clock)]


def enrich(df: DataFrame, enrichers: Sequence[Enricher] | None = None, clock: Column | None = None) -> DataFrame:
    for step in (default_enrichers(clock) if enrichers is None else enrichers):
        df = df.transform(step)
    return df
