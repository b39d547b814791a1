"""Replaying the vitals dataset as sensor events, without a broker.

Rows of the vitals table become the ten-field sensor event; registered roster
patients are attached by mapping roster id ``P001`` to numeric id 1; the events
then go through the same validators and enrichers as live messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions import timestamps as TS
from wardwatch.operators import enrichment as E
from wardwatch.operators import validation as V
from wardwatch.operators.joins import join_dimension
from wardwatch.sources import tables
from wardwatch.sources import vitals as VS

# Heart-rate bands: (upper bound, level); the last band has no upper bound.
ACTIVITY_BANDS = [(60.0, "resting"), (100.0, "light"), (140.0, "moderate")]
TOP_ACTIVITY = "vigorous"
RESPIRATORY_FALLBACK_DIVISOR = 4.5


def activity_level(hr: Column) -> Column:
    expr = F.when(hr.isNull(), F.lit(None).cast("string"))
    for upper, level in ACTIVITY_BANDS:
        expr = expr.when(hr < F.lit(upper), F.lit(level))
    return expr.otherwise(F.lit(TOP_ACTIVITY))


def respiratory_rate(rate: Column, hr: Column) -> Column:
    """The rate truncated toward zero, else heart rate / 4.5 truncated."""
    return F.coalesce(rate.try_cast("int"), (hr / F.lit(RESPIRATORY_FALLBACK_DIVISOR)).try_cast("int"))


def roster_number(roster_id: Column) -> Column:
    """Roster id to numeric patient id: drop the leading 'P' and zeros, read decimal digits."""
    rest = F.regexp_replace(F.regexp_replace(roster_id, r"^P", ""), r"^0+", "")
    return F.when(rest.rlike(r"^[0-9]+$"), rest.try_cast("bigint"))


def event_timestamp(ts: Column, clock: Column) -> Column:
    """Text with 'T' unchanged; other text as ISO (a bare date is midnight); null stays null."""
    parsed = ts.try_cast("timestamp")
    return (F.when(ts.isNull(), F.lit(None).cast("string"))
            .when(ts.contains("T"), ts)
            .when(parsed.isNotNull(), TS.iso_text(parsed))
            .otherwise(TS.iso_text(clock)))


def row_message_id() -> Column:
    """A UUID-shaped id per row, unique within the run and the same when a task is retried.

    It derives from the row's position in the scan, which a retried task reads
    again in the same order, so a lost executor does not change the ids.
    """
    h = F.md5(F.concat_ws("/", F.lit("vitals"), F.monotonically_increasing_id().cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def to_events(vitals: DataFrame, patient: Column | None = None, clock: Column | None = None) -> DataFrame:
    """Map vitals rows to the ten-field sensor event."""
    clock = F.current_timestamp() if clock is None else clock
    hr = F.col("heart_rate")
    pid = patient if patient is not None else F.when(
        F.col("patient_id").isNotNull(), F.format_string("P%03d", F.col("patient_id")))
    return vitals.select(
        row_message_id().alias("message_id"),
        pid.alias("patient_id"),
        event_timestamp(F.col("timestamp"), clock).alias("timestamp"),
        hr.alias("heart_rate"),
        F.col("systolic_blood_pressure").try_cast("int").alias("blood_pressure_systolic"),
        F.col("diastolic_blood_pressure").try_cast("int").alias("blood_pressure_diastolic"),
        F.col("body_temperature").alias("temperature"),
        F.col("oxygen_saturation").alias("oxygen_saturation"),
        respiratory_rate(F.col("respiratory_rate"), hr).alias("respiratory_rate"),
        activity_level(hr).alias("activity_level"))


def csv_to_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_events(VS.read_vitals(spark, data_dir))


def respiratory_rate_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    df = VS.read_vitals(spark, data_dir)
    return df.select(F.col("respiratory_rate").alias("source_rate"), "heart_rate",
                     respiratory_rate(F.col("respiratory_rate"), F.col("heart_rate")).alias("respiratory_rate"))


def activity_level_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return VS.read_vitals(spark, data_dir).select("heart_rate", activity_level(F.col("heart_rate")).alias("activity_level"))


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.PATIENT_ROSTER).withColumn(
        "patient_number", roster_number(F.col("patient_id")))


def roster_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (roster patient, vitals row) pair; the roster side is broadcast after a size check."""
    r = roster(spark, data_dir).filter(F.col("patient_number").isNotNull()).select(
        F.col("patient_id").alias("roster_id"), "patient_number",
        F.col("age").alias("r_age"), F.col("gender").alias("r_gender"),
        F.col("weight_kg").alias("r_weight_kg"), F.col("height_m").alias("r_height_m"))
    v = VS.read_vitals(spark, data_dir).withColumnRenamed("patient_id", "patient_number")
    return join_dimension(v, r, "patient_number", "inner")


def roster_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_pairs(spark, data_dir).select(
        F.col("roster_id").alias("patient_id"), "patient_number",
        F.col("timestamp").alias("reading_time"), "heart_rate",
        F.col("r_age").alias("age"), F.col("r_gender").alias("gender"),
        F.col("r_weight_kg").alias("weight_kg"), F.col("r_height_m").alias("height_m"))


def roster_skipped_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    r = roster(spark, data_dir)
    seen = VS.read_vitals(spark, data_dir).select(F.col("patient_id").alias("patient_number")).distinct()
    unparseable = r.filter(F.col("patient_number").isNull()).select("patient_id", F.lit("unparseable").alias("reason"))
    parsed = r.filter(F.col("patient_number").isNotNull())
    no_rows = parsed.join(seen, "patient_number", "left_anti").select("patient_id", F.lit("no_readings").alias("reason"))
    return unparseable.unionByName(no_rows)


def replayed_events(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    """Roster patients' vitals rows as events, validated (``errors``, ``valid``)."""
    pairs = roster_pairs(spark, data_dir)
    ev = to_events(pairs, patient=F.col("roster_id"), clock=clock)
    ev = ev.withColumn("timestamp_present", F.col("timestamp").isNotNull() & (F.col("timestamp") != F.lit("")))
    return V.validate(ev).withColumn("hrv", F.lit(None).cast("double"))


def vitals_csv_to_validated(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    valid = E.enrich(replayed_events(spark, data_dir, clock).filter(F.col("valid")),
                     [E.enrich_hrv], clock)
    return valid.select(
        "patient_id", F.col("timestamp").try_cast("timestamp").alias("valid_time"), "heart_rate",
        "blood_pressure_systolic", "blood_pressure_diastolic", "temperature", "oxygen_saturation",
        "respiratory_rate", "activity_level", "hrv")


def replay_rejects(spark: SparkSession, data_dir: str, clock: Column | None = None) -> DataFrame:
    """Replayed rows that fail validation, with their errors joined by ', ' (the quarantine)."""
    bad = replayed_events(spark, data_dir, clock).filter(~F.col("valid"))
    return bad.select("message_id", "patient_id", "timestamp", "heart_rate",
                      F.array_join("errors", ", ").alias("reason"))
