"""The vitals dataset: declared schema, by-name reading, event field names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.sources import tables

# Columns of the vitals dataset as stored (snake-case CSV headers), in order.
VITALS_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("heart_rate", T.DoubleType()),
    T.StructField("respiratory_rate", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("body_temperature", T.DoubleType()),
    T.StructField("oxygen_saturation", T.DoubleType()),
    T.StructField("systolic_blood_pressure", T.DoubleType()),
    T.StructField("diastolic_blood_pressure", T.DoubleType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("height_m", T.DoubleType()),
    T.StructField("derived_hrv", T.DoubleType()),
    T.StructField("derived_pulse_pressure", T.DoubleType()),
    T.StructField("derived_bmi", T.DoubleType()),
    T.StructField("derived_map", T.DoubleType()),
    T.StructField("risk_category", T.StringType()),
])
VITALS_COLUMNS = [f.name for f in VITALS_SCHEMA.fields]
NUMERIC_COLUMNS = [f.name for f in VITALS_SCHEMA.fields if not isinstance(f.dataType, T.StringType)]

# Dataset column -> event field name, where they differ.
EVENT_NAMES = {
    "body_temperature": "temperature",
    "systolic_blood_pressure": "blood_pressure_systolic",
    "diastolic_blood_pressure": "blood_pressure_diastolic",
    "derived_hrv": "hrv",
    "derived_pulse_pressure": "pulse_pressure",
    "derived_bmi": "bmi",
    "derived_map": "map",
}


def conform(df: DataFrame, schema: T.StructType = VITALS_SCHEMA) -> DataFrame:
    """Select the declared columns by name and cast them; fail if any is missing."""
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"vitals input lacks required columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vitals table of a data folder, conformed to the declared schema."""
    return tables.spread(conform(tables.read_table(spark, data_dir, tables.VITAL_READINGS)))


def read_vitals_csv(spark: SparkSession, path: str) -> DataFrame:
    """A vitals CSV with a header row, matched by column name rather than position.

    Every cell is read as text and cast to its declared type, so a reordered
    file reads correctly and a file lacking a column fails loudly.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return conform(raw)


# Order of the columns under their event names.
EVENT_ORDER = [
    "patient_id", "timestamp", "heart_rate", "respiratory_rate", "temperature", "oxygen_saturation",
    "blood_pressure_systolic", "blood_pressure_diastolic", "age", "gender", "weight_kg", "height_m",
    "hrv", "pulse_pressure", "bmi", "map", "risk_category",
]


def with_event_names(vitals: DataFrame) -> DataFrame:
    renamed = vitals.select(*[F.col(c).alias(EVENT_NAMES.get(c, c)) for c in vitals.columns])
    return renamed.select(*EVENT_ORDER)
