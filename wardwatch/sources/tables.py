"""Batch readers for the monitoring tables.

Each table is one Parquet dataset named after its topic or role.  Readers take
the folder as an argument and return a lazily scanned DataFrame, so column
pruning and filter push-down reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SENSOR_RAW = "sensor_raw_messages"
INFERENCE_REQUESTS = "inference_requests"
INFERENCE_RESULTS = "inference_results"
VITAL_READINGS = "vital_readings"
PATIENT_ROSTER = "patient_roster"
MODEL_PARAMS = "anomaly_model_params"

# Columns of a message read from a keyed topic.
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
TOPIC_SCHEMA = ("key string, value string, topic string, partition int, "
                "offset bigint, timestamp timestamp")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer splits than there are cores.

    A small table stored as one Parquet row group scans as a single task, and
    every CPU-bound step after it (JSON parsing, scoring) would run on one
    core.  Large inputs already scan as many splits and are returned as they
    are, so this never adds a shuffle at scale.  With ``keys`` the rows are
    hash-partitioned on them, which also satisfies a later grouping on them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A topic table with the broker time as a UTC ``timestamp``, spread by message position."""
    df = read_table(spark, data_dir, name)
    return spread(df.withColumn("timestamp", F.col("timestamp").cast("timestamp")), "partition", "offset")
