"""Small helpers shared by the tests."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def topic_folder(spark: SparkSession, table: str, rows: list[tuple], name: str = "t") -> str:
    """Write made-up topic rows (key, value, partition, offset, seconds) as a one-table data folder."""
    folder = tempfile.mkdtemp(prefix="wardwatch-topic-")
    pdf = pd.DataFrame(rows, columns=["key", "value", "partition", "offset", "secs"])
    df = spark.createDataFrame(pdf).selectExpr(
        "key", "value", f"'{name}' AS topic", "CAST(partition AS INT) AS partition", "CAST(offset AS BIGINT) AS offset",
        "timestamp_micros(CAST(secs * 1000000 AS BIGINT)) AS timestamp")
    df.write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def rows_by(df: DataFrame, *keys: str) -> dict:
    out = {}
    for r in df.collect():
        d = r.asDict(recursive=True)
        out[tuple(d[k] for k in keys) if len(keys) > 1 else d[keys[0]]] = d
    return out
