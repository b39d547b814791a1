"""The corpus pipeline: from raw documents to a mixed training corpus.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again for the next one.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.contamination import drop_contaminated
from wardwatch.llm.near_duplicates import drop_near_duplicates
from wardwatch.llm.repeated_lines import drop_repeated_lines
from wardwatch.llm.repetition import drop_repetitive
from wardwatch.llm.source_mix import mixed_texts
from wardwatch.session import run_folder
from wardwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are too short or repeat themselves go."""
    return drop_repetitive(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of whole lines that an earlier document holds are cut out of the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat test items in a twentieth of their words or more go; others lose the repeated passages."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents in blocks of equal size, scheduled by source weights."""
    return mixed_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; results between stages go to the cluster's shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if number < len(STAGES) - 1:
            path = os.path.join(folder, str(number))
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
