"""Samples of labelled documents: which rows may teach a model, and which are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def hash_fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts with their labels: ``text, y``, for at most ``rows`` labelled documents.

    The sample takes the ids with the smallest hashes, so it is the same in every
    run.  Rows without an id or label teach nothing.
    """
    if rows > MAX_BROADCAST_ROWS:
        raise ValueError(f"a sample may have at most {MAX_BROADCAST_ROWS} rows")
    chosen = (labels.select(F.col("doc_id").alias("sample_id"), F.col(label).cast("int").alias("y"))
              .filter("sample_id IS NOT NULL AND y IS NOT NULL")
              .orderBy(F.xxhash64("sample_id"), "sample_id", "y").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("sample_id")).select("text", "y")
