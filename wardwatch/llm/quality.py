"""Quality scores from boosted trees over statistics of the text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.labelled import hash_fold, labelled_sample
from wardwatch.llm.text import (Vocabulary, code_points, measure_texts, mixed, repeated_windows, totals,
                                word_hash)
from wardwatch.llm.trees import Trees, fit_trees
from wardwatch.sources.tables import read_table

TRAIN_ROWS = 20_000
FOLDS, HELD_OUT = 3, 1


def _capitals(word: bytes) -> bool:
    letters = "".join(filter(str.isalpha, word.decode("utf-8", "replace")))
    return len(letters) > 1 and letters.isupper()


# Averages over the words of a text
WORD_TRAITS = {
    "chars": ("q", code_points),
    "capitals": ("b", _capitals),
    "symbols": ("b", lambda w: len(w) > len(w.translate(None, b"#*$%&|<>@^~=+_\\"))),
    "only_marks": ("b", lambda w: w.isascii() and not any(map(str.isalnum, w.decode()))),
    "exclaims": ("b", lambda w: w.endswith(b"!")),
    "stops": ("b", lambda w: w.endswith((b".", b",", b";", b":", b"?"))),
    "digits": ("b", lambda w: any(48 <= c <= 57 for c in w)),
    "beyond_ascii": ("b", lambda w: not w.isascii()),
}


def _statistics_reader():
    vocabulary = Vocabulary(hash=("Q", word_hash), **WORD_TRAITS)

    def measure(texts: list[bytes]) -> np.ndarray:
        """One row per text, one column per statistic."""
        n = len(texts)
        counts, owner, word = vocabulary.read([text.split() for text in texts])
        per_word = 1 / np.maximum(counts, 1)
        hashes = word["hash"]
        keys = np.unique(mixed(hashes + mixed(owner.astype(np.uint64))), return_index=True)[1]
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        lines = np.array([text.count(b"\n") + 1 for text in texts], float)
        columns = [np.log1p(counts), np.log1p(lines), lines * per_word,
                   np.bincount(owner[keys], minlength=n) * per_word,
                   totals(owner, again, n) * per_word,
                   totals(owner, repeated_windows(hashes, owner, 3)[0], n) * per_word]
        columns += [totals(owner, word[name], n) * per_word for name in WORD_TRAITS]
        return np.stack(columns, axis=1)

    return measure


def _features(text: Column) -> Column:
    def reader():
        measure = _statistics_reader()
        return lambda texts: [list(measure(texts))]

    return measure_texts(text, "x array<double>", reader).x


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality",
                      max_rows: int = TRAIN_ROWS) -> Trees:
    """Fit trees on at most ``max_rows`` labelled documents; only this sample's statistics reach the driver."""
    rows = labelled_sample(docs, labels, label, max_rows).select(_features(F.col("text")).alias("x"), "y").toPandas()
    x = np.stack(rows.x.to_list()) if len(rows) else np.zeros((0, len(WORD_TRAITS) + 6))
    return fit_trees(x, rows.y.to_numpy(float))


def quality_score(text: Column, model: Trees) -> Column:
    """Probability that a text is of good quality; a null text scores as an empty one."""
    def reader():
        measure = _statistics_reader()
        return lambda texts: [model.score(measure(texts))]

    return measure_texts(text, "score double", reader).score


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the model learns from two of three id folds and never from the held-out one."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    fold = hash_fold(F.col("doc_id"), FOLDS)
    model = fit_quality_model(docs, labels.filter(fold != HELD_OUT))
    return docs.select("doc_id", F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"),
                       quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
