"""Toxicity scores from weak supervision.

Many weak voters (lexicons and patterns) are combined by a generative label
model, and a linear classifier over all terms of a text learns from the labels
that the model finds most likely.  The classifier also weighs terms that no
lexicon holds.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.contamination import NORMALISED
from wardwatch.llm.labelled import hash_fold, labelled_sample
from wardwatch.llm.text import Vocabulary, measure_texts, totals, word_hash
from wardwatch.sources.tables import read_table

TRAIN_ROWS = 15_000
FOLDS, HELD_OUT = 5, 0
TERMS = 1 << 20  # terms are told apart by 20 bits of their hash
STEM_CHARS = 5
LEARNED_LEXICONS = 24

# Insults that are common in English; lexicons of other languages are learned from labelled documents.
INSULTS = ("bastard clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic "
           "pig scum stupid trash ugly vermin worthless").split()
PATTERNS = {
    "shouting": re.compile(rb"(?:\b[A-Z]{3,}\b[^a-z]{1,3}){4}"),
    "many exclamation marks": re.compile(rb"!\s*!"),
    "masked letters": re.compile(rb"\b[A-Za-z]+[*#@$%]{2,}[A-Za-z]+\b"),
    "order to leave or be silent": re.compile(rb"\b(?:shut up|get lost|go away|drop dead)\b", re.I),
}


def _term(word: bytes) -> int:
    return word_hash(word) % TERMS


def _stem(word: bytes) -> int:
    """The term of a word's first letters, apart from the terms of whole words."""
    return _term(b"^" + word.decode("utf-8", "replace")[:STEM_CHARS].encode())


def _terms_reader():
    vocabulary = Vocabulary(word=("l", _term), stem=("l", _stem))
    patterns = [(pattern, _term(b"?" + name.encode())) for name, pattern in PATTERNS.items()]

    def terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, term) pairs, sorted by text."""
        _, owner, word = vocabulary.read([text.translate(NORMALISED).split() for text in texts])
        seen = [i * TERMS + term for i, text in enumerate(texts) for pattern, term in patterns if pattern.search(text)]
        pairs = np.unique(np.concatenate([owner * TERMS + word["word"], owner * TERMS + word["stem"],
                                          np.array(seen, np.int64)]))
        return pairs // TERMS, pairs % TERMS

    return terms


class LinearModel(NamedTuple):
    bias: float
    weights: np.ndarray  # one per term


def _lexicons(term: np.ndarray, y: np.ndarray, of: np.ndarray) -> list[np.ndarray]:
    """Voters' terms: single insults and patterns, and terms that mark toxic labels, dealt to several lexicons."""
    toxic, all_rows = np.bincount(term, y[of], TERMS), np.bincount(term, minlength=TERMS)
    learned = np.flatnonzero((toxic >= 5) & (toxic >= 0.8 * all_rows))
    given = [np.array([_term(word.encode())]) for word in INSULTS]
    given += [np.array([_term(b"?" + name.encode())]) for name in PATTERNS]
    return [v for v in [*given, *(learned[learned % LEARNED_LEXICONS == k] for k in range(LEARNED_LEXICONS))] if len(v)]


def _votes(term: np.ndarray, of: np.ndarray, rows: int, lexicons: list[np.ndarray]) -> np.ndarray:
    held = np.zeros(TERMS, bool)
    held[np.concatenate(lexicons)] = True
    held = held[term]
    term, of, votes = term[held], of[held], np.zeros((rows, len(lexicons)))
    for j, lexicon in enumerate(lexicons):
        votes[of[np.isin(term, lexicon)], j] = 1
    return votes


def likely_labels(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of label 1 per row under a generative model of the votes.

    Expectation maximisation estimates how often each voter votes under either
    label.  A voter that stays silent abstains; only when all do is their silence
    evidence.  Voters that agree beyond what the labels explain count for less: a
    voter's evidence is divided by one plus its correlations with the others.
    """
    rate = votes.mean(axis=0)
    on = np.stack([rate * 0.3 + 1e-4, np.minimum(0.9, rate * 3 + 1e-2)])  # vote rates under labels 0 and 1
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    share = np.ones(votes.shape[1])
    posterior = np.full(len(votes), prior)
    unvoted = votes.sum(axis=1) == 0
    for _ in range(rounds):
        fired, silent = np.log(on[1] / on[0]), np.log((1 - on[1]) / (1 - on[0]))
        odds = np.log(prior / (1 - prior)) + votes @ (share * fired) + unvoted * (share @ silent)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        both = np.stack([1 - posterior, posterior])
        on = np.clip((both @ votes + 0.02 * rate + 1e-3) / (both.sum(axis=1)[:, None] + 0.1), 1e-5, 1 - 1e-5)
        rest = votes - both.T @ on
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        alike = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        share = 1 / alike.sum(axis=1).clip(1)
    return posterior


def _fit_linear(term: np.ndarray, of: np.ndarray, y: np.ndarray, rounds: int = 150, decay: float = 1e-3) -> LinearModel:
    """Logistic regression of soft labels ``y`` on the terms that go with them."""
    rows, mean = len(y), float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    count = np.bincount(term, minlength=TERMS)
    surprise = (np.bincount(term, y[of], TERMS) - count * mean) / np.sqrt(count * mean * (1 - mean) + 1e-9)
    used = (count >= 4) & (np.abs(surprise) >= 5)
    kept = used[term]
    term, of = term[kept], of[kept]
    weights, bias = np.zeros(TERMS), np.log(mean / (1 - mean))
    speed, bias_speed = np.full(TERMS, 1e-8), 1e-8
    for _ in range(rounds):
        error = y - 1 / (1 + np.exp(-(bias + totals(of, weights[term], rows))))
        slope = np.bincount(term, error[of], TERMS) / rows - decay * weights / 10
        speed += slope ** 2
        bias_speed += error.mean() ** 2
        weights += 0.3 * slope / np.sqrt(speed)
        bias += 0.1 * error.mean() / np.sqrt(bias_speed)
    return LinearModel(float(bias), weights)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                       max_rows: int = TRAIN_ROWS) -> LinearModel:
    """Fit on at most ``max_rows`` labelled documents; only the numbers of their terms reach the driver."""
    def reader():
        terms = _terms_reader()

        def measure(texts):
            of, term = terms(texts)
            return [np.split(term, np.searchsorted(of, np.arange(1, len(texts))))]

        return measure

    rows = labelled_sample(docs, labels, label, max_rows).select(
        measure_texts(F.col("text"), "terms array<int>", reader).terms.alias("terms"), "y").toArrow()
    y = rows["y"].to_numpy().astype(float)
    if not len(y) or y.min() == y.max():
        return LinearModel(8.0 * (y.mean() - 0.5) if len(y) else 0.0, np.zeros(TERMS))
    lists = rows["terms"].combine_chunks()
    term, of = lists.flatten().to_numpy(), np.repeat(np.arange(len(y), dtype=np.int32), pc.list_value_length(lists).to_numpy())
    votes = _votes(term, of, len(y), _lexicons(term, y, of))
    return _fit_linear(term, of, likely_labels(votes, y.mean()))


def toxicity_score(text: Column, model: LinearModel) -> Column:
    """Probability that a text is toxic; a null text scores as an empty one."""
    bias, used = model.bias, np.flatnonzero(model.weights)
    values = model.weights[used]

    def reader():
        weights, terms = np.zeros(TERMS), _terms_reader()
        weights[used] = values

        def measure(texts):
            of, term = terms(texts)
            return [1 / (1 + np.exp(-(bias + totals(of, weights[term], len(texts)))))]

        return measure

    return measure_texts(text, "score double", reader).score


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the model learns from four of five id folds and never from the held-out one."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    fold = hash_fold(F.col("doc_id"), FOLDS)
    model = fit_toxicity_model(docs, labels.filter(fold != HELD_OUT))
    return docs.select("doc_id", F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"),
                       toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
