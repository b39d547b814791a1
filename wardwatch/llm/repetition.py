"""Quality rules on repetition: how much of a text stands inside repeated n-grams and lines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.text import Vocabulary, code_points, measure_texts, repeated_windows, totals, word_hash
from wardwatch.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
# Largest share of a text's characters that later copies of its n-grams may hold, by n-gram length.
GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20  # the same for later copies of lines

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "dup_line_share double, worst_gram_excess double")


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Later copies of lines that hold a word: their number and their characters without white space."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    if len(set(lines)) == len(lines):
        return 0, 0
    seen: set[bytes] = set()
    copies = [line for line in lines if line in seen or seen.add(line)]
    return len(copies), sum(code_points(b"".join(line.split())) for line in copies)


def _reader():
    vocabulary = Vocabulary(hash=("Q", word_hash), chars=("q", code_points))

    def measure(texts: list[bytes]) -> list:
        n = len(texts)
        counts, owner, word = vocabulary.read([text.split() for text in texts])
        hashes, chars = word["hash"], word["chars"]
        word_chars = totals(owner, chars, n)
        lines = np.array([_repeated_lines(text) for text in texts]).reshape(n, 2)
        repeat_words = totals(owner, repeated_windows(hashes, owner, 3)[0], n)
        # a text without a repeated n-gram has no longer one either, so it leaves the search
        excess, open_texts = np.full(n, -1.0), repeat_words > 0
        for length, limit in GRAM_LIMITS.items():
            kept = open_texts[owner]
            hashes, chars, owner = hashes[kept], chars[kept], owner[kept]
            inside = repeated_windows(hashes, owner, length)[1]
            share = totals(owner, chars * inside, n) / np.maximum(word_chars, 1)
            excess = np.maximum(excess, share - limit)
            open_texts = share > 0
        symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
        return [counts, word_chars.astype(np.int64), symbols, lines[:, 0], repeat_words.astype(np.int64),
                lines[:, 1] / np.maximum(word_chars, 1), excess]

    return measure


def repetition(text: Column) -> Column:
    """Repetition measures of a text, as a struct.

    Words are runs without ASCII white space.  ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    inside 3-word windows found twice or more.  ``dup_line_share`` is the share
    of characters in later copies of lines, and ``worst_gram_excess`` the largest
    excess of a later-copy share over its limit, from 5-grams to 10-grams.  A null
    text measures as an empty one: zeros, and an excess of -1.
    """
    return measure_texts(text, MEASURES, _reader)


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words inside repeated 3-word windows."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > 50 * m.n_words)


def passes(m: Column) -> Column:
    return ~base_failed(m) & (m.dup_line_share <= LINE_LIMIT) & (m.worst_gram_excess <= 0)


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass the repetition rules, unchanged and with all their columns.

    Null and empty texts fail (they are too short); repeated rows are judged alike.
    """
    return docs.filter(passes(repetition(docs["text"])))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document: one row per row of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    m = F.col("m")
    return docs.select("doc_id", repetition(docs["text"]).alias("m")).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        base_failed(m).alias("base_failed"), passes(m).alias("kept"), "m.dup_line_share", "m.worst_gram_excess")
