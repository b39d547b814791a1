"""Removal of passages that occur more than once in a corpus, down to the single word.

A passage is a window of 35 consecutive words.  Comparing all windows would
shuffle a row per word, so every window is first filed under its *anchor*: the
8-word phrase with the smallest hash inside it.  Equal windows have equal anchors,
and neighbouring windows mostly share one, so a text gives one *run* of windows
per 14 words or so.  Only runs whose anchor occurs again are looked at further:
runs that occur again as a whole are repeated throughout, and the windows of the
others are compared one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.text import MULTIPLIER, Vocabulary, measure_texts, mixed, window_hashes, word_hash
from wardwatch.session import cut_lineage
from wardwatch.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2 ** 64))


def _span_hashes(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the words from ``start`` to ``stop``, for any number of spans, from running sums."""
    def powers(base: np.uint64) -> np.ndarray:
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(hashes), base)]))

    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes) * powers(MULTIPLIER)[:-1])])
    return mixed((sums[stop] - sums[start]) * powers(INVERSE)[start] + (stop - start).astype(np.uint64))


def _windows_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: owner, first window, number of windows, anchor, content."""
    nothing = np.zeros(0, np.int64)
    if len(hashes) < WINDOW_WORDS:
        return nothing, nothing, nothing, nothing, nothing
    phrases = mixed(window_hashes(hashes, np.zeros(len(hashes), np.int8), ANCHOR_WORDS)[0])
    bits = np.uint64(len(phrases).bit_length())
    places = np.arange(len(phrases), dtype=np.uint64)
    smallest = _windows_minimum((phrases >> bits << bits) | places, WINDOW_WORDS - ANCHOR_WORDS + 1)
    place = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.flatnonzero(owner[:len(place)] == owner[WINDOW_WORDS - 1:])
    if not len(starts):
        return nothing, nothing, nothing, nothing, nothing
    anchors, owners = place[starts], owner[starts]
    first = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])]))
    start, windows = starts[first], np.diff(np.append(first, len(starts)))
    content = _span_hashes(hashes, start, start + windows + WINDOW_WORDS - 1)
    return owners[first], start, windows, phrases[anchors[first]].view(np.int64), content.view(np.int64)


def _run_reader():
    vocabulary = Vocabulary(hash=("Q", word_hash))

    def measure(texts: list[bytes]) -> list:
        counts, owner, word = vocabulary.read([text.split() for text in texts])
        of, start, windows, anchor, content = window_runs(word["hash"], owner)
        start = start - (np.cumsum(counts) - counts)[of]
        cuts = np.searchsorted(of, np.arange(1, len(texts)))
        return [np.split(x, cuts) for x in (start, windows, anchor, content)]

    return measure


def _window_reader():
    vocabulary = Vocabulary(hash=("Q", word_hash))

    def measure(texts: list[bytes], wanted: list[list[dict]]) -> list:
        """Hashes of the windows of the wanted runs."""
        counts, _, word = vocabulary.read([text.split() for text in texts])
        first = np.repeat(np.cumsum(counts) - counts, [len(runs) for runs in wanted])
        start = first + np.array([run["start"] for runs in wanted for run in runs], np.int64)
        windows = np.array([run["windows"] for runs in wanted for run in runs], np.int64)
        ends = np.cumsum(windows)
        each = np.repeat(start - (ends - windows), windows) + np.arange(windows.sum())
        hashes = np.split(_span_hashes(word["hash"], each, each + WINDOW_WORDS).view(np.int64), ends[:-1])
        out, at = [], 0
        for runs in wanted:
            out.append(hashes[at:at + len(runs)])
            at += len(runs)
        return [out]

    return measure


def _removal_reader():
    def measure(texts: list[bytes], spans: list[list[dict] | None]) -> list:
        counts, removed, kept_texts = [], [], []
        for text, found in zip(texts, spans, strict=True):
            words = text.split()
            kept, at = [], 0
            for span in sorted((s["start"], s["stop"]) for s in found or ()):
                kept += words[at:span[0]]
                at = max(at, span[1])
            kept += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(kept))
            kept_texts.append(b" ".join(kept).decode("utf-8", "replace"))
        return [counts, removed, kept_texts]

    return measure


def _row_key() -> Column:
    """Rows with equal ids and texts share a key: they have the same result."""
    return F.xxhash64("doc_id", "text")


def _with_runs(docs: DataFrame) -> DataFrame:
    runs = measure_texts(F.col("text"), "start array<int>, windows array<int>, anchor array<long>, content array<long>", _run_reader)
    return docs.select(_row_key().alias("key"), runs.alias("r")).select(
        "key", F.explode(F.arrays_zip("r.start", "r.windows", "r.anchor", "r.content")).alias("r")).select("key", "r.*")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word ranges inside repeated windows: ``(key, spans)`` for the rows of ``docs`` that have any."""
    runs = _with_runs(docs)
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"))
    # written first: a join against an aggregate in the same stage could not split a frequent anchor
    anchors = cut_lineage(anchors.filter("n > 1").select("anchor", (F.col("least") != F.col("most")).alias("varied")))
    again = cut_lineage(runs.join(anchors, "anchor"))
    contents = cut_lineage(again.groupBy("anchor", "content", "windows", "varied").agg(
        F.count("*").alias("n"), F.min("key").alias("key"), F.min_by("start", "key").alias("start")))
    # runs that occur again as a whole
    whole = again.join(contents.filter("n > 1").select("anchor", "content", "windows"), ["anchor", "content", "windows"])
    spans = whole.select("key", "start", (F.col("start") + F.col("windows") + WINDOW_WORDS - 1).alias("stop"))
    # the others: window by window, against one example of every run with the same anchor
    wanted = contents.filter("varied").groupBy("key").agg(F.collect_list(F.struct("start", "windows", "n")).alias("runs"))
    examples = docs.select(_row_key().alias("key"), "text").join(wanted, "key").dropDuplicates(["key"])
    hashes = measure_texts(F.col("text"), "hashes array<array<long>>", _window_reader, F.col("runs")).hashes
    windows = examples.select("key", F.explode(F.arrays_zip("runs", hashes.alias("hashes"))).alias("r")).select(
        "key", "r.runs.start", "r.runs.n", F.posexplode("r.hashes").alias("i", "window"))
    windows = cut_lineage(windows.select("window", "n", "key", (F.col("start") + F.col("i")).alias("start")))
    twice = windows.groupBy("window").agg(F.sum("n").alias("total")).filter("total > 1").select("window")
    single = windows.filter("n = 1").join(twice, "window").select("key", "start", (F.col("start") + WINDOW_WORDS).alias("stop"))
    return spans.union(single).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts without their repeated passages: ``(doc_id, n_words, n_removed, text)`` for every row of ``docs``.

    Words are runs without ASCII white space.  A word goes when it lies in 35
    consecutive words that start anywhere else as well, in the same text or another,
    first occurrences included; the kept words are joined by one space.  Texts of
    fewer words keep them all, and a null text counts as an empty one.  Repeated
    rows are copies of each other, so long texts lose all their words.
    """
    spans = repeated_spans(docs).withColumnRenamed("key", "of")
    rows = docs.select("doc_id", "text").join(spans, _row_key() == F.col("of"), "left")
    done = measure_texts(F.col("text"), "n_words long, n_removed long, text string", _removal_reader, F.col("spans"))
    return rows.select("doc_id", done.alias("d")).select("doc_id", "d.*")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated, and a digest of what stays."""
    kept = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
