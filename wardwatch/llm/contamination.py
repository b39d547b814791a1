"""Benchmark decontamination: passages of test items inside training documents.

Test items stay a distributed table of any size.  Hashes of their windows, as a
filter of bounded size, tell which texts may repeat an item.  Only those texts meet
the items that share a window with them, in groups of bounded size, and each group
follows its texts through a suffix automaton of its items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.automaton import SuffixAutomaton
from wardwatch.llm.text import MULTIPLIER, Vocabulary, measure_texts, word_hash
from wardwatch.session import cut_lineage
from wardwatch.sources.tables import read_table

WINDOW_WORDS = 13
SHARD_BYTES = 1 << 20  # item text per automaton
PART_BYTES = 32 << 20  # document text that a task follows through one automaton
FILTER_BITS = 29       # the filter takes 64 MB at most; beyond that more texts are looked up in vain
PROBES = 4
BROADCAST_SPANS = 1_000_000

# Lower-cases A-Z, keeps digits and everything beyond ASCII, and turns the rest into spaces.
NORMALISED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))


def _runs(hashes: np.ndarray, owner: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all runs of 1 to ``longest`` words, as ``(length, hashes, first words)``; runs never span two texts."""
    rolled = np.zeros(len(hashes), np.uint64)
    for more in range(min(longest, len(hashes))):
        last = len(hashes) - more
        rolled = rolled[:last] * MULTIPLIER + hashes[more:]
        rolled ^= rolled >> np.uint64(32)
        yield more + 1, rolled, np.flatnonzero(owner[:last] == owner[more:])


def _per_text(found: list[tuple[np.ndarray, np.ndarray]], texts: int) -> list[np.ndarray]:
    """Distinct hashes of each text, from pairs of arrays ``(hashes, texts)``."""
    pairs = np.zeros(sum(len(h) for h, _ in found), [("text", np.int64), ("hash", np.int64)])
    if found:
        pairs["hash"] = np.concatenate([h for h, _ in found]).view(np.int64)
        pairs["text"] = np.concatenate([t for _, t in found])
    pairs = np.unique(pairs)
    return np.split(pairs["hash"], np.searchsorted(pairs["text"], np.arange(1, texts)))


def _item_windows(text: Column, window: int) -> Column:
    """Number of words and hashes of the windows of an item; one of fewer words is one window."""
    def reader():
        vocabulary = Vocabulary(hash=("Q", word_hash))

        def measure(texts: list[bytes]) -> list:
            counts, owner, word = vocabulary.read([text.translate(NORMALISED).split() for text in texts])
            found = []
            for length, rolled, starts in _runs(word["hash"], owner, window):
                starts = starts[np.minimum(counts, window)[owner[starts]] == length]
                found.append((rolled[starts], owner[starts]))
            return [counts, _per_text(found, len(texts))]

        return measure

    return measure_texts(text, "n_words long, windows array<long>", reader)


def _window_filter(windows: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of ``2 ** bits`` bits over the hashes in ``windows(window)``, as 64-bit numbers."""
    mask = (1 << bits) - 1
    probes = F.transform(F.sequence(F.lit(0), F.lit(PROBES - 1)), lambda i: (
        F.col("window").bitwiseAND(mask) + i * F.shiftrightunsigned("window", 32).bitwiseAND(mask)).bitwiseAND(mask))
    cells = windows.select(F.explode(probes).alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("held")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[cells["cell"].to_numpy()] = cells["held"].to_numpy()
    return out.view(np.uint64)


def _may_hold(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that the filter does not rule out."""
    mask, left = np.uint64(len(cells) * 64 - 1), np.arange(len(hashes))
    for i in range(PROBES):
        at = hashes[left]
        bit = ((at & mask) + np.uint64(i) * ((at >> np.uint64(32)) & mask)) & mask
        left = left[(cells[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1]
    return left


def _candidate_windows(text: Column, cells, lengths: set[int]) -> Column:
    """Number of words of a text, and the hashes of its runs of words that may be windows of items."""
    def reader():
        vocabulary = Vocabulary(hash=("Q", word_hash))

        def measure(texts: list[bytes]) -> list:
            counts, owner, word = vocabulary.read([text.translate(NORMALISED).split() for text in texts])
            found = []
            for length, rolled, starts in _runs(word["hash"], owner, max(lengths, default=0)):
                if length in lengths:
                    starts = starts[_may_hold(cells.value, rolled[starts])]
                    found.append((rolled[starts], owner[starts]))
            return [counts, _per_text(found, len(texts))]

        return measure

    return measure_texts(text, "n_words long, windows array<long>", reader)


def _follow(window: int):
    def follow(texts: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        """Spans and item ids of the texts of one group, by the automaton of its items."""
        if texts.empty or items.empty:
            return pd.DataFrame(columns=["text_key", "spans", "items"], dtype=object)
        words: dict[bytes, bytes] = {}  # equal words share one object, so that look-ups compare by identity
        automaton = SuffixAutomaton([
            (item, [words.setdefault(w, w) for w in bytes(text).translate(NORMALISED).split()])
            for item, text in zip(items["item_id"], items["text"], strict=True)], window)
        rows = []
        for key, text in zip(texts["text_key"], texts["text"], strict=True):
            spans, ids = automaton.occurrences(bytes(text).translate(NORMALISED).split())
            if spans:
                rows.append((key, [{"start": a, "stop": b} for a, b in spans], [i for i in ids if isinstance(i, str)]))
        return pd.DataFrame(rows, columns=["text_key", "spans", "items"], dtype=object)

    return follow


def text_key(text: Column) -> Column:
    return F.md5(text.cast("binary"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where texts repeat test items: ``(doc_id, text_key, n_words, spans, items)`` per row of ``docs``.

    Words are runs of letters and digits, lower-cased.  A hit is a word inside an
    occurrence of ``window`` consecutive item words, or of a whole shorter item.
    ``spans`` are the hit words as half-open word ranges, sorted by their start; they
    may overlap.  ``items`` are the ids found, as sorted text; items without an id
    count as hits only.  Items without words find nothing.  A null or empty text has
    no words and no hits.  Equal texts have equal keys; a null text has none.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).dropna(subset=["text"]).distinct()
    items = cut_lineage(items.select("*", _item_windows(F.col("text"), window).alias("m")).select("item_id", "text", "m.*"))
    items = items.filter("n_words > 0")
    total = items.agg(F.sum(F.length("text")).alias("bytes"), F.sum(F.size("windows")).alias("windows"),
                      F.collect_set(F.least("n_words", F.lit(window))).alias("lengths")).first()
    shards = 1 + (total.bytes or 0) // SHARD_BYTES
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)))
    item_windows = items.select("shard", F.explode("windows").alias("window")).distinct()
    bits = min(FILTER_BITS, max(12, (32 * (total.windows or 0)).bit_length()))
    cells = docs.sparkSession.sparkContext.broadcast(_window_filter(item_windows, bits))

    scanned = docs.select("doc_id", "text", _candidate_windows(docs["text"], cells, set(total.lengths)).alias("m"))
    scanned = cut_lineage(scanned.select("doc_id", text_key(F.col("text")).alias("text_key"), "m.*", F.when(
        F.size("m.windows") > 0, F.col("text").cast("binary")).alias("text")))
    texts = scanned.filter("text is not null").dropDuplicates(["text_key"])
    looked_up = texts.select("text_key", F.length("text").alias("size"), F.explode("windows").alias("window"))
    meeting = cut_lineage(looked_up.join(item_windows, "window").select("text_key", "size", "shard").distinct())
    parts = meeting.groupBy("shard").agg(F.ceil(F.sum("size") / PART_BYTES).cast("int").alias("parts"))
    dealt = meeting.join(parts, "shard").select("text_key", "shard", F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int").alias("part"))
    followed = texts.select("text_key", "text").join(dealt, "text_key").groupBy("shard", "part")
    against = items.join(parts, "shard").select("shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "item_id", "text")
    found = followed.cogroup(against.groupBy("shard", "part")).applyInPandas(
        _follow(window), "text_key string, spans array<struct<start: int, stop: int>>, items array<string>")
    found = cut_lineage(found.groupBy(F.col("text_key").alias("found_key")).agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    nothing = F.array().cast("array<struct<start: int, stop: int>>"), F.array().cast("array<string>")
    return scanned.join(small_side(found), F.col("text_key") == F.col("found_key"), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("spans", nothing[0]).alias("spans"), F.coalesce("items", nothing[1]).alias("items"))


def small_side(found: DataFrame) -> DataFrame:
    """``found``, marked for a broadcast join if its rows, spans and items are few."""
    listed = [F.size(name) for name, kind in found.dtypes if kind.startswith("array")]
    held = found.agg(F.sum(sum(listed, F.lit(1)))).first()[0] or 0
    return F.broadcast(found) if held <= BROADCAST_SPANS else found


def n_hit(spans: Column) -> Column:
    """Number of words inside ``spans``, which are sorted by their start."""
    start = F.struct(F.lit(0).alias("stop"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a.stop, s.stop).alias("stop"),
        (a.n + F.greatest(F.lit(0), s.stop - F.greatest(a.stop, s.start))).alias("n"))).n


def is_contaminated(spans: Column, n_words: Column) -> Column:
    """A twentieth of the words or more repeat test items."""
    return (n_hit(spans) > 0) & (20 * n_hit(spans) >= n_words)


def _without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what stands between them."""
    def reader():
        def cut(text: bytes, spans: list[dict] | None) -> str | None:
            if not spans:
                return None
            words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMALISED))]
            kept, at = [], 0
            for span in spans:
                kept.append(text[at:words[span["start"]][0]])
                at = max(at, words[span["stop"] - 1][1])
            return b"".join([*kept, text[at:]]).decode("utf-8", "replace")

        return lambda texts, spans: [[cut(*row) for row in zip(texts, spans, strict=True)]]

    return measure_texts(F.when(F.size(spans) > 0, text), "text string", reader, spans).text


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Documents that repeat test items in less than a twentieth of their words stay
    without the repeated passages; all others stay unchanged, also null and empty ones.
    """
    overlap = benchmark_overlap(docs, items).filter(F.size("spans") > 0).dropDuplicates(["text_key"])
    found = cut_lineage(overlap.select(F.col("text_key").alias("found_key"), F.col("spans").alias("found_spans"),
                                       is_contaminated(F.col("spans"), F.col("n_words")).alias("found_much")))
    others = F.struct(F.lit(0), *[docs[c] for c in docs.columns if c != "text"]).alias("others")
    rows = docs.select(others, docs["text"]).join(small_side(found), text_key(F.col("text")) == F.col("found_key"), "left")
    rows = rows.filter(~F.coalesce("found_much", F.lit(False)))
    text = F.coalesce(_without_spans(F.col("text"), F.col("found_spans")), F.col("text"))
    return rows.select("others", text.alias("text")).select(
        *[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items: one row per row of ``documents``."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", n_hit(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(F.col("spans"), F.col("n_words")).alias("contaminated"))
