"""Removal of repeated strings of 200 bytes from a corpus, by prefix-free parsing.

Comparing the 200 bytes behind every position would shuffle a row per byte.  So the
texts are parsed into phrases first: a position with the smallest rolling hash in its
surroundings is a trigger that starts one.  Triggers depend on the text alone, so
equal strings are parsed alike, and every string of 200 bytes holds a trigger with
48 bytes behind it.  The strings with the same first trigger form a *run*, one for
about 80 bytes of text.

* The parse: runs whose 48 bytes occur nowhere else hold nothing repeated and go.
* The dictionary: equal runs are looked at once, and are repeated throughout.
* Different runs with the same 48 bytes are compared by the phrase's suffixes: first
  in pieces of up to 16 strings, by the 184 bytes that these have in common, then
  string by string.

Strings are compared by 64-bit hashes.  Only equality over 200 bytes matters here, so
hashes stand in for the ranks that sorting the suffixes would give.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.text import MULTIPLIER, measure_texts, mixed
from wardwatch.session import cut_lineage
from wardwatch.sources.tables import read_table

LENGTH = 200
CORE = 48
PIECE = 16
PIECE_BYTES = 1 << 20       # text, or strings to compare, that a task reads at once


def _eights(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as numbers; the text is followed by zeros."""
    out = np.empty(len(data), np.uint64)
    padded = data + bytes(8)
    for i in range(min(8, len(data))):
        out[i::8] = np.frombuffer(padded, "<u8", (len(data) - i + 7) // 8, i)
    return out


def _hashes(eights: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` bytes, a multiple of eight, from the given positions on."""
    h = np.full(len(at), length, np.uint64)
    for i in range(0, length, 8):
        h = (h ^ eights[at + i]) * MULTIPLIER
        h ^= h >> np.uint64(32)
    return mixed(h)


def _windows_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` values in a row."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def phrase_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of strings with one first trigger.

    Gives the text, the first string's position, the number of strings, the distance
    to the trigger, and hashes of the bytes behind the trigger and of the whole run.
    """
    eights = _eights(b"".join(texts))
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    strings = np.maximum(size - LENGTH + 1, 0)
    if not strings.any():
        return (np.zeros(0, np.int64),) * 6
    rolling = mixed(eights[:-8] * MULTIPLIER + eights[8:])[:len(eights) - CORE + 1]
    bits = np.uint64(len(rolling).bit_length())
    lowest = _windows_lowest((rolling >> bits << bits) | np.arange(len(rolling), dtype=np.uint64), LENGTH - CORE + 1)
    of, before = np.repeat(np.arange(len(texts)), strings), np.cumsum(size) - size
    start = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = start + before[of]
    trigger = (lowest[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (of[1:] != of[:-1])]))
    count, at, trigger = np.diff(np.append(first, len(of))), at[first], trigger[first]
    # at most 153 strings: the first and the last one hold every byte of the run
    whole = mixed(_hashes(eights, at, LENGTH) + MULTIPLIER * _hashes(eights, at + count - 1, LENGTH) + count.astype(np.uint64))
    return of[first], start[first], count, trigger - at, _hashes(eights, trigger, CORE).view(np.int64), whole.view(np.int64)


def _run_reader(limit: int):
    def measure(texts: list[bytes]) -> list:
        found, held, n = [], [], 0
        parts = [(i, at, text[at:at + limit + LENGTH - 1])
                 for i, text in enumerate(texts) for at in range(0, len(text), limit)]
        for k, part in enumerate(parts, 1):
            held, n = [*held, part], n + len(part[2])
            if n >= limit or k == len(parts):
                of, start, *rest = phrase_runs([text for _, _, text in held])
                number, offset = np.array([p[:2] for p in held], np.int64).T
                found.append((number[of], start + offset[of], *rest))
                held, n = [], 0
        if not found:
            return [[[]] * len(texts)] * 5
        of, *columns = (np.concatenate(c) for c in zip(*found, strict=True))
        return [np.split(c, np.searchsorted(of, np.arange(1, len(texts)))) for c in columns]

    return measure


def _piece_reader(limit: int, compare: bool):
    def pieces(strings: bytes, runs: list[dict]) -> tuple[np.ndarray, ...]:
        """Pieces of runs: run and hash of the common bytes; to ``compare``, also position and hashes of all bytes and of each string."""
        eights = _eights(strings)
        count, first, distance = (np.array([r[c] for r in runs], np.int64) for c in ("strings", "start", "distance"))
        ends = np.cumsum(count)
        of = np.repeat(np.arange(len(runs)), count)
        step = np.arange(len(of)) - (ends - count)[of]
        at = step + (np.cumsum(count + LENGTH - 1) - count - LENGTH + 1)[of]
        to_trigger = distance[of] - step        # the same for equal strings, so pieces are cut alike
        cut = np.flatnonzero(np.concatenate([[True], (to_trigger[1:] // PIECE != to_trigger[:-1] // PIECE) | (of[1:] != of[:-1])]))
        common = _hashes(eights, (at + to_trigger % PIECE)[cut], LENGTH - PIECE) + (to_trigger[cut] // PIECE).astype(np.uint64)
        if not compare:
            return of[cut], common.view(np.int64)
        each, size = _hashes(eights, at, LENGTH), np.diff(np.append(cut, len(of)))
        whole = mixed(each[cut] + MULTIPLIER * each[cut + size - 1] + size.astype(np.uint64))
        return of[cut], common.view(np.int64), (first[of] + step)[cut], whole.view(np.int64), np.split(each.view(np.int64), cut[1:])

    def measure(texts: list[bytes], wanted: list[list[dict]]) -> list:
        out, step = [[] for _ in range(5 if compare else 2)], limit // (2 * LENGTH)
        for text, runs in zip(texts, wanted, strict=True):
            found = []
            for k in range(0, len(runs), step):
                part = runs[k:k + step]
                of, *columns = pieces(b"".join(text[r["start"]:r["start"] + r["strings"] + LENGTH - 1] for r in part), part)
                found.append((np.array([r["n"] for r in part], np.int64)[of], *columns))
            for column, values in zip(out, zip(*found, strict=True), strict=True):
                column.append([x for part in values for x in part])
        return out

    return measure


def _removal_reader():
    def measure(texts: list[bytes], spans: list[list[dict] | None]) -> list:
        removed, runs, kept_texts = [], [], []
        for text, found in zip(texts, spans, strict=True):
            kept, at, n = [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in found or ()):
                n += start > at or not n
                kept.append(text[at:start])
                at = max(at, stop)
            kept_texts.append(b"".join([*kept, text[at:]]))
            removed.append(len(text) - len(kept_texts[-1]))
            runs.append(n)
        return [list(map(len, texts)), removed, runs, kept_texts]

    return measure


def _row_key() -> Column:
    """Rows with equal ids and texts share a key: they have the same result."""
    return F.xxhash64("doc_id", "text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges inside repeated strings: ``(key, spans)`` for the rows of ``docs`` that have any."""
    limit = PIECE_BYTES
    found = measure_texts(F.col("text"), "start array<int>, strings array<int>, distance array<int>, core array<long>, "
                                         "whole array<long>", lambda: _run_reader(limit))
    runs = docs.select(_row_key().alias("key"), found.alias("r")).select(
        "key", F.explode(F.arrays_zip("r.start", "r.strings", "r.distance", "r.core", "r.whole")).alias("r")).select("key", "r.*")
    # written first, so that the joins can split a frequent key
    cores = runs.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most"))
    cores = cut_lineage(cores.filter("n > 1").select("core", (F.col("least") != F.col("most")).alias("varied")))
    again = cut_lineage(runs.join(cores.select("core"), "core"))
    distinct = cut_lineage(again.groupBy("core", "whole", "strings", "distance").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("first")))
    equal = again.join(distinct.filter("n > 1").select("core", "whole"), ["core", "whole"])
    spans = equal.select("key", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("stop"))

    wanted = distinct.join(cores.filter("varied"), "core").groupBy("first.key").agg(
        F.collect_list(F.struct("first.start", "strings", "distance", "n")).alias("runs"))
    # repeated rows each give the same example; its counts are above one already
    examples = docs.select(_row_key().alias("key"), "text").join(cut_lineage(wanted), "key")

    def pieces_of(fields: dict[str, str], compare: bool) -> DataFrame:
        schema = ", ".join(f"{name} array<{kind}>" for name, kind in fields.items())
        parts = measure_texts(F.col("text"), schema, lambda: _piece_reader(limit, compare), F.col("runs")).alias("p")
        zipped = F.arrays_zip(*(f"p.{name}" for name in fields))
        return examples.select("key", parts).select("key", F.explode(zipped).alias("p")).select("key", "p.*")

    # the texts are read twice, as most pieces share nothing and need not be kept
    shared = pieces_of({"n": "long", "common": "long"}, False).groupBy("common").agg(F.sum("n").alias("total"))
    shared = cut_lineage(shared.filter("total > 1").select("common"))
    pieces = pieces_of({"n": "long", "common": "long", "start": "int", "whole": "long", "strings": "array<long>"}, True)
    pieces = cut_lineage(pieces.join(shared, "common"))
    kinds = pieces.groupBy("common", "whole").agg(F.sum("n").alias("n"), F.min(F.struct("key", "start")).alias("first"))
    kinds = cut_lineage(kinds)
    equal = pieces.filter("n = 1").join(kinds.filter("n > 1").select("common", "whole"), ["common", "whole"])
    spans = spans.union(equal.select("key", "start", (F.col("start") + F.size("strings") + LENGTH - 1).alias("stop")))

    varied = cut_lineage(kinds.groupBy("common").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("common"))
    compared = kinds.join(varied, "common").select("first.*", F.col("n").alias("total"))
    strings = pieces.join(compared, ["key", "start"]).select("key", "start", "total", F.posexplode("strings").alias("i", "string"))
    strings = cut_lineage(strings.select("key", (F.col("start") + F.col("i")).alias("start"), "total", "string"))
    twice = strings.groupBy("string").agg(F.sum("total").alias("total")).filter("total > 1").select("string")
    single = strings.filter("total = 1").join(cut_lineage(twice), "string").select(
        "key", "start", (F.col("start") + LENGTH).alias("stop"))
    return spans.union(single).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Texts without their repeated strings: ``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    A text is read as UTF-8.  A byte goes when it lies in 200 bytes of one text that
    start anywhere else as well, in the same text or another, overlaps and first
    occurrences included.  ``n_spans`` counts the stretches removed, ``kept`` joins the
    other bytes; a cut may fall inside a character, so it is binary.  Texts of fewer
    bytes stay whole, a null text counts as an empty one, and repeated rows are copies
    of each other.  An empty table gives no rows; other columns are ignored.
    """
    spans = repeated_spans(docs).withColumnRenamed("key", "of")
    rows = docs.select("doc_id", "text").join(spans, _row_key() == F.col("of"), "left")
    done = measure_texts(F.col("text"), "n_bytes long, n_removed long, n_spans long, kept binary", _removal_reader, F.col("spans"))
    return rows.select("doc_id", done.alias("d")).select("doc_id", "d.*")


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document are repeated, and a digest of what stays."""
    kept = without_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
