"""Ranked lexical search: for every query item, the documents whose words match it best.

There is no index of the documents.  The terms of all items form one Aho-Corasick
automaton, which every task runs over its texts: a first scan counts in how many
documents each term occurs, a second one scores the documents and keeps the best
of each item.  Only those few rows per task are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.llm.text import text_chunks
from wardwatch.sources.tables import read_table

BEST = 20
SHARD_BYTES = 8 << 20       # item text behind one automaton; more items take further scans of the documents
SLICE_CELLS = 2_000_000     # scores, and term matches, that are held at once
NO_ID = np.iinfo(np.int64).max      # sorts documents without an id last

# Lower-cases A-Z, keeps digits and everything beyond ASCII, and turns the rest into spaces.
NORMALISED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))


@dataclass
class ItemTerms:
    """The distinct terms of some items, and for each term the items that hold it and how often."""

    terms: list[bytes]
    start: np.ndarray       # per term, its first entry in ``item`` and ``times``; one more at the end
    item: np.ndarray
    times: np.ndarray
    items: int

    @classmethod
    def of(cls, texts: list[bytes]) -> ItemTerms:
        held: dict[bytes, list[tuple[int, int]]] = {}
        for number, text in enumerate(texts):
            for term, times in Counter(text.translate(NORMALISED).split()).items():
                held.setdefault(term, []).append((number, times))
        entries = [entry for of_term in held.values() for entry in of_term]
        item, times = np.array(entries, np.int64).reshape(-1, 2).T
        return cls(list(held), np.cumsum([0, *map(len, held.values())]), item, times, len(texts))

    def scanner(self):
        """A function of normalised texts: per text its number of terms, then the text, term and count of every match.

        A pattern is a term between two spaces, so it never matches inside a longer word.
        """
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            automaton.add_word(f" {term.decode('latin-1')} ", number)
        automaton.make_automaton()

        def scan(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            length, matches = np.zeros(len(texts), np.int64), []
            for i, text in enumerate(texts):
                text = text.translate(NORMALISED)
                length[i] = len(text.split())
                found = automaton.iter(f" {text.decode('latin-1')} ")
                matches.append(np.fromiter(map(itemgetter(1), found), np.int64))
            of = np.repeat(np.arange(len(texts)), list(map(len, matches)))
            keys, tf = np.unique(of * len(self.terms) + np.concatenate(matches), return_counts=True)
            return length, keys // len(self.terms), keys % len(self.terms), tf

        return scan


def term_statistics(docs: DataFrame, items: ItemTerms) -> tuple[np.ndarray, int, int]:
    """Over all documents: how many hold each term of the items, how many hold any term at all, and all their terms."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = shared.value.scanner()
        found, documents, terms = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in batches:
            for (texts,) in text_chunks(batch.column(0)):
                length, _, term, _ = scan(texts)
                found += np.bincount(term, minlength=len(found))
                documents += int(np.count_nonzero(length))
                terms += int(length.sum())
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([
            pa.array([None, *held.tolist()], pa.int64()), pa.array([documents, *found[held].tolist()], pa.int64()),
            pa.array([terms] + [0] * len(held), pa.int64())], ["term", "documents", "terms"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "term long, documents long, terms long")
    df, n_documents, n_terms = np.zeros(len(items.terms), np.int64), 0, 0
    for row in counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect():
        if row.term is None:
            n_documents, n_terms = row.documents, row.terms
        else:
            df[row.term] = row.documents
    return df, n_documents, n_terms


def _leading(item: np.ndarray, score: np.ndarray, doc: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
    """The ``best`` entries of each item: highest scores first, then smallest ids."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < best
    return item[kept], score[kept], doc[kept]


def _scored(shared, weight: np.ndarray, n_documents: int, n_terms: int, best: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: ItemTerms = shared.value
        scan, entries = held.scanner(), np.diff(held.start)
        leaders = (np.zeros(0, np.int64),) * 3
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID)
            for texts, docs in text_chunks(batch.column(1), ids):
                length, of, term, tf = scan(texts)
                docs = np.array(docs, np.int64)
                m = np.array([100 - 25 + 25 * int(n) * n_documents // max(n_terms, 1) for n in length], np.int64)
                value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[of]))
                # slices of whole documents with a bounded number of scores and of matches
                load = np.bincount(of, weights=entries[term], minlength=len(docs)) + held.items
                part = (np.cumsum(load) // SLICE_CELLS).astype(np.int64)
                for first, last in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right")), strict=True):
                    a, b = np.searchsorted(of, [first, last])
                    times = entries[term[a:b]]
                    each = np.arange(times.sum()) + np.repeat(held.start[term[a:b]] - (np.cumsum(times) - times), times)
                    scores = np.zeros((last - first) * held.items, np.int64)
                    np.add.at(scores, np.repeat((of[a:b] - first) * held.items, times) + held.item[each],
                              np.repeat(value[a:b], times) * held.times[each])
                    least = np.ones(held.items, np.int64)       # an item with enough leaders takes no lower score
                    full = np.flatnonzero(np.bincount(leaders[0], minlength=held.items) >= best)
                    least[full] = leaders[1][np.searchsorted(leaders[0], full, "right") - 1]
                    doc, item = np.nonzero(scores.reshape(-1, held.items) >= least)
                    new = item, scores[doc * held.items + item], docs[first + doc]
                    leaders = _leading(*(np.concatenate(pair) for pair in zip(leaders, new, strict=True)), best)
        item, points, doc = leaders
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=doc == NO_ID), pa.array(points)],
                                         ["item", "doc_id", "score"])

    return score


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The best documents of every item: ``(item_id, rank, doc_id, score)``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case.  A score adds up, over the item's terms with repeats, the term's rarity
    times its saturated frequency, which counts less in long documents.  Documents
    with a score above 0 are ranked from 1, the highest first; equal scores go by the
    smaller ``doc_id``, documents without one last.  Repeated rows of ``docs`` each
    have a rank of their own.  Rows of ``items`` with one id form one item, and
    different texts of it count together.  Null and empty texts have no terms; an
    item without terms, or whose terms no document holds, has no rows.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", F.col("text").cast("string").alias("text")).groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    found = []
    for shard in range(shards):
        rows = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard).collect()
        held = ItemTerms.of([row.text.encode() for row in rows])
        if not held.terms:
            continue
        df, n_documents, n_terms = term_statistics(docs, held)
        weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        score = _scored(spark.sparkContext.broadcast(held), weight, n_documents, n_terms, best)
        points = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
            score, "item long, doc_id long, score long")
        ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                    f"item long, item_id {texts.schema['item_id'].dataType.simpleString()}")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        found.append(points.withColumn("rank", place).filter(F.col("rank") <= best)
                     .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return texts.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def ranked_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents of ``documents`` for every item of ``benchmark``."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
