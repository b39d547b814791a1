"""Mixing document sources to target weights, as a schedule of blocks with equal numbers of words.

Each source is one long sequence of words: its documents in a random but fixed
order, begun anew when they are used up.  The sequence is cut into blocks.  All
blocks of the mix are numbered source by source, so that a source owns a range of
numbers in proportion to its target; block ``v`` takes the place that reversing the
bits of ``v`` gives (a van der Corput sequence).  Any stretch of the schedule then
holds every source in nearly its target share, and no table of places is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.session import cut_lineage
from wardwatch.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 2048
MAX_SOURCES = 100_000  # totals per source are planned on the driver
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], repeats: int) -> list[float]:
    """Share the sum of ``sizes`` by weight, where no share may exceed ``repeats`` times its size."""
    left, weight, targets = float(sum(sizes)), float(sum(weights)), [0.0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(left * weights[i] / weight, float(repeats * sizes[i]))
        left, weight = left - targets[i], weight - weights[i]
    return targets


def _plan(sized: DataFrame, weights: Sequence[float], repeats: int) -> tuple[DataFrame, int, int]:
    """Per source its size, target, words to take and first block number; then the bits of a place and the row count."""
    sums = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    sources = sums.limit(MAX_SOURCES + 1).collect()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sources.sort(key=lambda s: (s.source is None, (s.source or "").encode()))
    targets = share_out([s["size"] for s in sources], [weights[i % len(weights)] for i in range(len(sources))], repeats)
    rows, block = [], 0
    for s, target in zip(sources, targets, strict=True):
        quota = min(round(target), repeats * s["size"])
        rows.append((s.source, s["size"], target, quota, block))
        block += -(-quota // BLOCK_WORDS)
    plan = sized.sparkSession.createDataFrame(
        rows, "plan_source string, source_size long, target double, quota long, first_block long")
    return plan, max(1, block.bit_length()), sum(s.n for s in sources)


def _place(block: Column, bits: int) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(block), bits, "0")), 2, 10).cast("long")


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS,
                repeats: int = MAX_REPEATS) -> DataFrame:
    """Schedule the documents of all sources so that the sources meet their target weights.

    ``size`` is a document's number of words.  Sources in the order of their names,
    null last, weigh ``weights``, repeated as often as needed, and share the total
    size; a target stops at ``repeats`` times its source's size, and the others
    share the excess.  Returns one row per row of ``docs``: its columns in the struct
    ``doc``, then ``size, source_size, target`` and ``pieces``, an array of
    ``(place, first_word, n_words)``.  The pieces of one place form a block.
    Documents without words have no pieces.  Equal input gives an equal schedule,
    apart from which of several rows with one id and size is which.
    """
    columns = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    # documents without an id are told apart by their sizes, so that they spread over the order too
    dealt = F.xxhash64("doc_id", F.lit("order"), F.when(F.col("doc_id").isNull(), F.col("size")))
    sized = docs.select(columns, docs["doc_id"], docs["source"], size.alias("size")).withColumn("dealt", dealt)
    plan, bits, rows = _plan(sized, weights, repeats)
    # running totals in two steps: over ranges of the random order, then inside each range
    ranges = max(1, isqrt(rows))
    sized = sized.withColumn("range", F.floor((F.shiftrightunsigned("dealt", 11) / F.lit(2.0 ** 53)) * ranges))
    before = F.sum("held").over(Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    held = sized.groupBy("source", "range").agg(F.sum("size").alias("held")).select(
        F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(before, F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "range").orderBy("dealt", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    placed = placed.join(held, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    placed = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source")))
    placed = placed.withColumn("start", F.col("start") + F.col("offset"))

    def copy_pieces(copy: Column) -> Column:
        start = F.col("start") + copy * F.col("source_size")
        words = F.least("size", F.col("quota") - start)

        def piece(block: Column) -> Column:
            first = F.greatest(block * BLOCK_WORDS - start, F.lit(0))
            stop = F.least((block + 1) * BLOCK_WORDS - start, words)
            return F.struct(_place(F.col("first_block") + block, bits).alias("place"),
                            first.alias("first_word"), (stop - first).alias("n_words"))

        blocks = F.sequence(F.floor(start / BLOCK_WORDS), F.floor((start + words - 1) / BLOCK_WORDS))
        return F.when(words > 0, F.transform(blocks, piece)).otherwise(F.array().cast(
            "array<struct<place: bigint, first_word: bigint, n_words: bigint>>"))

    copies = F.sequence(F.lit(0), F.lit(repeats - 1)).cast("array<bigint>")
    return placed.select("doc", "size", "source_size", "target", F.flatten(F.transform(copies, copy_pieces)).alias("pieces"))


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mixed corpus: ``(place, source, doc_id, first_word, n_words, text)``; reading it by place trains on the mix.

    A document that lies in one block keeps its text; one that is cut between
    blocks gives each its words, joined by spaces.
    """
    size, text = F.col("size"), F.col("doc.text")

    def texts(words: Column) -> Column:
        def cut(piece: Column) -> Column:
            part = F.slice(words, (piece.first_word + 1).cast("int"), piece.n_words.cast("int"))
            return F.struct(piece.place.alias("place"), piece.first_word.alias("first_word"), piece.n_words.alias("n_words"),
                            F.when(piece.n_words == size, text).otherwise(F.array_join(part, " ")).alias("text"))

        return F.transform("pieces", cut)

    # a text is split into words once, as the only element of an array, and not for each of its pieces
    is_cut = F.exists("pieces", lambda piece: piece.n_words != size)
    words = F.when(is_cut, F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).otherwise(F.array().cast("array<string>"))
    pieces = mix_sources(docs, word_count(docs["text"])).select(
        "doc.source", "doc.doc_id", F.flatten(F.transform(F.array(words), texts)).alias("pieces"))
    return pieces.select("source", "doc_id", F.explode("pieces").alias("piece")).select(
        "piece.place", "source", "doc_id", "piece.first_word", "piece.n_words", "piece.text")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, piece: n + piece.n_words)
    return mix_sources(sizes, F.col("size")).select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"), "doc.source")
