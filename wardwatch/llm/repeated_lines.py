"""Removal of line passages that a corpus already holds, with DataFrame functions only.

Every line is a symbol, and every document a sequence of them.  Prefix doubling
names the runs of 1, 2, 4, 8, ... lines, keeping only runs that occur again, so the
tables shrink quickly.  Suffixes that share a name share a prefix of that length;
a run of any length is named by the pieces it is made of.  So the suffixes with a
common prefix of enough words are found with one grouping, and all members of a
group but the first are deleted.

Shorter runs are ordinary in code, lists and dialogue, so most of them stay.  A
single line goes only if it is as long as a sentence and so many documents hold it
that it is boilerplate; the longer the line, the fewer documents that takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.session import cut_lineage
from wardwatch.sources.tables import read_table

MIN_WORDS = 35  # shorter passages may repeat, but for single lines
SENTENCE_WORDS = 8  # of this length or more
COMMON_DOCS = 10  # that so many documents hold
COMMON_SHARE = 0.01  # and, multiplied by the line's words, this share of all documents
LINE_BREAK = r"\n(?:[ \t\x0B\f\r]*\n)*"  # with the blank lines that follow
WORD = r"[^\x20\x09-\x0D]+"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), LINE_BREAK)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _again(runs: DataFrame) -> DataFrame:
    """The runs whose name occurs more than once."""
    # written first: a join against an aggregate in the same stage could not split a frequent line
    twice = cut_lineage(runs.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name"))
    return runs.join(twice, "name").select("key", "i", "place", "name", "words")


def _levels(lines: DataFrame, longest: int) -> list[DataFrame]:
    """Repeated runs of 1, 2, 4, ... lines, named by their content: ``(key, i, place, name, words)``."""
    levels = [cut_lineage(_again(lines).dropDuplicates(["key", "i"]))]
    while 2 ** len(levels) <= longest:
        half, size = levels[-1], 2 ** (len(levels) - 1)
        ahead = half.select("key", (F.col("i") - size).alias("i"), F.col("name").alias("ahead"), F.col("words").alias("more"))
        longer = cut_lineage(_again(half.join(ahead, ["key", "i"]).select(
            "key", "i", "place", F.xxhash64("name", "ahead").alias("name"), (F.col("words") + F.col("more")).alias("words"))))
        if longer.isEmpty():
            break
        levels.append(longer)
    return levels


def _shortest_passages(levels: list[DataFrame], min_words: int, forward: bool) -> DataFrame:
    """From every repeated line on (or back), the fewest lines with ``min_words`` words, named by content."""
    def piece(k: int) -> DataFrame:
        return levels[k].select("key", F.col("i").alias("at"), "name", "words")

    def place_of(size: int):
        return (F.col("i") + F.col("length") if forward else F.col("i") - F.col("length") - size + 1).alias("at")

    found = levels[0].select("key", "i", "place", F.lit(0).alias("length"), F.lit(int(forward)).cast("long").alias("run"),
                             F.lit(0).cast("long").alias("held"))
    for k in reversed(range(len(levels))):
        tried = found.select("*", place_of(2 ** k)).join(piece(k), ["key", "at"], "left")
        fits = F.coalesce(F.col("held") + F.col("words") < min_words, F.lit(False))
        found = tried.select("key", "i", "place", F.when(fits, F.col("length") + 2 ** k).otherwise(F.col("length")).alias("length"),
                             F.when(fits, F.xxhash64("run", "name")).otherwise(F.col("run")).alias("run"),
                             F.when(fits, F.col("held") + F.col("words")).otherwise(F.col("held")).alias("held"))
    whole = found.select("*", place_of(1)).join(piece(0), ["key", "at"]).filter(F.col("held") + F.col("words") >= min_words)
    start, stop = ("i", F.col("at") + 1) if forward else ("at", F.col("i") + 1)
    return whole.select("key", F.col(start).alias("start"), stop.alias("stop"), "place", F.xxhash64("run", "length", "name").alias("run"))


def _boilerplate(repeated: DataFrame, documents: int) -> DataFrame:
    """Later copies of the lines that are boilerplate among so many documents."""
    sentences = repeated.filter(F.col("words") >= SENTENCE_WORDS)
    by_document = sentences.groupBy("name", "words", (F.col("place") - F.col("i")).alias("document")).agg(F.min("place").alias("first"))
    common = by_document.groupBy("name", "words").agg(F.count("document").alias("documents"), F.min("first").alias("first"))
    common = cut_lineage(common.filter((F.col("documents") >= COMMON_DOCS) & (
        F.col("documents") * F.col("words") >= COMMON_SHARE * documents)).select("name", "first"))
    return sentences.join(common, "name").filter("first < place").select("key", F.col("i").alias("start"), (F.col("i") + 1).alias("stop"))


def later_copies(lines: DataFrame, documents: int, min_words: int = MIN_WORDS) -> DataFrame:
    """Line passages that occur at an earlier place: ``lines(key, i, place, name, words)`` to ``(key, start, stop)``.

    Together the passages cover every maximal repeated run of ``min_words`` words or
    more, and the lines that are boilerplate among all ``documents``.
    """
    levels = _levels(lines, min_words)
    passages = cut_lineage(_shortest_passages(levels, min_words, True).union(_shortest_passages(levels, min_words, False)))
    first = passages.groupBy("run").agg(F.min("place").alias("first"))
    long = passages.join(first, "run").filter("first < place").select("key", "start", "stop")
    return long.union(_boilerplate(levels[0], documents))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of line passages deleted from ``text``, and the columns ``n_lines`` and ``n_removed``.

    A passage is a run of whole lines with at least ``min_words`` words, or one line of
    8 words or more that at least 10 documents hold, and 1 % of all documents divided
    by its words.  It stays in the document with the smallest id, and there at its
    first place.  Lines are
    equal when all their characters are, and blank lines do not count.  A text that
    loses lines is joined anew from the others; all other texts, null and empty
    ones included, stay as they are.  Rows without an id lose nothing to each other,
    and rows that repeat an id count as one document.
    """
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(2 ** 31).cast("decimal(10,0)") + F.col("i")
    lines = docs.select(_row_key().alias("key"), "doc_id", F.posexplode(_lines(F.col("text"))).alias("i", "line"))
    lines = lines.select("key", "i", place.alias("place"), F.xxhash64("line").alias("name"),
                         F.regexp_count("line", F.lit(WORD)).cast("long").alias("words"))
    copies = later_copies(cut_lineage(lines.filter("words > 0")), docs.count(), min_words)
    spans = copies.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    rows = docs.select(F.struct(F.lit(0), *others).alias("others"), "text", _row_key().alias("key")).join(spans, "key", "left")
    kept = F.filter(_lines(F.col("text")), lambda _, i: ~F.exists("spans", lambda s: (s.start <= i) & (i < s.stop)))
    rows = rows.select("others", "text", F.size(_lines(F.col("text"))).alias("n_lines"),
                       F.when(F.col("spans").isNotNull(), kept).alias("kept_lines"))
    return rows.select(*[F.col("others")[c].alias(c) for c in others], "n_lines",
                       F.coalesce(F.col("n_lines") - F.size("kept_lines"), F.lit(0)).alias("n_removed"),
                       F.coalesce(F.array_join("kept_lines", "\n"), "text").alias("text"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without later copies of line passages; documents of which nothing is left go."""
    kept = without_repeated_lines(docs).filter("n_removed = 0 OR text != ''")
    return kept.select(docs.columns)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lines, how many of them were later copies, and the text without them."""
    return without_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
