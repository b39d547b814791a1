"""Near-duplicate documents: similarity sketches find candidates, full shingle sets confirm them.

Documents with the same set of shingles form one *class* from the start, so a
text copied a thousand times is compared once.  Sketches of the classes are cut
into bands; classes that share a band are candidates, and candidates are compared
on their full sets in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import connected_components
from wardwatch.llm.text import MULTIPLIER, Vocabulary, measure_texts, mixed, window_hashes, word_hash
from wardwatch.session import cut_lineage
from wardwatch.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent of the union
# A pair at the threshold misses all bands once in 50,000 times: (1 - 0.75 ** 5) ** 40.
BANDS, BAND_ROWS = 40, 5
COORDINATES = BANDS * BAND_ROWS
BLOCK_SHINGLES, BLOCK_CLASSES = 400_000, 2_000


def _shingles(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of the texts, sorted within each text, and the text of each."""
    counts, owner, word = vocabulary.read([text.lower().split() for text in texts])
    rolled, starts = window_hashes(word["hash"], owner, SHINGLE_WORDS)
    shingles, owners = [rolled], [owner[starts]]
    for length in range(1, SHINGLE_WORDS):  # a text of fewer words is one shingle
        rolled, starts = window_hashes(word["hash"], owner, length)
        whole = counts[owner[starts]] == length
        shingles.append(rolled[whole])
        owners.append(owner[starts][whole])
    pairs = np.zeros(sum(map(len, shingles)), [("owner", np.int64), ("shingle", np.uint64)])
    pairs["owner"], pairs["shingle"] = np.concatenate(owners), np.concatenate(shingles)
    order = np.lexsort((pairs["shingle"], pairs["owner"]))
    pairs = pairs[order]
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)]]
    return pairs["shingle"], pairs["owner"]


def sketches(shingles: np.ndarray, owner: np.ndarray, texts: int, size: int = COORDINATES) -> np.ndarray:
    """A similarity sketch per text: ``texts x size`` numbers.

    Two texts agree in a coordinate with a probability equal to the Jaccard
    similarity of their sets.  In round ``i`` every shingle falls into a hashed
    bin with a hashed value, and values of earlier rounds count as smaller; from
    round ``size`` on, round ``i`` throws all shingles into bin ``i - size``.  So
    after ``2 * size`` rounds no coordinate of a set with shingles is empty, and a
    large set fills them all in one.
    """
    empty = np.uint64(2 ** 64 - 1)
    sketch = np.full(texts * size, empty)
    for i in range(2 * size):
        if not len(shingles):
            break
        hashed = mixed(shingles + np.uint64((i + 1) * int(MULTIPLIER) % 2 ** 64))
        bins = (hashed % np.uint64(size)).astype(np.int64) if i < size else i - size
        values = (np.uint64(i) << np.uint64(54)) | (mixed(hashed) >> np.uint64(10))
        np.minimum.at(sketch, owner * size + bins, values)
        open_texts = (sketch.reshape(texts, size) == empty).any(axis=1)
        if not open_texts.all():
            still = open_texts[owner]
            shingles, owner = shingles[still], owner[still]
    return sketch.reshape(texts, size)


def _class_name(shingles: np.ndarray) -> int:
    return int(np.array(xxhash.xxh3_64_intdigest(shingles.tobytes()), np.uint64).view(np.int64))


def _fingerprint_reader():
    vocabulary = Vocabulary(hash=("Q", word_hash))

    def measure(texts: list[bytes]) -> list:
        n = len(texts)
        shingles, owner = _shingles(vocabulary, texts)
        names = [_class_name(s) for s in np.split(shingles, np.searchsorted(owner, np.arange(1, n)))]
        bands = np.zeros((n, BANDS), np.uint64)
        sketch = sketches(shingles, owner, n)
        for row in range(BAND_ROWS):
            bands = mixed(bands * MULTIPLIER + sketch[:, row::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
        sizes = np.bincount(owner, minlength=n)
        return [sizes, names, [b if size else b[:0] for b, size in zip(bands.view(np.int64), sizes, strict=True)]]

    return measure


def _set_reader():
    vocabulary = Vocabulary(hash=("Q", word_hash))

    def measure(texts: list[bytes], classes: list[int]) -> list:
        """The texts' sets; empty where a text is not of the class that its id was looked up for."""
        shingles, owner = _shingles(vocabulary, texts)
        sets = np.split(shingles, np.searchsorted(owner, np.arange(1, len(texts))))
        return [[(s if _class_name(s) == wanted else s[:0]).view(np.int64) for s, wanted in zip(sets, classes, strict=True)]]

    return measure


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """Group sets that are linked by similarity, directly or through others; returns each one's group.

    Breadth-first search: a set is compared with those not yet reached, through
    lists of the sets that hold each shingle, so a group of near copies costs
    little more than one comparison per member.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(shingle, np.cumsum(sizes)[:-1])
    order = np.argsort(shingle, kind="stable")
    holder, first = np.repeat(np.arange(n), sizes)[order], np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    group, left, listed = np.full(n, -1), n, n
    for seed in range(n):
        if group[seed] >= 0:
            continue
        group[seed], queue, left = seed, [seed], left - 1
        while queue and left:
            if left < listed // 2:  # forget the holders that are reached
                kept = group[holder] < 0
                first = np.concatenate([[0], np.cumsum(kept)])[first]
                holder, listed = holder[kept], left
            at = own[queue[-1]]
            start, count = first[at], first[at + 1] - first[at]
            places = np.repeat(start - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            shared = np.bincount(holder[places], minlength=n)
            union = sizes[queue.pop()] + sizes - shared
            near = np.flatnonzero((100 * shared >= SIMILARITY * union) & (group < 0))
            group[near] = seed
            left -= len(near)
            queue += near.tolist()
    return group


def _confirm(block: pd.DataFrame) -> pd.DataFrame:
    block = block.drop_duplicates("a")
    names = block.a.to_numpy()
    return pd.DataFrame({"a": names, "b": names[linked_groups(block.shingles.to_list())]})


def _confirmed_links(sets: DataFrame) -> DataFrame:
    """Links within candidate groups: ``sets(a, candidates, n_shingles, shingles)`` to edges ``(a, b)``.

    Sets of a group meet in blocks.  Only sets whose sizes differ by less than the
    threshold allows can be linked, so each joins the blocks of its own and of the
    next size class.  A class with more members than a block holds is dealt into
    parts, and every pair of parts meets in one block.
    """
    step = float(np.log(100 / SIMILARITY)) * (1 + 1e-9)  # rounding must not part a pair at the threshold
    size_class = F.floor(F.log("n_shingles") / step).cast("int")
    spread = sets.select("a", "candidates", "n_shingles", F.explode(F.array(size_class, size_class + 1)).alias("size_class"))
    parts = spread.groupBy("candidates", "size_class").agg(F.sum("n_shingles").alias("held"), F.count("*").alias("classes"))
    parts = cut_lineage(parts.filter("classes > 1").select("candidates", "size_class", F.ceil(F.greatest(
        F.col("held") / BLOCK_SHINGLES, F.col("classes") / BLOCK_CLASSES)).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int")
    blocks = spread.join(parts, ["candidates", "size_class"]).withColumn("own", own).select(
        "a", "candidates", "size_class", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = blocks.select("a", F.xxhash64("candidates", "size_class", F.least("own", "other"),
                                           F.greatest("own", "other")).alias("block"))
    return blocks.join(sets.select("a", "shingles"), "a").groupBy("block").applyInPandas(
        _confirm, "a long, b long").filter("a != b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that repeat each other: one row ``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a text's
    set holds its distinct runs of five words, or all its words if there are
    fewer.  Two documents are linked when they share at least 75 % of the union
    of their sets.  ``component_id`` is the smallest id reachable through links.
    Null and empty texts have no shingles and stand alone.  Rows that repeat an id
    are grouped by their own texts.  Rows without an id join groups by equal sets
    only and get the group's id, or null if it has none.
    """
    measured = docs.select("doc_id", "text", measure_texts(
        F.col("text"), "n_shingles long, a long, bands array<long>", _fingerprint_reader).alias("m"))
    rows = cut_lineage(measured.select("doc_id", "m.*"))
    filled = rows.filter("n_shingles > 0")
    classes = filled.groupBy("a").agg(F.min("doc_id").alias("example"), F.first("bands").alias("bands"))
    bands = classes.select("a", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last")).filter("b != last").select("band", "b")
    candidates = connected_components(bands.join(hubs, "band").select("a", "b").distinct())
    compared = classes.select("a", "example").join(candidates, F.col("a") == F.col("node")).select(
        "a", "example", F.col("component").alias("candidates"))
    texts = docs.select(F.col("doc_id").alias("example"), "text").join(compared, "example")
    sets = texts.select("a", "candidates", measure_texts(
        F.col("text"), "shingles array<long>", _set_reader, F.col("a")).shingles.alias("shingles"))
    sets = cut_lineage(sets.select("*", F.size("shingles").alias("n_shingles"))).filter("n_shingles > 0")
    groups = connected_components(_confirmed_links(sets))
    labelled = filled.select("doc_id", "n_shingles", "a").join(groups, F.col("a") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "a").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component").select("doc_id", "n_shingles", "component_id").union(
        rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document represents it."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.col("n_shingles").cast("long"), "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every group, with all its columns.

    Rows that repeat an id count as one document and stay together.  Rows without an
    id are compared by their texts: they go if their group has a document with an id,
    and else one of them stays.  Texts without words, null ones included, always stay.
    Ids are below 2 ** 62.
    """
    has_id, has_words = docs["doc_id"].isNotNull(), F.coalesce(docs["text"].rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    given = F.lit(2 ** 62) + F.shiftrightunsigned(F.xxhash64(docs["text"]), 2)  # sorts behind every id
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("whole")
    named = docs.filter(has_id).select("doc_id", "text", whole)
    unnamed = docs.filter(~has_id & has_words).select(given.alias("doc_id"), "text", whole).dropDuplicates(["doc_id", "text"])
    rows = named.union(unnamed)
    kept = near_duplicates(rows).filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("kept_id"))
    rows = rows.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi")
    return rows.select("whole.*").union(docs.filter(~has_id & ~has_words))
