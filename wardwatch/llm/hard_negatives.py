"""Hard-negative mining for contrastive training: rows that look like a positive but carry another label.

The vectors are packed into R-trees by sort-tile-recursive: Spark cuts the table
into slabs by one coordinate and sorts each by a second, every few thousand rows
become a tile, and a task packs a tile by its other coordinates.  The boxes around
the leaves bound the inner products of all rows inside, so that a search opens the
most promising box first and skips those that cannot change its result.  Anchors
meet the tiles in blocks, and only the best rows of each anchor leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.session import cut_lineage

SCALE = 256
TILE_ROWS = 8192
LEAF_ROWS = 128
FANOUT = 16
BLOCK_ANCHORS = 256
TASK_ROWS = 1 << 16         # rows of the table, and anchors, that meet in one task
PACKED = "width long, ids binary, labels binary, vectors binary, ranges binary"


class Range:
    """The best rows, at most ``size``, whose scores lie between two limits (both included)."""

    def __init__(self, least: float, most: float, size: int):
        self.least, self.most, self.size, self.best = least, most, size, []

    def reaches(self, lowest: float, highest: float) -> bool:
        return highest >= self.least and lowest <= self.most

    def take(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.most)
        if fits.any():
            self.best = sorted([*self.best, *zip((-scores[fits]).tolist(), ids[fits].tolist(), strict=True)])[:self.size]
            if len(self.best) == self.size:
                self.least = max(self.least, -self.best[-1][0])     # an equal score may still win by its id


class PackedTree:
    """An R-tree over the rows of one tile."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        leaves = [np.arange(len(ids))]
        for c in np.argsort(-np.ptp(vectors, axis=0), kind="stable"):
            if max(map(len, leaves)) <= leaf_rows:
                break
            leaves = [half for rows in leaves for half in np.array_split(rows[np.argsort(vectors[rows, c], kind="stable")], 2)]
        leaves = [part for rows in leaves for part in np.array_split(rows, -(-len(rows) // leaf_rows)) if len(part)]
        order, self.starts = np.concatenate(leaves), np.cumsum([0, *map(len, leaves)])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        low, high = (f.reduceat(self.vectors, self.starts[:-1]) for f in (np.minimum, np.maximum))
        self.levels = [(low, high)]     # from the leaves up to the root
        while len(low) > 1:
            first = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
            self.levels.append((low, high))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level, the lowest and highest inner product of every anchor with a point of every box."""
        plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T) for low, high in self.levels]

    def search(self, bounds: list, row: int, anchor: np.ndarray, anchor_id: int, label: int, same: bool, ranges: list[Range]) -> None:
        """Fill ``ranges`` with rows of the anchor's label, or of the others, best boxes first."""
        root = len(self.levels) - 1
        queue = [(-bounds[root][1][row, 0], root, 0)]
        while queue:
            highest, level, box = heappop(queue)
            if not any(r.reaches(bounds[level][0][row, box], -highest) for r in ranges):
                continue
            if level:
                lowest, highest = (b[row] for b in bounds[level - 1])
                for child in range(box * FANOUT, min((box + 1) * FANOUT, len(highest))):
                    if any(r.reaches(lowest[child], highest[child]) for r in ranges):
                        heappush(queue, (-highest[child], level - 1, child))
                continue
            rows = slice(self.starts[box], self.starts[box + 1])
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor_id)
            if fits.any():
                scores, ids = (self.vectors[rows] @ anchor)[fits], self.ids[rows][fits]
                lowest, highest = scores.min(), scores.max()
                for r in ranges:
                    if r.reaches(lowest, highest):
                        r.take(scores, ids)


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` rows ``(id, label, vector, ranges)``, one vector length each, as flat arrays."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, n = [], 0
        for batch in batches:
            held, n = [*held, batch], n + len(batch)
            if n >= size:
                table = pa.Table.from_batches(held)
                yield from (table.slice(at, size) for at in range(0, n - n % size, size))
                held, n = table.slice(n - n % size).to_batches(), n % size
        if n:
            yield pa.Table.from_batches(held)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flat(values: pa.ChunkedArray) -> bytes:
            return values.combine_chunks().to_numpy(zero_copy_only=False).tobytes()

        for table in blocks(batches):
            widths = pc.list_value_length(table["vector"])
            for width in pc.unique(widths).to_pylist():
                part = table.filter(pc.equal(widths, width))
                yield pa.RecordBatch.from_arrays([pa.array([width], pa.int64()), *(pa.array([x], pa.binary()) for x in (
                    flat(part["id"]), flat(part["label"]), flat(pc.list_flatten(part["vector"])), flat(pc.list_flatten(part["ranges"]))))],
                    ["width", "ids", "labels", "vectors", "ranges"])

    return rows.select("id", "label", "vector", "ranges").mapInArrow(pack, PACKED)


def _best_rows(tiles: DataFrame, anchors: DataFrame, same: bool, size: int) -> DataFrame:
    """The ``size`` best rows in each range of each anchor: ``(anchor_id, place, rank, id, score)``.

    ``place`` numbers the ranges of an anchor, ``rank`` the rows in one of them.
    """
    blocks = _packed(anchors.repartition(anchors.count() // TASK_ROWS + 1), BLOCK_ANCHORS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, list[list[Range]]] = {}      # by the ids of a block; limits rise from tile to tile
        tile, tree = None, None
        for batch in batches:
            for row in range(len(batch)):
                width, ids, labels, vectors, _, block_width, of, block_labels, anchors, ranges = (c[row].as_py() for c in batch.columns)
                of_ids = np.frombuffer(of, np.int64)
                limits = np.frombuffer(ranges).reshape(len(of_ids), -1, 2)
                kept = found.setdefault(of, [[Range(*limit, size) for limit in each] for each in limits.tolist()])
                if width != block_width:
                    continue
                if tile != ids:
                    rows = np.frombuffer(ids, np.int64)
                    tile, tree = ids, PackedTree(rows, np.frombuffer(labels, np.int64),
                                                 np.frombuffer(vectors).reshape(len(rows), width), LEAF_ROWS)
                points = np.frombuffer(anchors).reshape(len(of_ids), width)
                bounds = tree.bounds(points)
                for i, label in enumerate(np.frombuffer(block_labels, np.int64)):
                    tree.search(bounds, i, points[i], of_ids[i], label, same, kept[i])
        best = [(anchor, place, i, int(-s)) for of, kept in found.items()
                for anchor, each in zip(np.frombuffer(of, np.int64).tolist(), kept, strict=True)
                for place, r in enumerate(each, 1) for s, i in r.best]
        for at in range(0, len(best), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*best[at:at + 100_000], strict=True)],
                                             ["anchor_id", "place", "id", "score"])

    pairs = tiles.crossJoin(blocks.toDF(*(f"block_{c}" for c in blocks.columns)))
    found = pairs.mapInArrow(search, "anchor_id long, place long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= size)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null if the vector or any component is null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("double")))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   lowest: int = 80, highest: int = 100) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score almost as high as the positive.

    Both tables have ``(vec_id, label, vector)``; other columns are ignored.  Scores
    are inner products of the vectors in whole numbers (see ``whole_numbers``), exact
    up to 2^53; higher ones come first, equal ones by the smaller id.  An anchor's
    positives are its ``positives`` best rows with its label and another id.  A
    negative scores between ``lowest`` and ``highest`` percent of its positive, so a
    positive with a score below 0 has none.  Rows without an id or label, or whose
    vector is null or holds a null or non-finite component, take no part.  Vectors
    of different lengths are never compared.  Repeated rows each have a rank of their
    own, repeated anchor ids count once.  Empty tables give no rows.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    def usable(table: DataFrame) -> DataFrame:
        return table.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                            whole_numbers(F.col("vector")).alias("vector")).dropna()

    spark = rows.sparkSession
    rows, anything = usable(rows), F.array(F.lit(float("-inf")), F.lit(float("inf")))
    tasks = max(rows.count() // TASK_ROWS + 1, spark.sparkContext.defaultParallelism)
    first, second = (F.coalesce(F.get("vector", F.lit(i)), F.lit(0.0)) for i in (0, 1))
    slabs = rows.withColumn("ranges", F.array().cast("array<double>")).repartitionByRange(tasks, first, "id").sortWithinPartitions(second)
    tiles = cut_lineage(_packed(slabs, TILE_ROWS))
    anchors = cut_lineage(usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*"))

    near = cut_lineage(_best_rows(tiles, anchors.withColumn("ranges", anything), True, positives)
                       .select("anchor_id", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score")))
    # one range per positive; anchors with fewer positives get ranges that nothing fits
    limits = F.array(F.ceil(F.col("positive_score") * lowest / 100).cast("double"), F.floor(F.col("positive_score") * highest / 100).cast("double"))
    ranges = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", limits.alias("limits")))).alias("r"))
    nothing = F.array_repeat(F.array(F.lit(float("inf")), F.lit(float("-inf"))), F.lit(positives) - F.size("r"))
    ranges = ranges.select("id", F.flatten(F.concat(F.col("r.limits"), nothing)).alias("ranges"))
    far = _best_rows(tiles, anchors.join(ranges, "id"), False, negatives)
    return far.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
