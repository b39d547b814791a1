"""Hard negatives against a plain version that scores every row for every anchor."""

import math
import random

import numpy as np
import pytest

from wardwatch.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def plain_negatives(rows, anchors, k=5):
    def usable(table):
        return [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in table
                if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]

    rows, out = usable(rows), []
    for anchor, label, vector in {a[0]: a for a in usable(anchors)}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other)
                        for i, other, v in rows if len(v) == len(vector))
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:k]:
            found = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:k]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows(count=1500, width=6, seed=3):
    draw = random.Random(seed)
    rows = [(i, draw.randrange(4), [round(draw.gauss(0, 0.4), 2) for _ in range(width)], "x") for i in range(count)]
    rows += [(5000 + i, i % 3, rows[10][2], "x") for i in range(300)]     # one vector many times: only ids tell them apart
    rows += [(6000, None, rows[0][2], None), (6100, 1, None, None), (6200, 1, [0.1, None] * 3, None), (None, 1, rows[0][2], None),
             (6300, 1, [float("nan")] * 6, None), (6400, 2, [float("inf")] * 6, None), (6500, 2, [0.0] * 6, None),
             (6600, 1, [0.5, 0.5], None), (6601, 1, [0.5, 0.5], None), (6602, 2, [0.5, 0.45], None), (6700, 1, [], None)]
    return rows


@pytest.mark.parametrize(("tile", "leaf"), [(hn.TILE_ROWS, hn.LEAF_ROWS), (100, 3)])
def test_equals_plain_mining(spark, monkeypatch, tile, leaf):
    monkeypatch.setattr(hn, "TILE_ROWS", tile)
    monkeypatch.setattr(hn, "LEAF_ROWS", leaf)
    rows = made_up_rows()
    anchors = [row for row in rows if row[0] is None or row[0] % 100 == 0]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(anchors + anchors[:2], SCHEMA))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, anchors)


def test_tree_skips_boxes():
    draw = random.Random(1)
    vectors = np.array([[draw.randrange(-100, 100) for _ in range(2)] for _ in range(4000)], float)
    tree = hn.PackedTree(np.arange(4000), np.zeros(4000, np.int64), vectors)
    anchor, opened = np.array([3.0, 4.0]), []

    class Watched(hn.Range):
        def take(self, scores, ids):
            opened.append(len(scores))
            super().take(scores, ids)

    best = Watched(float("-inf"), float("inf"), 5)
    tree.search(tree.bounds(anchor[None]), 0, anchor, -1, 0, True, [best])
    assert [(s, i) for s, i in best.best] == sorted(zip((-vectors @ anchor).tolist(), range(4000), strict=True))[:5]
    assert sum(opened) < 1000


def test_empty_tables(spark):
    rows = spark.createDataFrame(made_up_rows(20), SCHEMA)
    assert hn.hard_negatives(rows.limit(0), rows).count() == 0
    assert hn.hard_negatives(rows, rows.limit(0)).count() == 0
