"""Ranked search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from wardwatch.llm import ranked_search
from wardwatch.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, best=20):
    words = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    df = Counter(t for _, w in words for t in set(w))
    out = set()
    for item, text in items.items():
        scored = []
        for doc_id, w in words:
            m, score = 75 + 25 * len(w) * n_docs // max(n_terms, 1), 0
            for t in terms(text):
                tf = w.count(t)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out |= {(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scored)[:best], 1)}
    return out


def made_up_docs(seed=5, count=150):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["naïve", "AB", "ab", "a", "日本"]
    docs = [(i, draw.choice([" ", "-", "\n"]).join(draw.choices(words, k=draw.randrange(0, 40)))) for i in range(count)]
    return docs + [(900, None), (901, ""), (902, "  !? "), (903, docs[3][1]), (904, docs[3][1]), (905, "w1 " * 30_000)]


ITEMS = {1: "w1 w2 w2 w3", 2: "Naïve AB; a_w4", 3: "日本 w59", 4: "missing", 5: "", 6: None, 7: " ".join(f"w{i}" for i in range(60))}


@pytest.mark.parametrize("shard_bytes", [ranked_search.SHARD_BYTES, 40])
@pytest.mark.parametrize("cells", [ranked_search.SLICE_CELLS, 50])
def test_equals_plain_search(spark, monkeypatch, shard_bytes, cells):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "SLICE_CELLS", cells)
    docs = made_up_docs()
    got = best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                         spark.createDataFrame(list(ITEMS.items()), "item_id long, text string"))
    assert {tuple(row) for row in got.collect()} == plain_search(docs, ITEMS)


def test_rows_without_id_repeated_items_and_other_columns(spark):
    docs = [(None, "alpha beta"), (2, "alpha beta"), (2, "alpha beta"), (None, None), (3, "gamma")]
    frame = spark.createDataFrame([(*row, "x", "y") for row in docs], "doc_id long, text string, score string, item string")
    items = spark.createDataFrame([("q", "alpha"), ("q", "alpha"), ("q", "gamma"), (None, "beta")], "item_id string, text string")
    got = {(row.item_id, row["rank"]): row.doc_id for row in best_documents(frame, items).collect()}
    assert got == {("q", 1): 3, ("q", 2): 2, ("q", 3): 2, ("q", 4): None, (None, 1): 2, (None, 2): 2, (None, 3): None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).collect() == []
    assert best_documents(docs, items).dtypes == best_documents(docs, items.limit(0)).dtypes
