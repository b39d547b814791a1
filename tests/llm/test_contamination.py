"""Benchmark passages against a plain search, with one automaton and with several."""

import random
import re

import pytest
from pyspark.sql import functions as F

from wardwatch.llm import contamination

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items, window=13):
    """Places of the hit words, and the ids of the items found."""
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        other = words_of(item_text)
        size = min(window, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return hit, sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def tables():
    """Made-up items, and texts that repeat parts of them."""
    rnd = random.Random(5)

    def prose(n):
        return [rnd.choice(["Ab", "cd", "éf", "x9", "Ghi"]) + str(rnd.randrange(40)) for _ in range(n)]

    items = [(i, " ".join(prose(rnd.choice([3, 12, 13, 14, 40])))) for i in range(40)]
    items += [(None, " ".join(prose(20))), (50, None), (51, " -- "), (3, items[3][1]), (52, items[4][1])]
    texts = [None, "", "...", " ".join(prose(3000))]
    for _ in range(60):
        parts = [" ".join(prose(rnd.randrange(90)))]
        for _ in range(rnd.randrange(3)):
            passage = (rnd.choice(items)[1] or "").split()
            start = rnd.randrange(4)
            parts += [", ".join(passage[start:start + rnd.randrange(5, 40)]), " ".join(prose(rnd.randrange(60)))]
        texts.append("\n".join(parts).upper() if rnd.random() < 0.2 else "\n".join(parts))
    return items, texts + texts[-9:]


@pytest.mark.parametrize(("shard_bytes", "part_bytes"), [(contamination.SHARD_BYTES, contamination.PART_BYTES), (700, 900)])
def test_overlap_equals_a_plain_search(spark, tables, monkeypatch, shard_bytes, part_bytes):
    monkeypatch.setattr(contamination, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)
    items, texts = tables
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.benchmark_overlap(docs, benchmark).withColumn(
        "n_hit", contamination.n_hit(F.col("spans"))).collect()}
    kept = {r.doc_id: r.text for r in contamination.drop_contaminated(docs, benchmark).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        hit, found = plain_overlap(text, items)
        row, words = got[i], words_of(text)
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), found)
        assert {p for s in row.spans for p in range(s.start, s.stop)} == hit
        assert (i in kept) == (not hit or 20 * len(hit) < len(words))
        if i in kept:
            assert words_of(kept[i]) == [w for j, w in enumerate(words) if j not in hit]
            assert hit or kept[i] == text


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert sorted((r.n_words, r.spans, r["items"]) for r in contamination.benchmark_overlap(docs, none).collect()) == [(0, [], []), (2, [], [])]
    assert contamination.drop_contaminated(docs, none).count() == 2
