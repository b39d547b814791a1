"""The schedule of the source mix, and near copies among rows without an id."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wardwatch.llm import near_duplicates, source_mix


@pytest.fixture(scope="module")
def mixed(spark):
    """A made-up corpus of three sources, with a text of many blocks and rows without an id."""
    rows = [(i, "abc"[i % 3], " ".join(f"w{i}x{j}" for j in range(50 + 37 * i % 900))) for i in range(400)]
    rows += [(400, "a", "\n".join(f"long{j}" for j in range(60_000))), (401, "b", None), (402, "c", "")]
    rows += [(None, "b", " ".join(f"n{i}x{j}" for j in range(100 + i))) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return rows, docs, source_mix.mixed_texts(docs).collect()


def test_pieces_hold_the_words_of_their_texts(mixed):
    rows, _, pieces = mixed
    words = {i: (text or "").split() for i, _, text in rows if i is not None}
    for p in pieces:
        assert len(p.text.split()) == p.n_words
        if p.doc_id is not None:
            assert p.text.split() == words[p.doc_id][p.first_word:p.first_word + p.n_words]


def test_every_stretch_of_the_schedule_has_the_target_shares(mixed):
    _, docs, pieces = mixed
    blocks, sources = Counter(), defaultdict(set)
    for p in pieces:
        blocks[p.place] += p.n_words
        sources[p.place].add(p.source)
    assert all(len(s) == 1 for s in sources.values())                   # a place belongs to one source
    assert max(blocks.values()) == source_mix.BLOCK_WORDS
    assert sum(n < source_mix.BLOCK_WORDS for n in blocks.values()) <= 3    # only the last block of a source is short
    targets = {r.source: r.target for r in source_mix.mix_sources(
        docs, source_mix.word_count(F.col("text"))).select("doc.source", "target").distinct().collect()}
    order = [next(iter(sources[place])) for place in sorted(blocks)]
    for stop in range(1, len(order) + 1):
        counts = Counter(order[:stop])
        assert all(abs(counts[s] - stop * t / sum(targets.values())) < 6 for s, t in targets.items())


def test_rows_without_an_id_are_compared_by_text(spark):
    def text(name, changed=()):
        return " ".join("new" if i in changed else f"{name}{i}" for i in range(100))

    rows = [(1, text("a")), (None, text("a")), (None, text("a", [50])), (None, text("b")), (None, text("b")),
            (None, text("b", [3])), (None, text("c")), (None, None), (None, None), (None, " "), (2, None), (3, text("d")), (3, text("d"))]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = Counter((r.doc_id, r.text and r.text.strip()[:1]) for r in kept)
    assert got == {(1, "a"): 1, (None, "b"): 1, (None, "c"): 1, (None, None): 2, (None, ""): 1, (2, None): 1, (3, "d"): 2}
