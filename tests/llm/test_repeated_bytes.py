"""Repeated strings of bytes against a plain version that counts every string."""

import random
from collections import Counter

import pytest

from wardwatch.llm import repeated_bytes as rb


def plain_removal(texts):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\x01" * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def made_up_texts(seed=11):
    draw = random.Random(seed)

    def fresh(n):
        return "".join(draw.choices("abcdefg hijk lmno é", k=n))

    shared, long = fresh(500), fresh(900)
    texts = [None, "", "short", fresh(199), fresh(200), long, long, long[:-1] + "!", "x" + long[1:]]
    texts += [fresh(draw.randrange(90)) + shared[draw.randrange(200):300 + draw.randrange(200)] + fresh(draw.randrange(300)) for _ in range(60)]
    texts += [fresh(40) + shared[:199] + fresh(40), fresh(40) + shared[:200] + fresh(40)]
    texts += ["=" * 450, "ab" * 150, fresh(30) + "=" * 230 + fresh(250), shared[:250] + fresh(10) + shared[:250]]
    texts += [long[:400] + str(i) + long[400:] for i in range(20)]
    return texts


@pytest.mark.parametrize("piece_bytes", [rb.PIECE_BYTES, 700])
def test_equals_plain_removal(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(rb, "PIECE_BYTES", piece_bytes)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], "doc_id long, text string, key string, spans string")
    got = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in rb.without_repeated_bytes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = made_up_texts()[5]
    docs = spark.createDataFrame([(1, text), (1, text), (None, "ok"), (None, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in rb.without_repeated_bytes(docs).collect()) == [
        (0, 0, 0), (2, 0, 0), (len(text.encode()),) * 2 + (1,), (len(text.encode()),) * 2 + (1,)]
    assert rb.without_repeated_bytes(docs.limit(0)).count() == 0
