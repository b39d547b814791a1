"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardwatch.llm import (contamination, license_scan, near_duplicates, pseudonyms, repeated_lines, repeated_passages,
                           repetition, source_mix)
from wardwatch.llm.automaton import SuffixAutomaton
from wardwatch.llm.components import connected_components

WORDS = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Texts with exact and near copies, shared passages and lines, and odd ones."""
    rnd = random.Random(7)

    def prose(n):
        return " ".join(rnd.choice("abcdefghij") + str(rnd.randrange(300)) for _ in range(n))

    base, line = prose(120).split(), prose(40)
    out = [None, "", "   \n\t", "One two", "one TWO", "été " * 60, " ".join(base), " ".join(base), "x " * 3000, prose(9000)]
    for _ in range(25):
        near = list(base)
        for _ in range(rnd.randrange(9)):
            near[rnd.randrange(120)] = "new"
        out.append(" ".join(near))
    for _ in range(12):
        out.append("\n".join([prose(30), line, "", prose(5), prose(60)]))
    passage = prose(50)
    return out + [f"{prose(20)} {passage} {prose(rnd.randrange(20))}" for _ in range(8)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(3)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_repetition_measures(docs, texts):
    got = by_id(docs.select("doc_id", repetition.repetition(F.col("text")).alias("m")).select("doc_id", "m.*"))
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        windows = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        inside = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 3), (5, 6), (7, 7), (None, 1), (6, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5, 7: 7}


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_linked_groups_of_blocks():
    sets = [np.arange(a, a + 40, dtype=np.int64) for a in (0, 3, 6, 9, 100, 103, 500)]
    assert near_duplicates.linked_groups(sets).tolist() == [0, 0, 0, 0, 4, 4, 6]


def test_suffix_automaton():
    rnd = random.Random(3)
    for _ in range(300):
        length = rnd.randint(1, 5)
        items = [(i, [rnd.choice("abc") for _ in range(rnd.randint(1, 9))]) for i in range(rnd.randint(0, 5))]
        text = [rnd.choice("abcz") for _ in range(rnd.randint(0, 25))]
        windows = defaultdict(set)
        for i, words in items:
            size = min(length, len(words))
            for j in range(len(words) - size + 1):
                windows[tuple(words[j:j + size])].add(i)
        hit, found = set(), set()
        for window, ids in windows.items():
            for j in range(len(text) - len(window) + 1):
                if tuple(text[j:j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    found |= ids
        spans, ids = SuffixAutomaton(items, length).occurrences(text)
        assert ({p for a, b in spans for p in range(a, b)}, ids) == (hit, found)


def test_contaminated_documents_go(spark, docs, texts):
    items = spark.createDataFrame([(1, " ".join(WORDS.findall(texts[-1])[20:50])), (2, None), (None, "a b")], "item_id long, text string")
    left = set(by_id(contamination.drop_contaminated(docs, items)))
    assert left == set(range(len(texts))) - set(range(len(texts) - 8, len(texts)))


def test_items_without_an_id_count(spark, docs, texts):
    items = spark.createDataFrame([(None, " ".join(WORDS.findall(texts[-1])[20:50])), (None, "a b"), (1, None)], "item_id long, text string")
    left = set(by_id(contamination.drop_contaminated(docs, items)))
    assert left == set(range(len(texts))) - set(range(len(texts) - 8, len(texts)))


def test_repeated_passages(docs, texts):
    words = [WORDS.findall(text or "") for text in texts]
    windows = Counter(tuple(w[j:j + 35]) for w in words for j in range(len(w) - 34))
    got = by_id(repeated_passages.without_repeated_passages(docs))
    for i, w in enumerate(words):
        gone = {j + k for j in range(len(w) - 34) if windows[tuple(w[j:j + 35])] > 1 for k in range(35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_repeated_lines(docs, texts):
    got = by_id(repeated_lines.without_repeated_lines(docs))
    shared = [i for i, text in enumerate(texts) if text and text.count("\n") == 4]
    assert [got[i].n_removed for i in shared] == [0] + [1] * (len(shared) - 1)
    assert got[shared[1]].text == "\n".join(x for k, x in enumerate(texts[shared[1]].split("\n")) if k not in (1, 2))
    assert got[0].text is None and got[1].text == "" and got[6].text == texts[6] and got[7].text == ""
    assert got[6].size == 6  # other columns stay


def test_boilerplate_goes(spark):
    notice = "All rights reserved. Do not copy this without our permission."
    rows = [(i, f"own {i}\n{notice}\n" + ("Thank you." if i < 3 else f"end {i}")) for i in range(12)]
    got = by_id(repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].n_removed for i in range(12)] == [0] + [1] * 11
    assert got[0].text == rows[0][1] and got[1].text == "own 1\nThank you." and got[11].text == "own 11\nend 11"


def test_code_and_dialogue_stay(spark):
    """Made-up functions and conversations, whose short lines most of 1,000 documents share."""
    code = "def read_{0}(value):\n    try:\n        return int(value) + {0}\n    except ValueError:\n        pass\n    else:\n        return None"
    talk = "- How are you?\n- Fine, thank you. And you?\n- I have been to {0}.\n- Really?\n- Yes.\n- See you tomorrow, then."
    rows = [(i, (code if i % 2 else talk).format(i)) for i in range(1000)]
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.filter("n_removed > 0").count() == 0


def plain_line_removal(rows, min_words=35):
    """Per document, the numbers of the lines inside a run of enough words that occurs at an earlier place."""
    runs, first = [], {}
    for doc_id, text in rows:
        lines = text.split("\n")
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if len(" ".join(lines[i:j]).split()) >= min_words:
                    runs.append((tuple(lines[i:j]), doc_id, i, j))
                    first[runs[-1][0]] = min(first.get(runs[-1][0], (doc_id, i)), (doc_id, i))
    gone = {doc_id: set() for doc_id, _ in rows}
    for run, doc_id, i, j in runs:
        if first[run] < (doc_id, i):
            gone[doc_id] |= set(range(i, j))
    return gone


def test_repeated_runs_of_lines_equal_a_plain_search(spark):
    rnd = random.Random(2)
    lines = [" ".join(f"w{rnd.randrange(99)}" for _ in range(rnd.choice([1, 2, 4, 7]))) for _ in range(12)]
    runs = [[rnd.choice(lines) for _ in range(rnd.randrange(4, 20))] for _ in range(6)]
    rows = [(i, "\n".join([f"own {i}", *rnd.choice(runs)[rnd.randrange(3):], *(rnd.choice(lines) for _ in range(4)), *rnd.choice(runs)]))
            for i in range(40)]
    gone = plain_line_removal(rows)
    got = by_id(repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert any(0 < len(g) < len(text.split("\n")) for g, (_, text) in zip(gone.values(), rows, strict=True))
    for doc_id, text in rows:
        assert got[doc_id].text == "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone[doc_id])


def test_source_mix(docs):
    rows = source_mix.mix_sources(docs, source_mix.word_count(F.col("text"))).collect()
    taken = Counter()
    for row in rows:
        words = sum(piece.n_words for piece in row.pieces)
        assert words <= 3 * row["size"]
        taken[row.doc.source, row.target] += words
    assert all(abs(words - target) <= 0.5 for (_, target), words in taken.items())
    assert sum(taken.values()) == pytest.approx(sum(row["size"] for row in rows), abs=2)


def test_shares_stop_at_the_cap():
    assert source_mix.share_out([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert source_mix.share_out([], [], 3) == []


def test_licenses(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, "x y z " + notice + " and more words"), (2, notice.replace("version", "release").upper()), (3, "the GNU General Public License"),
            (4, None), (5, ""), (6, "Released under the MIT License."), (6, "Released under the MIT License.")]
    got = sorted((r.doc_id, r.license, r.first_word) for r in license_scan.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, "GPL-3.0-only", 3), (2, "GPL-3.0-only", 0), (6, "MIT", 0)]


def test_changed_notices_match_at_every_place(spark):
    notice = next(text for name, text in license_scan.NOTICES if name == "MIT" and "any person" in text)
    rows = [(i, "word " * i + notice.replace("any person", "every individual") + " and more" * 9) for i in range(12)]
    got = by_id(license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), [("MIT", notice)]))
    assert {i: round(row.containment, 2) for i, row in got.items()} == dict.fromkeys(range(12), 0.76)


def test_every_notice_gets_its_own_license(spark):
    rows = [(i, "some words before " + text + " and some after") for i, (_, text) in enumerate(license_scan.NOTICES)]
    rows.append((999, "Released under the MIT License. Licensed under the Apache License, Version 2.0."))
    found = defaultdict(set)
    for row in license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[row.doc_id].add(row.license)
    assert found.pop(999) == {"MIT", "Apache-2.0"}
    alone = {license_scan.BSD: {"BSD-2-Clause", "BSD-3-Clause"}}
    assert found == {i: alone.get(text, {name}) for i, (name, text) in enumerate(license_scan.NOTICES)}


def test_pseudonyms(spark):
    # invented values: valid ones change and stay valid, the others stay
    valid = ["4785380592391139", "4785 3805 9239 1139", "(663) 555-6869", "8.196.197.208", "2024-02-29", "joe.19@mail5.example.com"]
    rows = [(i, f"<{value}> {value}") for i, value in enumerate([*valid, "4785380592391138", "2023-02-30", "plain"])] + [(99, None)]
    got = by_id(pseudonyms.with_pseudonyms(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    assert [got[i].n_replaced for i in range(9)] == [2] * len(valid) + [0, 0, 0] and got[99].text is None
    for i, value in enumerate(valid):
        first, second = re.fullmatch(r"<(.*)> (.*)", got[i].text).groups()
        assert first == second != value
    digits = [int(c) for c in re.sub(r"\D", "", got[0].text[1:17])]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert got[1].text[1:20].replace(" ", "") == got[0].text[1:17]


def test_phone_numbers_and_keys_of_all_forms(spark):
    # numbers and a key made up for the test
    values = ["+1 (017) 555-7713", "(017) 555-7713", "+1 (663) 555-6869", "(663) 555-6869", "+49 30 1234567", "+33 6 12 34 56 78",
              "+44 (0)20 7946 0958", "+352123456", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"]
    rows = [(i, f"{value} 10.20.30.40, {value} 2024-05-01.") for i, value in enumerate(values)]
    got = by_id(pseudonyms.with_pseudonyms(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    new = []
    for i, value in enumerate(values):
        n = len(value)
        first, address, second = re.fullmatch(rf"(.{{{n}}}) ([\d.]+), (.{{{n}}}) \d{{4}}-\d\d-\d\d\.", got[i].text).groups()
        assert got[i].n_replaced == 4 and first == second != value and address == got[0].text[18:].split(",")[0]
        assert re.sub(r"\d", "0", first) == re.sub(r"\d", "0", value) or i == 8
        new.append(first)
    assert new[0] == "+1 " + new[1] and new[2] == "+1 " + new[3] and new[4].startswith("+49 ") and new[7].startswith("+352")
    assert re.fullmatch("[0-9A-F]{40}", new[8])


def test_pseudonyms_are_a_permutation(spark):
    days = spark.range(3000).select(F.col("id").alias("doc_id"), F.date_format(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert pseudonyms.with_pseudonyms(days, "key").select("text").distinct().count() == 3000


def test_empty_tables(docs):
    none = docs.limit(0)
    for out in (near_duplicates.drop_near_duplicates(none), repeated_lines.drop_repeated_lines(none), repetition.drop_repetitive(none),
                repeated_passages.without_repeated_passages(none), source_mix.mixed_texts(none), license_scan.find_licenses(none)):
        assert out.count() == 0
