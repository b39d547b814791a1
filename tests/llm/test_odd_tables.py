"""Corpus operators on odd tables: nulls in every column, repeated rows, extra columns whose names the operators use too."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardwatch.llm import (contamination, license_scan, near_duplicates, pseudonyms, quality, repeated_lines,
                           repeated_passages, repetition, source_mix, toxicity)

CLASHING = ["key", "spans", "others", "m", "a", "node", "component", "kept_id", "doc", "size", "place", "n_words", "kept",
            "found_values", "new_values", "kept_lines", "n_lines", "n_removed", "n_replaced", "item_id", "range", "target", "y"]
# made up for the test
LONG = " ".join(f"word{i % 977} of{i % 89}" for i in range(40_000))
TEXTS = [None, "", " \n ", "one", LONG, LONG, " ".join(f"term{i}" for i in range(80)), "ça va " * 40, "\x00 ퟿ 😀 " * 30]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i else None, text, None if i % 2 else "web", None) for i, text in enumerate(TEXTS)]
    rows += [rows[6], rows[6], rows[0], (None, TEXTS[6], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    return docs.withColumn("n_chars", F.length("text").cast("long")).select("*", *[F.lit(f"x {c}").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(None, "a"), (1, None), (2, ""), (3, "term3 term4"), (3, "term3 term4")], "item_id long, text string")


@pytest.mark.parametrize("operator", [
    repetition.drop_repetitive, repeated_lines.drop_repeated_lines, near_duplicates.drop_near_duplicates,
    lambda docs: pseudonyms.with_pseudonyms(docs, "key"), repeated_lines.without_repeated_lines])
def test_other_columns_stay(odd_docs, operator):
    got = operator(odd_docs)
    assert set(odd_docs.columns) <= set(got.columns)
    own = {"n_lines", "n_removed", "n_replaced"}
    for row in got.collect():
        assert all(row[c] == f"x {c}" for c in CLASHING if c not in own)


def test_every_row_has_a_result(odd_docs, items):
    n = odd_docs.count()
    assert near_duplicates.near_duplicates(odd_docs).count() == n
    assert repeated_passages.without_repeated_passages(odd_docs).count() == n
    assert repeated_lines.without_repeated_lines(odd_docs).count() == n
    assert source_mix.mix_sources(odd_docs, source_mix.word_count(odd_docs["text"])).count() == n
    assert pseudonyms.with_pseudonyms(odd_docs, "key").count() == n
    assert license_scan.find_licenses(odd_docs).count() == 0
    assert contamination.drop_contaminated(odd_docs, items).count() == n       # two of 80 words are under a twentieth
    assert source_mix.mixed_texts(odd_docs).agg(F.sum("n_words")).first()[0] > 80_000


@pytest.mark.parametrize(("fit", "score"), [
    (quality.fit_quality_model, quality.quality_score), (toxicity.fit_toxicity_model, toxicity.toxicity_score)])
@pytest.mark.parametrize("labelled", [False, True])
def test_scores_of_odd_texts(spark, odd_docs, fit, score, labelled):
    rows = [(i, i % 2 if i != 3 else None, i % 2) for i in range(9)] + [(None, 1, 1)] if labelled else []
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    scores = [r.s for r in odd_docs.select(score(odd_docs["text"], fit(odd_docs, labels)).alias("s")).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1]       # a null text scores as an empty one


def write_tables(folder, docs, items):
    docs.write.parquet(str(folder / "documents.parquet"))
    items.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_pipeline_over_odd_and_empty_tables(spark, odd_docs, items, tmp_path):
    mixed = corpus_pipeline.run(spark, write_tables(tmp_path / "odd", odd_docs, items)).collect()
    assert {row.doc_id for row in mixed} == {4, 6}      # the two texts that pass the rules, from their first documents
    assert corpus_pipeline.run(spark, write_tables(tmp_path / "none", odd_docs.limit(0), items.limit(0))).count() == 0
