"""Stages of the corpus pipeline on tables that lack something."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def test_documents_stay_where_no_language_is_labelled(spark, scratch):
    texts = ["Some words", None, "", " 12 -- ", "中文", "été"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = corpus_pipeline.in_known_language(spark, docs, scratch)
    assert found.columns == docs.columns and sorted(row.doc_id for row in found.collect()) == [0, 4, 5]


CLASHING = ("score", "toxicity", "toxic_spans", "n_words", "hit_words", "items", "lang_pred", "longest_at")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of made-up documents, with columns named like those the stages compute, without any label."""
    folder = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(2)
    vocabulary = ["".join(draw.choices("abcdefghijklm", k=5)) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=60)) for _ in range(12)]
    passage = " ".join(draw.choices(vocabulary, k=15))
    texts += [texts[0], texts[1] + " " + passage, None, "--"]
    rows = [(i, text, "en", *("own" for _ in CLASHING)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in CLASHING))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_without_labels_no_document_is_toxic(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, tables).count() == docs.count()


def test_stages_keep_the_columns_of_the_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    labels.write.parquet(f"{tables}/labelled/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, f"{tables}/labelled" if name == "toxicity" else tables)
        assert found.columns == docs.columns
        assert {value for row in found.select(*CLASHING).collect() for value in row} == {"own"}


def test_the_whole_pipeline(spark, tables):
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, tables).collect()}
    assert sorted(found) == [*range(12)]  # without the copy, the one with the benchmark's passage and those without letters
    assert found[3].text == spark.read.parquet(f"{tables}/documents.parquet").where("doc_id = 3").first().text and found[3].ids
