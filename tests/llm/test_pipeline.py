"""The whole pipeline on the small tables."""

from __future__ import annotations

import os

import corpus_pipeline
from scanlake.llm import language_id


def test_every_stage_keeps_its_promise(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns
        assert 0.7 * docs.count() <= kept.count() <= docs.count()
        assert kept.exceptAll(docs).isEmpty()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_texts_in_no_learned_language_are_told_apart(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language_id.fit(docs)
    # random letters made up for the test, and the first article of the declaration of human rights
    others = [
        "xq zvkj wpfh gbx qqzr mjvk xwtp hzkq vbnx jrqw kzxp",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    ]
    known = "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience"
    assert all(model.likeness(text) < corpus_pipeline.LEAST_LIKENESS for text in others)
    assert model.likeness(known) >= corpus_pipeline.LEAST_LIKENESS


def test_rows_go_by_their_text_whatever_their_ids(spark):
    # made-up texts
    copy, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("copy", "other"))
    rows = [(1, copy), (1, copy), (2, copy), (2, other), (None, copy)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").checkpoint()
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, copy), (2, other)]
