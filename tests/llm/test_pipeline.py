"""The stages of the corpus pipeline on small documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.conftest import spark
from tests.llm.rows import documents, nothing, prose


@pytest.mark.parametrize("make", [documents, nothing])
def test_stages_run_one_after_the_other(spark, tmp_path, make):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    make(spark).write.parquet(f"{tmp_path}/documents.parquet")
    docs = make(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents(spark).columns
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == docs.count() and result.where("NOT exact").count() == 0


def test_near_copies_keep_their_first(spark):
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, documents(spark), "").collect()}
    assert 0 in kept and not kept & {1, 2, 8, 12}


def test_rows_without_an_own_id_are_compared_too(spark):
    docs, columns = documents(spark), documents(spark).columns
    once = sorted(map(str, corpus_pipeline.keep_one_of_each(spark, docs, "").collect()))
    odd = [(None, prose(90, 31)), (None, prose(90, 31)), (None, prose(90, 32)), (None, prose(120)), (3, prose(90, 33))]
    more = spark.createDataFrame([(i, t, "en", "s1", len(t)) for i, t in odd], docs.schema)
    kept = corpus_pipeline.keep_one_of_each(spark, docs.union(docs).union(more), "")
    added = [str(r) for r in more.collect()]
    assert kept.columns == columns and sorted(map(str, kept.collect())) == sorted([*once, added[0], added[2], added[4]])
