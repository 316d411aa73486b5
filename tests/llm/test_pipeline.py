"""The corpus pipeline on the stored tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns == [*docs.columns, "taken"]
    assert 0 < result.count() < docs.count()
    assert result.where("taken <= 0 or text is null").count() == 0
    assert result.where(r"text rlike 'token = \"[0-9a-f]{40}'").count() == 0


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented documents: without an id, repeated, with different texts under one
    id, without text, and with columns whose names the stages use themselves."""
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("the", "and", "under", "river", "stone") for b in ("", "s", "ing", "ed", "er", "ly")]
    text = lambda n=60: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, text(), "en", ("a", "b")[i % 2]) for i in range(12)]
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"  # made up for the test
    rows += [(None, f'{text()} token = "{key}" {text()}', None, "a"), (None, text(), "en", "b"), (None, None, "en", "a")]
    rows += [(3, text(), "en", "a"), rows[0], rows[0], (40, "", "en", None), (41, rows[1][1] + " more", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    extra = {"n_chars": F.length("text").cast("int"), "secrets": F.lit(1), "key": F.lit("k"), "_": F.lit(2)}
    return docs.withColumns(extra)


def run_stage(stage, spark, docs, folder):
    result = stage(spark, docs, folder)
    return [r.asDict() for r in result.collect()]


def test_languages_reach_the_lang_column(spark, odd_docs, sf0001):
    kept = run_stage(corpus_pipeline.keep_known_languages, spark, odd_docs, sf0001)
    assert len(kept) == odd_docs.where("length(text) > 0").count()
    assert {r["lang"] for r in kept} == {"en"}


def test_one_row_of_each_group_stays(spark, odd_docs, sf0001):
    docs = odd_docs.where("length(text) > 0")
    kept = run_stage(corpus_pipeline.keep_one_of_each_group, spark, docs, sf0001)
    # Two repeats of the first document and the longer copy of the second one go.
    assert len(kept) == docs.count() - 3
    assert sum(r["doc_id"] == 3 for r in kept) == 2 and sum(r["doc_id"] is None for r in kept) == 2


def test_benchmark_passages_go_with_their_row_only(spark, odd_docs, tmp_path):
    passage = odd_docs.where("doc_id is null and source = 'b'").select(F.lit(1).alias("item_id"), "text")
    passage.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = run_stage(corpus_pipeline.drop_benchmark_passages, spark, odd_docs, str(tmp_path))
    assert len(kept) == odd_docs.count() - 1


def test_secrets_go_from_rows_without_an_id(spark, odd_docs, sf0001):
    kept = run_stage(corpus_pipeline.redact_secrets, spark, odd_docs, sf0001)
    assert len(kept) == odd_docs.count()
    assert not any("9f8e7d6c" in (r["text"] or "") for r in kept)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in kept)


def test_mix_takes_words_row_by_row(spark, odd_docs, sf0001):
    kept = run_stage(corpus_pipeline.mix_to_weights, spark, odd_docs, sf0001)
    assert all(0 < r["taken"] <= 3 * len(r["text"].split()) for r in kept)


def test_stages_take_an_empty_table(spark, odd_docs, sf0001):
    for _, stage in corpus_pipeline.STAGES:
        assert run_stage(stage, spark, odd_docs.limit(0), sf0001) == []
