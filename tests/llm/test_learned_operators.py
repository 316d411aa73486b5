"""Trained operators on held-out rows of the stored tables, and on odd rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from retailrec.llm import language_id, queries, secret_scan, vector_search

ODD = [(1, None, "en"), (2, "", "en"), (3, "123 ...", None), (4, "words " * 30_000, "en"), (5, "été", "fr"), (5, "été", "fr")]
SCHEMA = "doc_id long, text string, lang string"


def test_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    found = [tuple(r) for r in language_id.identify_languages(docs, F.lit(True)).orderBy("doc_id").collect()]
    assert [f[1] for f in found] == ["und", "und", "und", "en", "fr", "fr"]
    assert all(0 <= f[2] <= 1 for f in found)
    assert language_id.identify_languages(docs, F.lit(False)).where("lang_pred != 'und'").count() == 0
    assert language_id.identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_letters_unlike_all_training_texts_get_a_learned_language(spark):
    docs = spark.createDataFrame([(1, "aaaa", "en"), (2, "eee", "fr"), (3, "q", None), (4, "Ж", None), (5, "中文", None)], SCHEMA)
    found = language_id.identify_languages(docs, F.lit(True)).where("doc_id > 2").collect()
    assert {r["lang_pred"] for r in found} <= {"en", "fr"} and all(0 <= r["score"] <= 1 for r in found)


def test_language_sample_is_the_same_with_and_without_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    few = language_id.training_sample(docs, 5)
    many = language_id.training_sample(docs, 10**6)
    by_lang = {}
    for r in many:
        by_lang.setdefault(r["lang"], []).append(r["text"])
    assert {r["lang"] for r in few} == set(by_lang)
    assert all(r["text"] in by_lang[r["lang"]][:5] for r in few)


def test_false_alarms_of_credential_scanners(spark, data_root):
    findings = spark.read.parquet(f"{data_root}/sf0.1/labelled_credentials.parquet")
    held_out = F.pmod(F.xxhash64("finding"), F.lit(3)) == 0  # copies of a finding stay together
    judged = secret_scan.judge_findings(findings.where(held_out), findings.where(~held_out))
    assert judged.columns == [*findings.columns, "score", "secret"]
    found = judged.where("is_credential is not null").toPandas()
    hits = (found["secret"] & found["is_credential"].astype(bool)).sum()
    assert hits / found["secret"].sum() > 0.78
    assert hits / found["is_credential"].sum() > 0.78


def test_odd_findings(spark):
    # Made up for the test.
    rows = [("key = a1b2c3", "a1b2c3", True), (None, "x", True), ("text", None, False), ("text", "", False), ("text", "other", True)]
    findings = spark.createDataFrame(rows * 2, "text string, finding string, is_credential boolean")
    found = secret_scan.judge_findings(findings, findings).collect()
    assert [(r["finding"], r["score"], r["secret"]) for r in found] == [("a1b2c3", 1.0, True)] * 2
    assert [r["score"] for r in secret_scan.judge_findings(findings, findings.limit(0)).collect()] == [0.0, 0.0]
    place = secret_scan.located(findings).first()
    assert (place["word"], place["before"], place["near"]) == ("a1b2c3", "key =", "key =")


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 24)) + rng.integers(0, 3, 3000)[:, None] * 3
    matrix[200:260] = matrix[100]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(5001, None), (5002, [0.0] * 24), (5003, [1.0, None] + [0.0] * 22), (5004, [float("nan")] * 24), (5005, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 5000")).toPandas()
    hits = total = 0
    for query in range(0, 3000, 50):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        mine = found[found["query_id"] == query].sort_values("rank")
        assert np.allclose(mine["score"], distance[mine["vec_id"]], rtol=0, atol=1e-9)
        hits, total = hits + len(set(order) & set(mine["vec_id"])), total + 10
    assert hits / total >= 0.98 and len(found) == total
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.1])] * 12 + [(i, [1.0, float(i)]) for i in range(2, 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]


def test_queries_of_another_length_do_no_harm(spark):
    rows = [(i, [1.0, float(i)]) for i in range(8)] + [(20, [1.0, 2.0, 3.0]), (21, [3.0, 2.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 0 or vec_id >= 20"), k=2).orderBy("rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, 1), (0, 2)]
