"""Learned outputs: laws the ALS lists and the approximate cosine lists obey."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from retailrec.operators import collaborative as cf
from retailrec.operators import content, vectors
from retailrec.plans.collaborative import CollabInputs, train_scope
from retailrec.plans.content import ContentInputs


def test_als_group_and_sku_lists(spark, sf001):
    ci = CollabInputs.build(spark, sf001, threshold=3)
    scope = train_scope(ci, "ftag_id")
    groups = cf.recommend_groups(scope.model, ci.shared, scope.users, scope.items, 20).collect()
    by_user = {}
    for r in groups:
        by_user.setdefault(r["customer_email"], []).append((r["rank"], r["group_id"], r["score"]))
    trained = {r[0] for r in scope.interactions.select("group_id").distinct().collect()}
    assert by_user
    for rows in by_user.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
        assert len({r[1] for r in rows}) == len(rows)
        assert {r[1] for r in rows} <= trained

    rows = ci.candidates("ftag_id")
    ranked = spark.createDataFrame(
        [(u, rank, g) for u, rs in by_user.items() for rank, g, _ in rs],
        "customer_email string, group_rank int, group_id string",
    )
    recs = cf.resolve_groups(ranked, rows, ci.history, 9).collect()
    bought = {}
    for r in ci.history.collect():
        bought.setdefault(r["customer_email"], set()).add(r["variant_sku"])
    pop = {}
    for r in rows.collect():
        pop.setdefault(r["group_id"], []).append((r["rank_in_group"], r["variant_sku"]))
    per_user = {}
    for r in recs:
        per_user.setdefault(r["customer_email"], []).append(r)
        best = next(s for _, s in sorted(pop[r["group_id"]]) if s not in bought.get(r["customer_email"], set()))
        assert r["variant_sku"] == best
    for rs in per_user.values():
        assert sorted(r["rank"] for r in rs) == list(range(1, len(rs) + 1)) and len(rs) <= 9


def test_approx_cosine_is_exact_where_reported_and_recalls(spark, sf001):
    ci = ContentInputs.build(spark, sf001)
    prof = ci.profiles().join(ci.shared, "customer_email", "left_semi").cache()
    n = 20  # fewer candidates than products, so the approximation has something to miss
    exact = content.cosine_topk(prof, ci.shared, ci.products, ci.pairs, n)
    cands = vectors.approx_candidates(content.profile_counts(prof), ci.pairs, 2)
    approx = content.cosine_topk(prof, ci.shared, ci.products, ci.pairs, n, candidates=cands)
    full = content.cosine_topk(prof, ci.shared, ci.products, ci.pairs, 10_000)
    truth = {(r[0], r[1]): r[2] for r in full.select("customer_email", "handle", "similarity").collect()}
    got = {}
    for r in approx.collect():
        got.setdefault(r["customer_email"], []).append((r["rank"], r["handle"], r["similarity"]))
    want = {}
    for r in exact.collect():
        want.setdefault(r["customer_email"], []).append((r["rank"], r["handle"], r["similarity"]))
    assert set(got) == set(want)
    recalls = []
    for user, rows in got.items():
        rows.sort()
        assert len({h for _, h, _ in rows}) == len(rows) <= n
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
        assert all(math.isclose(s, truth[(user, h)], rel_tol=1e-9, abs_tol=1e-12) for _, h, s in rows)
        cut = min(s for _, _, s in want[user])
        wanted = {h for _, h, s in want[user]}
        hits = sum(1 for _, h, s in rows if h in wanted or math.isclose(s, cut, rel_tol=1e-12))
        recalls.append(min(1.0, hits / len(want[user])))
    assert sum(recalls) / len(recalls) >= 0.9


def test_profile_weights_are_shares(spark, sf001):
    ci = ContentInputs.build(spark, sf001)
    prof = ci.profiles()
    bad = prof.where((F.col("weight") <= 0) | (F.col("weight") > 1) | (F.col("n_products") < 1)).count()
    assert bad == 0


def test_collaborative_eval_fixed_parts(spark, sf001):
    from compare import duckdb_for

    from retailrec.plans import collaborative

    exact = dict(
        duckdb_for(sf001)
        .execute(
            "WITH t AS (SELECT DISTINCT customer_email FROM web_order_lines WHERE fulfillment_status = 'fulfilled' "
            "AND cancelled = 'No' AND hour < TIMESTAMP '2025-06-01 00:00:00' AND customer_email IS NOT NULL) "
            "SELECT h.customer_email, count(*) FROM holdout_lines h JOIN t USING (customer_email) "
            "WHERE h.variant_sku IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    )
    rows = collaborative.collaborative_eval(spark, sf001).collect()
    keys = {(r["scope"], r["customer_email"]) for r in rows}
    assert len(keys) == len(rows)
    assert keys == {(s, e) for s in ("all", "campaign_2411") for e in exact}
    for r in rows:
        assert r["n_actual"] == exact[r["customer_email"]]
        assert 0 <= r["hits"] <= 9
        assert 0.0 <= r["precision_at_k"] <= 1.0 and 0.0 <= r["recall_at_k"] <= 1.0
        assert math.isclose(r["recall_at_k"], r["hits"] / r["n_actual"])
        assert r["hits"] == 0 or r["precision_at_k"] >= r["hits"] / 9


def test_dense_vectors_of_another_length_have_no_similarity(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 1)
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0]), (3, None), (4, [0.0, 0.0]), (5, [0.0, 3.0]), (6, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.dense_vector_topk(df, df.where("vec_id in (0, 5)"), k=4).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["similarity"]) for r in found] == [
        (0, 0, 1.0), (0, 1, 1.0), (0, 6, 1.0), (0, 2, 0.0), (5, 5, 1.0), (5, 0, 0.0), (5, 1, 0.0), (5, 2, 0.0)
    ]


def test_profiles_for_lists_leave_out_other_customers(spark, sf001):
    ci = ContentInputs.build(spark, sf001)
    shared = {r[0] for r in ci.shared.select("customer_email").collect()}
    want = {tuple(r) for r in ci.profiles().collect() if r["customer_email"] in shared}
    got = ci.shared_profiles().collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
