"""Bounded set-based operators against brute force on small random inputs."""

from __future__ import annotations

import math
import random

import numpy as np

from retailrec.functions.ids import dense_index
from retailrec.operators import collaborative as cf
from retailrec.operators import content, similar_products


def _brute_resolve(ranked, pop, bought, k):
    out = {}
    for user, groups in ranked.items():
        picks = []
        for g in sorted(groups, key=lambda x: x[0]):
            rows = sorted(pop.get(g[1], []), key=lambda r: r[1])
            pick = next((sku for sku, _ in rows if sku not in bought.get(user, set())), None)
            if pick is not None:
                picks.append((pick, g[1]))
        out[user] = picks[:k]
    return out


def test_resolve_groups_matches_brute_force(spark):
    rnd = random.Random(7)
    users = [f"u{i}" for i in range(40)]
    groups = [f"g{i}" for i in range(12)]
    pop = {}
    for g in groups:
        skus = rnd.sample(range(30), rnd.randint(0, 6))
        pop[g] = [(s, r + 1) for r, s in enumerate(skus)]
    bought = {u: set(rnd.sample(range(30), rnd.randint(0, 20))) for u in users}
    ranked = {u: [(r + 1, g) for r, g in enumerate(rnd.sample(groups, rnd.randint(0, 12)))] for u in users}
    k = 4
    rg = spark.createDataFrame(
        [(u, r, g) for u, gs in ranked.items() for r, g in gs], "customer_email string, group_rank int, group_id string"
    )
    pdf = spark.createDataFrame(
        [(g, s, r) for g, rows in pop.items() for s, r in rows], "group_id string, variant_sku long, rank_in_group int"
    )
    bdf = spark.createDataFrame(
        [(u, s) for u, ss in bought.items() for s in ss], "customer_email string, variant_sku long"
    )
    got = {}
    for r in cf.resolve_groups(rg, pdf, bdf, k).orderBy("customer_email", "rank").collect():
        got.setdefault(r["customer_email"], []).append((r["variant_sku"], r["group_id"]))
    want = {u: v for u, v in _brute_resolve(ranked, pop, bought, k).items() if v}
    assert got == want


def test_standin_ranking_keeps_enough_groups(spark):
    rnd = random.Random(3)
    users = [f"u{i}" for i in range(30)]
    groups = [f"g{i}" for i in range(10)]
    pop = {g: [(s, r + 1) for r, s in enumerate(rnd.sample(range(15), rnd.randint(1, 3)))] for g in groups}
    bought = {u: set(rnd.sample(range(15), rnd.randint(0, 12))) for u in users}
    inter = [(u, g, rnd.randint(1, 5)) for u in users for g in rnd.sample(groups, 3)]
    idf = spark.createDataFrame(inter, "customer_email string, group_id string, n_interactions long")
    pdf = spark.createDataFrame(
        [(g, s, r) for g, rows in pop.items() for s, r in rows], "group_id string, variant_sku long, rank_in_group int"
    )
    bdf = spark.createDataFrame(
        [(u, s) for u, ss in bought.items() for s in ss], "customer_email string, variant_sku long"
    )
    cust = spark.createDataFrame([(u,) for u in users], "customer_email string")
    k = 3
    ranked = cf.standin_group_ranking(cust, idf, pdf, bdf, k)
    got = {}
    for r in cf.resolve_groups(ranked, pdf, bdf, k).orderBy("customer_email", "rank").collect():
        got.setdefault(r["customer_email"], []).append((r["variant_sku"], r["group_id"]))
    totals = {}
    for _, g, n in inter:
        totals[g] = totals.get(g, 0) + n
    order = sorted(totals, key=lambda g: (-totals[g], g))
    full = {u: [(i + 1, g) for i, g in enumerate(order)] for u in users}
    want = {u: v for u, v in _brute_resolve(full, pop, bought, k).items() if v}
    assert got == want


def test_cosine_topk_matches_brute_force(spark):
    rnd = random.Random(11)
    tag_names = [f"T{i}" for i in range(8)]
    products = [(f"h{i:02d}", 100 + i // 2) for i in range(25)]  # two handles share each SKU
    ptags = {h: set(rnd.sample(tag_names, rnd.randint(0, 3))) for h, _ in products}
    users = {f"u{i}": {t: rnd.randint(1, 4) for t in rnd.sample(tag_names, rnd.randint(1, 4))} for i in range(15)}
    n_user = {u: max(c.values()) + rnd.randint(0, 2) for u, c in users.items()}
    n_cand = 7
    prod_df = spark.createDataFrame(products, "handle string, sku long")
    pairs = spark.createDataFrame(
        [(h, s, t) for h, s in products for t in ptags[h]], "handle string, sku long, tag string"
    )
    prof = spark.createDataFrame(
        [(u, t, c / n_user[u], n_user[u]) for u, cs in users.items() for t, c in cs.items()],
        "customer_email string, tag string, weight double, n_products long",
    )
    cust = spark.createDataFrame([(u,) for u in users], "customer_email string")
    got = {}
    for r in content.cosine_topk(prof, cust, prod_df, pairs, n_cand).collect():
        got.setdefault(r["customer_email"], {})[r["rank"]] = (r["handle"], r["similarity"])
    for u, cs in users.items():
        uvec = np.array([cs.get(t, 0) / n_user[u] for t in tag_names])
        scored = []
        for h, s in products:
            pvec = np.array([1.0 if t in ptags[h] else 0.0 for t in tag_names])
            nu, npv = np.linalg.norm(uvec), np.linalg.norm(pvec)
            sim = 0.0 if nu == 0 or npv == 0 else float(uvec @ pvec / (nu * npv))
            scored.append((-round(sim, 12), s, h, sim))
        scored.sort()
        want = {i + 1: (h, sim) for i, (_, _, h, sim) in enumerate(scored[:n_cand])}
        assert set(got[u]) == set(want)
        for rank, (h, sim) in want.items():
            assert got[u][rank][0] == h
            assert math.isclose(got[u][rank][1], sim, rel_tol=1e-9, abs_tol=1e-12)


def test_short_lists_hold_what_recommendations_need(spark, monkeypatch):
    monkeypatch.setattr(similar_products, "PROFILES", 5)
    monkeypatch.setattr(similar_products, "TAGS", 4)
    rnd = random.Random(5)
    tag_names = [f"T{i}" for i in range(6)]
    products = [(f"h{i:02d}", 100 + i // 2, f"title {i}") for i in range(40)]  # two handles share each SKU
    prod_df = spark.createDataFrame(products, "handle string, sku long, title string")
    pairs = spark.createDataFrame(
        [(h, s, t) for h, s, _ in products for t in rnd.sample(tag_names, rnd.randint(0, 3))],
        "handle string, sku long, tag string",
    )
    campaigns = spark.createDataFrame(
        [(h, rnd.choice(["2411", "2411_x", "2505", None])) for h, _, _ in products], "handle string, campaign string"
    )
    users = [f"u{i}" for i in range(17)]
    history = spark.createDataFrame(
        [(u, s) for u in users[1:] for s in rnd.sample(range(100, 120), rnd.randint(1, 12))],
        "customer_email string, variant_sku long",
    )
    profiles = spark.createDataFrame(
        [(u, t, rnd.randint(1, 4) / 4, 4) for u in users for t in rnd.sample(tag_names, rnd.randint(1, 4))],
        "customer_email string, tag string, weight double, n_products long",
    )
    n, k = 15, 3
    full = content.cosine_topk(profiles, profiles, prod_df, pairs, n)
    short = content.shortlists(profiles, profiles, prod_df, pairs, history, campaigns, n, k)
    assert short.groupBy("customer_email").count().agg({"count": "max"}).first()[0] <= 2 * k < n
    for lists in (
        lambda found: content.content_recommendations(found, history, prod_df, k),
        lambda found: content.content_campaign_recommendations(found, history, campaigns, k),
    ):
        want = sorted(map(tuple, lists(full).collect()))
        assert want and sorted(map(tuple, lists(short).collect())) == want


def test_dense_index_is_gapless_binary_order(spark):
    values = [f"v{i:04d}" for i in range(500)] + ["Z", "a", "é", None]
    df = spark.createDataFrame([(v,) for v in values * 2], "value string").repartition(5)
    got = {r["value"]: r["idx"] for r in dense_index(df, "value", "idx", n_partitions=6).collect()}
    expected = sorted(v for v in set(values) if v is not None)
    expected.sort(key=lambda s: s.encode("utf-8"))
    assert got == {v: i for i, v in enumerate(expected)}
