"""Reports that compare recommenders or evaluation options, against plain Python over the collected lists."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retailrec import config
from retailrec.operators import collaborative as cf
from retailrec.plans import content, popularity, report, tuning
from retailrec.plans.inputs import Inputs

K = config.TOP_K


def _lists(df, key, sku="variant_sku"):
    lists = defaultdict(list)
    for row in df.select(key, sku).collect():
        lists[row[0]].append(row[1])
    return lists


def test_comparison_equals_plain_scoring(spark, sf0001, scratch):
    got = {
        (r["model"], r["scope"]): r for r in report.recommender_comparison(spark, sf0001, output_dir=scratch).collect()
    }
    assert len(got) == 12
    week = F.col("week_start")
    by_country = {
        "global": popularity.top_skus_global(spark, sf0001),
        "country": popularity.top_skus_by_country(spark, sf0001),
        "trending": popularity.weekly_trending_skus(spark, sf0001).where(week == "2025-05-25"),
        "seasonal": popularity.seasonal_skus_by_country(spark, sf0001).where(week == "2025-06-01"),
    }
    lists = {name: (1, _lists(df, "shipping_country")) for name, df in by_country.items()}
    lists["content"] = (0, _lists(content.content_recommendations(spark, sf0001), "customer_email", "sku"))
    known = _lists(content.purchase_history(spark, sf0001), "customer_email")
    bought = [
        ((r["customer_email"], r["shipping_country"]), r["skus"])
        for r in popularity.holdout_actual_purchases(spark, sf0001).collect()
        if r["customer_email"] in {s[0] for s in content.shared_train_holdout_customers(spark, sf0001).collect()}
    ]
    for model, (part, by_key) in lists.items():
        for scope in ("all", "new"):
            scores, shown, empty = [], set(), 0
            for pair, skus in bought:
                drop = set(known[pair[0]]) if scope == "new" else set()
                actual = [s for s in skus if s not in drop]
                if not actual:
                    continue
                listed = [s for s in by_key[pair[part]] if s not in drop]
                hits = len(set(listed) & set(actual))
                scores.append((hits / min(K, len(listed)) if listed else 0.0, hits / len(actual)))
                shown.update(listed)
                empty += not listed
            row = got[model, scope]
            assert (row["n_pairs"], row["n_empty"], row["n_skus"]) == (len(scores), empty, len(shown))
            assert row["precision_at_k"] == pytest.approx(sum(p for p, _ in scores) / len(scores))
            assert row["recall_at_k"] == pytest.approx(sum(r for _, r in scores) / len(scores))
    assert got["collaborative", "new"]["n_pairs"] == got["content", "new"]["n_pairs"]


def test_status_filter_scores_the_same_trained_lists(spark, sf0001, scratch, monkeypatch):
    fits = []
    fit = cf.fit_als
    monkeypatch.setattr(cf, "fit_als", lambda *args, **kwargs: fits.append(1) or fit(*args, **kwargs))
    found = report.evaluation_options_report(spark, sf0001, f"{scratch}/Options").collect()
    assert len(fits) == 4  # two kinds of groups, with and without shared SKUs
    filtered = Inputs(spark, sf0001, options=config.Options(holdout_status_filter=True))
    alone = content.content_recommender(spark, sf0001, output_dir=f"{scratch}/alone", inputs=filtered).collect()
    got = {
        (r["scope"], r["metric"]): (r["population"], round(r["value"], 9))
        for r in found
        if r["model"] == "content" and r["holdout_status_filter"] and not r["dedupe_sku"]
    }
    assert got == {
        (r["scope"], name): (r["n_users"], round(r[f"{name}_at_k"], 9)) for r in alone for name in ("precision", "recall")
    }


def test_tuning_prepares_interactions_once(spark, sf0001, monkeypatch):
    made = []
    ids = cf.dense_user_item_ids
    monkeypatch.setattr(cf, "dense_user_item_ids", lambda rows: made.append(1) or ids(rows))
    scores = tuning.collaborative_scores(Inputs(spark, sf0001), [1.0, 10.0]).collect()
    assert sorted(r["alpha"] for r in scores) == [1.0, 10.0]
    assert len(made) == 1
