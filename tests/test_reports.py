"""Jobs whose result has no exact SQL statement: approximate counts against
the exact ones, the wide one-hot matrix against the long pairs it is built
from, the schema report against the stored schema, and the long metrics table
against the recommenders it collects."""

from __future__ import annotations

import math
import os

import pytest
from compare import duckdb_for

from retailrec.plans import content, popularity, quality, report


def _within_bounds(pairs: list[tuple[int, int]]) -> tuple[bool, str]:
    """At least 95% of estimates within 5% of the exact count, none beyond 10%."""
    errors = [abs(est - exact) / exact if exact else float(est != 0) for est, exact in pairs]
    close = sum(e <= 0.05 for e in errors)
    ok = close >= math.ceil(0.95 * len(errors)) and all(e <= 0.10 for e in errors)
    return ok, f"{close}/{len(errors)} within 5%, worst {max(errors, default=0):.4f}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_receipts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = {
        r[0]: (r[1], r[2])
        for r in duckdb_for(data_dir)
        .execute(
            "SELECT entity, count(DISTINCT sales_header_pos_id), count(*) FROM pos_transactions "
            "WHERE entity IS NOT NULL GROUP BY entity "
            "UNION ALL SELECT 'ALL', count(DISTINCT sales_header_pos_id), count(*) FROM pos_transactions"
        )
        .fetchall()
    }
    got = {r["entity"]: (r["est_receipts"], r["n_lines"]) for r in quality.approx_distinct_receipts(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(got[e][1] == exact[e][1] for e in exact)
    ok, msg = _within_bounds([(got[e][0], exact[e][0]) for e in exact])
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_by_country(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = {
        r[0]: (r[1], r[2])
        for r in duckdb_for(data_dir)
        .execute(
            "SELECT shipping_country, count(DISTINCT customer_email), count(*) FROM web_order_lines "
            "WHERE fulfillment_status = 'fulfilled' AND cancelled = 'No' AND shipping_country IS NOT NULL "
            "GROUP BY shipping_country"
        )
        .fetchall()
    }
    got = {
        r["shipping_country"]: (r["est_customers"], r["n_lines"])
        for r in quality.approx_distinct_customers_by_country(spark, data_dir).collect()
    }
    assert set(got) == set(exact)
    assert all(got[c][1] == exact[c][1] for c in exact)
    ok, msg = _within_bounds([(got[c][0], exact[c][0]) for c in exact])
    assert ok, msg


@pytest.mark.parametrize("table", ["pos_transactions", "web_order_lines", "holdout_lines", "product_export"])
def test_schema_report_lists_stored_columns(spark, sf001, table):
    stored = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).schema.fields
    rows = quality.schema_report(spark, sf001, table).orderBy("position").collect()
    assert [(r["position"], r["column_name"], r["data_type"]) for r in rows] == [
        (i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(stored)
    ]
    assert {r["table_name"] for r in rows} == {table}


def test_metrics_report_collects_each_recommender(spark, sf001, scratch):
    got = report.metrics_report(spark, sf001, output_dir=f"{scratch}/metrics").collect()
    keys = {(r["model"], r["scope"], r["metric"]) for r in got}
    assert len(keys) == len(got)
    assert {r["k"] for r in got} == {9}
    assert {m for m, _, _ in keys} == {"popularity", "content", "collaborative"}
    assert {x for _, _, x in keys} == {"precision", "recall"}
    pop = {r["scope"]: r for r in popularity.popularity_recommender(spark, sf001, output_dir=f"{scratch}/pop").collect()}
    cont = {r["scope"]: r for r in content.content_recommender(spark, sf001, output_dir=f"{scratch}/cont").collect()}
    for model, source, population in (("popularity", pop, "n_pairs"), ("content", cont, "n_users")):
        rows = [r for r in got if r["model"] == model]
        assert {r["scope"] for r in rows} == set(source)
        for r in rows:
            want = source[r["scope"]]
            assert math.isclose(r["value"], want[f"{r['metric']}_at_k"], rel_tol=1e-9, abs_tol=1e-12)
            assert r["population"] == want[population]
    for r in got:
        assert 0.0 <= r["value"] <= 1.0


def test_changed_input_starts_a_new_batch(spark, scratch):
    from retailrec.plans.report import input_state

    path = f"{scratch}/lines"
    spark.range(5).write.parquet(path)
    first = input_state([spark.read.parquet(path)])
    assert input_state([spark.read.parquet(path)]) == first
    spark.range(6).write.mode("overwrite").parquet(path)
    assert input_state([spark.read.parquet(path)]) != first
