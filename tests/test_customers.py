"""Reorder intervals and customer reach against hand-worked and exact results."""

from __future__ import annotations

import datetime

import pytest
from compare import duckdb_for
from pyspark.sql import functions as F

from retailrec.operators import customers
from retailrec.plans import customers as jobs


def test_reorder_intervals_of_a_worked_example(spark):
    # Two customers came back after 10 and 20 days, a third is still out after 15.
    lengths = spark.createDataFrame([(1, 10, 1, 1), (1, 15, 0, 1), (1, 20, 1, 1)], "sku long, days int, n_finished long, n long")
    row = customers.reorder_intervals(lengths, (10, 15, 20)).first()
    assert (row.n_finished, row.n_unfinished, row.median_days) == (2, 1, 20)
    assert [row.share_10, row.share_15, row.share_20] == pytest.approx([1 / 3, 1 / 3, 1])


def test_reach_is_near_the_exact_count(spark, sf001, scratch):
    got = {(r.shipping_country, r.period_end): r for r in jobs.customer_reach(spark, sf001, output_dir=f"{scratch}/reach").collect()}
    exact = duckdb_for(sf001).execute("""
        WITH sold AS (
          SELECT customer_email, shipping_country, CAST(hour AS DATE) AS day FROM (
            SELECT customer_email, shipping_country, hour, fulfillment_status, cancelled FROM web_order_history UNION ALL
            SELECT customer_email, shipping_country, hour, fulfillment_status, cancelled FROM web_order_lines)
          WHERE fulfillment_status = 'fulfilled' AND cancelled = 'No' AND customer_email IS NOT NULL AND shipping_country IS NOT NULL),
        ends AS (SELECT CAST(unnest(generate_series(DATE '2025-03-01', DATE '2025-05-31', INTERVAL 1 DAY)) AS DATE) AS period_end)
        SELECT shipping_country, period_end, count(DISTINCT customer_email), count(*)
        FROM sold JOIN ends ON day BETWEEN period_end - 27 AND period_end
        GROUP BY GROUPING SETS ((shipping_country, period_end), (period_end))""").fetchall()
    assert len(got) == len(exact)
    errors = []
    for country, end, people, lines in exact:
        row = got[country, end]
        assert row.n_lines == lines
        errors.append(abs(row.est_customers - people) / people)
    assert max(errors) <= 0.1 and sorted(errors)[int(0.95 * len(errors))] <= 0.05


def test_a_new_day_leaves_the_others_alone(spark, scratch):
    def lines(*rows):
        sold = spark.createDataFrame(rows, "customer_email string, shipping_country string, day string")
        return sold.select("*", F.col("day").cast("timestamp_ntz").alias("hour"), F.lit("fulfilled").alias("fulfillment_status"),
                           F.lit("No").alias("cancelled"))

    jobs.add_days(lines(("a", "Spain", "2025-01-01"), ("b", "Spain", "2025-01-01")), f"{scratch}/days")
    summaries = jobs.add_days(lines(("a", "Spain", "2025-01-02"), ("c", "France", "2025-01-02")), f"{scratch}/days")
    assert {r[0] for r in summaries.select("sale_date").distinct().collect()} == {datetime.date(2025, 1, 1), datetime.date(2025, 1, 2)}
    both = {r.shipping_country: (r.est_customers, r.n_lines) for r in jobs.reach_between(summaries, "2025-01-01", "2025-01-02").collect()}
    assert both == {"Spain": (2, 3), "France": (1, 1), None: (3, 4)}
