"""Streaming jobs end where the batch jobs are, whatever the arrival order
and even when the stream is stopped and restarted."""

from __future__ import annotations

import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailrec.operators import catalog as catalog_ops
from retailrec.operators import popularity as pop_ops
from retailrec.operators import sales
from retailrec.streaming import sales_stream as ss


def _land(spark, lines, landing, slices):
    """Append the lines to the landing folder one arrival slice at a time."""
    for i in slices:
        lines.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(landing)


def _sliced(spark, data_dir, n=5):
    lines = spark.read.parquet(os.path.join(data_dir, "web_order_lines.parquet"))
    return lines.withColumn("_slice", F.ntile(n).over(Window.orderBy("ingested_at")) - 1)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is not None, str(x)) for x in r))


def test_ingest_is_exactly_once_across_restart(spark, sf0001, scratch):
    lines = _sliced(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    table, quarantine, ckpt = (os.path.join(scratch, x) for x in ("clean", "quarantine", "ckpt"))
    _land(spark, lines, landing, [0, 1])
    ss.await_all(ss.start_order_ingest(spark, landing, table, quarantine, ckpt))
    _land(spark, lines, landing, [2, 3, 4])
    ss.await_all(ss.start_order_ingest(spark, landing, table, quarantine, ckpt))
    src = spark.read.parquet(os.path.join(sf0001, "web_order_lines.parquet"))
    want = sales.clean_sales(src).where(F.col("variant_sku").isNotNull())
    assert _bag(ss.read_ingested(spark, table)) == _bag(want)
    bad = spark.read.parquet(quarantine)
    assert bad.count() == sales.clean_sales(src).where(F.col("variant_sku").isNull()).count()


def test_country_relevance_and_top_lists_equal_batch(spark, sf0001, scratch):
    lines = _sliced(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    state, top, ckpt = (os.path.join(scratch, x) for x in ("state", "top", "ckpt"))
    for slices in ([0, 1], [2, 3, 4]):  # the second start resumes from the first
        _land(spark, lines, landing, slices)
        ss.await_all(ss.start_country_relevance(spark, landing, state, ckpt, top_dir=top))
    src = spark.read.parquet(os.path.join(sf0001, "web_order_lines.parquet"))
    batch = pop_ops.country_relevance(sales.decay_scores(sales.train_sales_window(src)))
    got = {tuple(r[:3]): r[3] for r in ss.read_country_relevance(spark, state).collect()}
    want = {tuple(r[:3]): r[3] for r in batch.collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)
    got_top = [tuple(r[:4]) for r in spark.read.parquet(top).orderBy("shipping_country", "rank").collect()]
    want_top = [tuple(r[:4]) for r in pop_ops.top_skus_by_country(batch).orderBy("shipping_country", "rank").collect()]
    assert got_top == want_top


def test_daily_campaign_orders_count_late_lines(spark, sf0001, scratch):
    lines = _sliced(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    _land(spark, lines, landing, range(5))
    export = spark.read.parquet(os.path.join(sf0001, "product_export.parquet"))
    camps = catalog_ops.product_campaign(catalog_ops.consolidate(export))
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    ss.await_all(ss.start_daily_campaign_orders(spark, landing, camps, table, ckpt))
    src = spark.read.parquet(os.path.join(sf0001, "web_order_lines.parquet"))
    want = (
        src.where(sales.is_fulfilled())
        .join(camps.where(F.col("campaign").isNotNull()).select(F.col("sku").alias("variant_sku"), "campaign"), "variant_sku")
        .groupBy(F.to_date("hour").alias("sale_date"), "campaign")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("ordered_item_quantity").alias("quantity"))
    )
    assert _bag(ss.read_daily_campaign_orders(spark, table)) == _bag(want)
