"""Alerts follow the purchase days, whatever order the sales arrive in, and the
published news adds up to the alerts that stand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retailrec.sources.tables import WEB_ORDER_LINES
from retailrec.streaming import keyed_table
from retailrec.streaming.reorder_alerts import read_reorder_alerts, start_reorder_alerts
from retailrec.streaming.sales_stream import await_all


def _day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def _land(spark, landing, sales):
    """Sales as (email, day number, status)."""
    rows = []
    for email, day, status in sales:
        row = dict.fromkeys(WEB_ORDER_LINES.names)
        row |= {"customer_email": email, "fulfillment_status": status, "cancelled": "No"}
        row["hour"] = dt.datetime.combine(_day(day), dt.time(9))
        rows.append(tuple(row[c] for c in WEB_ORDER_LINES.names))
    spark.createDataFrame(rows, WEB_ORDER_LINES).write.mode("append").parquet(landing)


@pytest.fixture()
def shop(spark, scratch):
    """Land some sales and run the stream over them: the alerts that stand."""
    landing, days, news, progress = (os.path.join(scratch, x) for x in ("landing", "days", "news", "progress"))

    def arrive(*sales):
        _land(spark, landing, sales)
        await_all(start_reorder_alerts(spark, landing, days, news, progress))
        return sorted(tuple(r) for r in read_reorder_alerts(spark, days).collect())

    arrive.news = news
    return arrive


def _sold(email, *days):
    return [(email, d, "fulfilled") for d in days]


def test_alert_is_raised_answered_and_disproved(spark, shop):
    # All addresses are made up for the test.
    regular = _sold(" Ann@Shop.example", 0, 5, 8, 12) + _sold("bo@shop.example", 0, 5, 8)
    assert shop(*regular, (None, 17, "fulfilled"), ("", 17, "fulfilled")) == []
    # The due date has passed once a later day begins, even with a line that is no sale.
    alert = ("ann@shop.example", _day(12), 5, _day(17))
    assert shop(("cy@shop.example", 18, "open")) == [(*alert, None)]
    assert shop(*_sold("ann@shop.example ", 20)) == [(*alert, _day(20))]
    # A late sale fills the gap.
    assert shop(*_sold("ANN@shop.example", 16)) == []
    news = spark.read.parquet(shop.news).orderBy("epoch").select("epoch", "returned_on", "change")
    assert [tuple(r) for r in news.collect()] == [(1, None, "raised"), (2, _day(20), "updated"), (3, _day(20), "withdrawn")]


def test_repeated_and_reordered_lines_change_nothing(shop):
    lines = _sold("ann@shop.example", 30, 0, 0, 9, 3) + _sold("bo@shop.example", 1, 2, 3, 4, 5)
    shop(*lines[::2])
    shop(*lines[1::2])
    assert shop(*lines) == [("bo@shop.example", _day(5), 1, _day(6), None)]


def test_newest_rows_survive_complete_copies_and_repeats(spark, scratch):
    schema = "key string, value long"
    typed = spark.createDataFrame([], schema).schema
    table = os.path.join(scratch, "table")
    assert keyed_table.read_newest(spark, table, typed, ["key"]).count() == 0
    batches = [[("a", 1), (None, 1)], [("a", 2)], [("b", 3), (None, 4)], [("a", None)], [("c", 5)]]
    for epoch, rows in enumerate(batches):
        for _ in range(2):  # as after a failure between the write and the commit
            batch = spark.createDataFrame(rows, schema)
            keyed_table.write_changes(batch, table, epoch, typed, ["key"], full_every=2)

    def newest(upto=None):
        return {tuple(r) for r in keyed_table.read_newest(spark, table, typed, ["key"], upto).collect()}

    assert newest() == {("a", None), ("b", 3), ("c", 5), (None, 4)}
    assert newest(upto=2) == {("a", 2), ("b", 3), (None, 4)}
    start = keyed_table.read_changes(spark, table, typed)
    assert start.agg(F.min("epoch")).first()[0] == 3
