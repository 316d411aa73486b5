"""Hand-made rows for each text, ranking and metric rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailrec.functions.text import first_campaign, parse_sku, ustrip
from retailrec.operators import catalog, popularity, profiling, sales, tags
from retailrec.sources import PRODUCT_EXPORT, stack_by_name


def _export_rows(spark, rows):
    """rows: (row_seq, handle, title, tags, variant_sku, image_src)"""
    full = []
    for seq, handle, title, tg, sku, img in rows:
        d = {f.name: None for f in PRODUCT_EXPORT.fields}
        d.update(row_seq=seq, export_file="f", handle=handle, title=title, tags=tg, variant_sku=sku, image_src=img)
        full.append(tuple(d[f.name] for f in PRODUCT_EXPORT.fields))
    return spark.createDataFrame(full, PRODUCT_EXPORT)


def test_sku_parse(spark):
    cases = [
        ("'123", 123),
        ("12'3", 123),
        ("", None),
        (" 12 ", 12),
        ("12.5", None),
        ("1e3", 1000),
        ("0x1A", None),
        ("1d", None),
        ("1_000", None),
        ("+5", 5),
        ("-7", -7),
        ("abc", None),
        ("41000123.0", 41000123),
        ("N-41000123", None),
        (" 41000123 ", 41000123),
        ("99999999999999999999", None),
        ("12.0000000000000000001", None),
        ("1e-20", None),
        ("1200e-2", 12),
        ("-1.5e1", -15),
        ("0e99999999999", 0),
        ("9223372036854775807", 9223372036854775807),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(parse_sku("v")).collect()]
    assert got == [e for _, e in cases]


def test_unicode_strip(spark):
    df = spark.createDataFrame([("　 a b\t\n",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(ustrip(F.col("v"))).collect()] == ["a b", "x", None]


def test_first_non_null_and_image_links(spark):
    rows = [
        (1, "b", None, None, "'1", None),
        (2, "a", "a1", None, "'2", "q"),
        (3, "b", "b2", None, None, "p"),
        (4, None, "z", None, "'4", "r"),
        (5, "a", "a2", None, "'9", None),
        (6, "c", None, None, "'3", None),
    ]
    out = {r["handle"]: r for r in catalog.consolidate(_export_rows(spark, rows)).collect()}
    assert set(out) == {"a", "b", "c"}
    assert (out["a"]["title"], out["b"]["title"], out["c"]["title"]) == ("a1", "b2", None)
    assert (out["a"]["image_links"], out["b"]["image_links"], out["c"]["image_links"]) == ("q", "p", "")
    assert (out["a"]["sku"], out["b"]["sku"], out["c"]["sku"]) == (2, 1, 3)


def test_first_non_null_ignores_row_order(spark):
    rows = [(10 - i, "h", f"t{10 - i}", None, "'5", f"i{10 - i}") for i in range(10)]
    df = _export_rows(spark, rows).repartition(4)
    r = catalog.consolidate(df).collect()[0]
    assert r["title"] == "t1"
    assert r["image_links"] == "; ".join(f"i{i}" for i in range(1, 11))


@pytest.mark.parametrize(
    "text,rec,pop,desc",
    [
        ("Tag:GGsummer 2024", "Tag_summer ", "Tag_summer 2024", "Tag_summer"),
        ("Tag: GGsummer 2024", "Tag_ggsummer ", "Tag_ggsummer 2024", "Tag_summer"),
        ("Tag:AGGX", "Tag_gx", "Tag_gx", "Tag_gx"),
        ("Tag:GGAGx", "Tag_agx", "Tag_agx", "Tag_agx"),
        ("Category:GGsummer 2024", "Category_summer ", "Category_summer 2024", "Category_GGsummer 2024"),
    ],
)
def test_tag_value_modes(spark, text, rec, pop, desc):
    products = spark.createDataFrame([("h", 1, text)], "handle string, sku long, tags string")
    for mode, want in (("recommender", rec), ("popularity", pop), ("description", desc)):
        got = [r["tag"] for r in tags.tag_pairs(products, mode).collect()]
        assert got == [want], mode


def test_tag_split_and_vocabulary(spark):
    products = spark.createDataFrame(
        [("h", 1, "a,,b:1:2,  Tag : GGWinter 2025 , category:X, plain")], "handle string, sku long, tags string"
    )
    vocab = sorted((r["prefix"], r["value"]) for r in tags.tag_vocabulary(products).collect())
    assert vocab == [("Tag", "winter"), ("b", "1:2"), ("category", "x")]


def test_first_campaign(spark):
    df = spark.createDataFrame(
        [("x, Campaign: 2411_a, Campaign:2410_b",), ("campaign:2411_z",), (None,), ("Campaign :  2411_c ",)], "t string"
    )
    assert [r[0] for r in df.select(first_campaign("t")).collect()] == ["2411_a", None, None, "2411_c"]


def test_decay(spark):
    base = dt.datetime(2025, 5, 31, 0, 0)
    rows = [("o", base - dt.timedelta(days=d), "e", "NL", 1, "t", 1.0) for d in (0, 1, 10)]
    df = spark.createDataFrame(
        rows,
        "order_name string, hour timestamp_ntz, customer_email string, shipping_country string, "
        "variant_sku long, product_title string, ordered_item_quantity double",
    )
    got = sorted((r["decay_score"] for r in sales.decay_scores(df).collect()), reverse=True)
    assert [round(x, 6) for x in got] == [1.0, 0.740818, 0.049787]


def test_top_k_ties(spark):
    scores = [1, 2, 2, 1, 2, 1]
    rows = [("NL", t, i, float(s)) for i, (t, s) in enumerate(zip("abcdef", scores))]
    rel = spark.createDataFrame(rows, "shipping_country string, product_title string, variant_sku long, relevance double")
    got = [r["product_title"] for r in popularity.top_skus_by_country(rel, 9).orderBy("rank").collect()]
    assert got == list("bceadf")


def test_duplicates_null_equals_null(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "a int")
    r = profiling.duplicate_row_count(df, "t").collect()[0]
    assert (r["n_rows"], r["n_duplicates"]) == (3, 1)


def test_duplicate_rows_travel_as_short_keys_and_keep_values_apart(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a-", "", 0.0), ("a", "-", 0.0), ("a", "-", -0.0), ("1:a", "b", None), ("1", "a1:b", None)]
    found = profiling.duplicate_row_count(spark.createDataFrame(rows, "x string, y string, z double"), "t")
    assert (found.first()["n_rows"], found.first()["n_duplicates"]) == (7, 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and "hashpartitioning(x" not in plan


def test_histogram_edges(spark):
    counts = {"t1": 1, "t5a": 5, "t5b": 5, "t9": 9}
    pairs = spark.createDataFrame(
        [(f"h{i}", i, tag) for tag, n in counts.items() for i in range(n)], "handle string, sku long, tag string"
    )
    got = [r["n_tags"] for r in tags.tag_frequency_histogram(pairs, cap=2000, bins=4).orderBy("bin").collect()]
    assert got == [1, 0, 2, 1]


def test_histogram_single_value(spark):
    pairs = spark.createDataFrame([("h1", 1, "a"), ("h2", 2, "b")], "handle string, sku long, tag string")
    got = tags.tag_frequency_histogram(pairs, cap=2000, bins=100).orderBy("bin").collect()
    assert len(got) == 100 and got[0]["n_tags"] == 2 and sum(r["n_tags"] for r in got) == 2


def test_union_by_name(spark):
    a = spark.createDataFrame([(1,)], "a int")
    b = spark.createDataFrame([(2, "x")], "a int, b string")
    got = sorted(tuple(r) for r in stack_by_name([a, b]).collect())
    assert got == [(1, None), (2, "x")]


def test_strict_iso_dates(spark):
    from retailrec.functions.time import strict_iso_date

    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("05-03-2023",), ("n/a",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(strict_iso_date(F.col("d"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_schema_check_rejects_changed_types(spark):
    from retailrec.sources import SchemaMismatch, check_schema

    df = spark.createDataFrame([(1,)], T.StructType([T.StructField("row_seq", T.IntegerType())]))
    with pytest.raises(SchemaMismatch):
        check_schema(df, PRODUCT_EXPORT, "product_export")


def test_weekly_country_sales(spark):
    sun = dt.datetime(2025, 6, 1, 23, 0)  # a Sunday: still the week of Monday 2025-05-26
    mon = dt.datetime(2025, 6, 2, 0, 0)
    rows = [
        ("o1", sun, "a@x", "NL", 1, "t", 2.0, "fulfilled", "No"),
        ("o1", sun, "a@x", "NL", 2, "t", 1.0, "fulfilled", "No"),
        ("o1", sun, "a@x", "NL", 2, "t", 1.0, "fulfilled", "No"),  # repeated line counts again
        ("o2", mon, None, "NL", 1, "t", 5.0, "fulfilled", "No"),
        ("o3", mon, "b@x", None, 1, "t", 1.0, "fulfilled", "No"),
        ("o4", mon, "b@x", "NL", 1, "t", 9.0, "fulfilled", "Yes"),
        ("o5", mon, "b@x", "NL", 1, "t", 9.0, "Fulfilled", "No"),
    ]
    df = spark.createDataFrame(
        rows,
        "order_name string, hour timestamp_ntz, customer_email string, shipping_country string, variant_sku long, "
        "product_title string, ordered_item_quantity double, fulfillment_status string, cancelled string",
    )
    got = {
        (r["shipping_country"], r["week_start"]): (r["n_lines"], r["n_orders"], r["n_customers"], r["units"])
        for r in sales.weekly_country_sales(df).collect()
    }
    assert got == {
        ("NL", dt.date(2025, 5, 26)): (3, 1, 1, 4.0),
        ("NL", dt.date(2025, 6, 2)): (1, 1, 0, 5.0),
        (None, dt.date(2025, 6, 2)): (1, 1, 1, 1.0),
    }


def test_tag_profile_drift(spark):
    from retailrec.operators import content

    schema = "customer_email string, tag string, c long"
    train = spark.createDataFrame([("u", "a", 2), ("u", "b", 1), ("v", "a", 1), ("w", "a", 1)], schema)
    holdout = spark.createDataFrame([("u", "a", 1), ("u", "c", 1), ("v", "z", 3), ("x", "a", 1)], schema)
    customers = spark.createDataFrame([("u",), ("v",), ("w",), ("y",), ("u",)], "customer_email string")
    got = {r["customer_email"]: tuple(r)[1:] for r in content.tag_profile_drift(train, holdout, customers).collect()}
    assert set(got) == {"u", "v", "w", "y"}
    assert got["u"][:3] == (2, 2, 1) and math.isclose(got["u"][3], 2 / (math.sqrt(5) * math.sqrt(2)))
    assert got["v"] == (1, 1, 0, 0.0)
    assert got["w"] == (1, 0, 0, 0.0)
    assert got["y"] == (0, 0, 0, 0.0)


def test_lift_needs_a_previous_week(spark):
    rows = [(1, "2025-03-02", 5.0), (1, "2025-03-09", 10.0), (2, "2025-03-02", 4.0), (2, "2025-03-09", 40.0)]
    rows += [(3, "2025-03-09", 7.0), (4, "2025-03-02", 9.0), (4, "2025-03-09", 9.0)]
    weekly = spark.createDataFrame(rows, "variant_sku long, week string, units double").select(
        F.lit("France").alias("shipping_country"), F.to_date("week").alias("week_start"), "variant_sku", "units"
    )
    found = sales.weekly_lift(weekly, 5).collect()
    assert [(r["variant_sku"], str(r["week_start"]), r["lift"]) for r in found] == [(1, "2025-03-09", 2.0)]
