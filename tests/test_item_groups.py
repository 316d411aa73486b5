"""Item groups of a small made-up catalogue in which some tags are frequent."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailrec.functions.ranking import rank_across
from retailrec.operators import collaborative, tags


def test_groups_and_ranks_of_a_small_catalogue(spark):
    products = spark.createDataFrame(
        [
            ("a", 1, "Category:Bags, Tag:red"),
            ("b", 2, "Category:Bags, Tag:red"),
            ("c", 3, "Category:Bags, Tag:rare"),
            ("d", 4, "Category:Cups, Tag:red"),
            ("e", 1, "Category:Bags"),  # the same SKU on a second handle
        ],
        "handle string, sku long, tags string",
    )
    pairs = tags.tag_pairs(products, "recommender")
    frequent = {r.tag: r.n_products for r in tags.tag_frequency(pairs, 2).collect()}
    assert sorted(frequent.values()) == [3, 4]
    groups = {r.handle: (r.ftag_id, r.fcat_id) for r in tags.item_group_signatures(products, pairs, 2).collect()}
    assert groups["a"] == groups["b"] == ("11", "1")
    assert groups["c"] == groups["e"] and groups["c"][1] == "1" and sorted(groups["c"][0]) == ["0", "1"]
    assert groups["d"][1] == "0" and groups["d"][0] not in (groups["a"][0], groups["c"][0])

    signatures = tags.item_group_signatures(products, pairs, 2)
    sold = [(1, "A", 2.0), (1, "A", 1.0), (2, "B", 5.0), (3, "C", 3.0), (4, "D", 1.0)]
    train = spark.createDataFrame(sold, "variant_sku long, product_title string, ordered_item_quantity double")
    campaigns = products.select("handle", F.lit(None).cast("string").alias("campaign"))
    ranked = collaborative.group_item_popularity(train, signatures, campaigns)
    rows = {(r.ftag_id, r.variant_sku): (r.quantity, r.rank_in_group) for r in ranked.collect()}
    red, plain, cups = groups["a"][0], groups["c"][0], groups["d"][0]
    assert rows == {(red, 2): (5.0, 1), (red, 1): (3.0, 2), (plain, 1): (3.0, 1), (plain, 3): (3.0, 2), (cups, 4): (1.0, 1)}


def test_ranks_of_one_group_that_spans_partitions(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") >= 10, "hot").alias("g"), "id")
    ranked = rank_across(rows.repartition(7), "g", [F.col("id").desc()])
    assert ranked.where("g = 'hot' and rank != 5000 - id").count() == 0
    assert ranked.where("g is null and rank != 10 - id").count() == 0
    assert ranked.count() == 5_000
