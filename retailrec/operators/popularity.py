"""Time-decayed popularity: relevance sums and top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailrec import config
from retailrec.functions.ranking import rank_within, score_key, with_positions
from retailrec.functions.text import starts_with


def country_relevance(decayed: DataFrame) -> DataFrame:
    """Sum of decay weights per (country, title, SKU); rows with a null key are
    dropped. Partial aggregation sums on the map side, so a hot SKU or
    country never ships its raw lines."""
    return (
        decayed.where(
            F.col("shipping_country").isNotNull() & F.col("product_title").isNotNull() & F.col("variant_sku").isNotNull()
        )
        .groupBy("shipping_country", "product_title", "variant_sku")
        .agg(F.sum("decay_score").alias("relevance"))
    )


def relevance_sums(decayed: DataFrame) -> DataFrame:
    """Sum of decay weights per (country, title, SKU) with null keys kept: the
    one aggregation of the lines that both the per-country and the global
    relevance can be read from (its size is bounded by countries x catalogue,
    not by the number of lines)."""
    return decayed.groupBy("shipping_country", "product_title", "variant_sku").agg(
        F.sum("decay_score").alias("relevance")
    )


def country_relevance_from_sums(sums: DataFrame) -> DataFrame:
    """:func:`country_relevance` read from :func:`relevance_sums`."""
    return sums.where(
        F.col("shipping_country").isNotNull() & F.col("product_title").isNotNull() & F.col("variant_sku").isNotNull()
    )


def global_relevance_from_sums(sums: DataFrame) -> DataFrame:
    """:func:`global_relevance` read from :func:`relevance_sums`."""
    return sums.where(F.col("variant_sku").isNotNull()).groupBy("variant_sku").agg(F.sum("relevance").alias("relevance"))


def global_relevance(decayed: DataFrame) -> DataFrame:
    """Sum of decay weights per SKU over all countries (null SKU dropped)."""
    return (
        decayed.where(F.col("variant_sku").isNotNull())
        .groupBy("variant_sku")
        .agg(F.sum("decay_score").alias("relevance"))
    )


def top_skus_by_country(relevance: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The k most relevant rows per country: relevance (rounded to 9 places)
    descending, then title, then SKU ascending."""
    ranked = rank_within(
        relevance,
        ["shipping_country"],
        [score_key("relevance").desc(), F.col("product_title").asc(), F.col("variant_sku").asc()],
        k,
    )
    return ranked.select("shipping_country", "rank", "variant_sku", "product_title", "relevance")


def top_skus_global(global_rel: DataFrame, window_rows: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The same k globally most relevant SKUs for every country of the window.

    ``window_rows``: any rows of the window with its ``shipping_country``
    values (the lines themselves, or their per-country relevance sums). The top k is a distributed take-ordered (k rows per partition, then k
    overall). Countries are paired with the list through an equi-join on the
    rank (k positions per country), not a cross join.
    """
    order = [score_key("relevance").desc(), F.col("variant_sku").asc()]
    top = global_rel.orderBy(*order).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    countries = window_rows.where(F.col("shipping_country").isNotNull()).select("shipping_country").distinct()
    slots = with_positions(countries, F.lit(k), "rank")
    # `top` has at most k rows.
    return slots.join(F.broadcast(top), "rank").select("shipping_country", "rank", "variant_sku", "relevance")


def campaign_top_skus_by_country(
    relevance: DataFrame,
    campaigns: DataFrame,
    k: int = config.TOP_K,
    prefix: str = config.CAMPAIGN_PREFIX,
) -> DataFrame:
    """Top k per country among SKUs whose product campaign starts with ``prefix``.

    ``campaigns`` is (handle, sku, campaign) per consolidated product; a SKU on
    two handles gives two rows. Ranking as in :func:`top_skus_by_country`,
    handle last.
    """
    camp = campaigns.where(starts_with("campaign", prefix)).select(
        F.col("sku").alias("variant_sku"), "handle", "campaign"
    )
    joined = relevance.join(camp, "variant_sku")
    ranked = rank_within(
        joined,
        ["shipping_country"],
        [
            score_key("relevance").desc(),
            F.col("product_title").asc(),
            F.col("variant_sku").asc(),
            F.col("handle").asc(),
        ],
        k,
    )
    return ranked.select(
        "shipping_country", "rank", "variant_sku", "product_title", "handle", "campaign", "relevance"
    )


def trending_campaigns(
    window_rows: DataFrame, campaigns: DataFrame, days: int = config.TRENDING_DAYS
) -> DataFrame:
    """Order lines per product campaign with hour strictly after (latest hour - days).

    Lines are counted per SKU before the join to the catalogue, so the join
    sees one row per SKU instead of one per line.
    """
    now = window_rows.agg(F.max("hour")).scalar()
    since = F.timestamp_add("DAY", F.lit(-days), now)
    per_sku = (
        window_rows.where(F.col("hour") > since)
        .groupBy("variant_sku")
        .agg(F.count("order_name").alias("n"))
    )
    camp = campaigns.where(F.col("campaign").isNotNull()).select(F.col("sku").alias("variant_sku"), "campaign")
    return (
        per_sku.join(camp, "variant_sku")
        .groupBy("campaign")
        .agg(F.sum("n").alias("n_orders"))
        .orderBy(F.col("n_orders").desc(), F.col("campaign").asc())
    )
