"""Product catalogue: SKU parsing, consolidation per handle, campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailrec.functions.text import first_campaign, parse_number, parse_sku

# Text columns consolidated as their first non-null value in export order.
FIRST_VALUE_COLUMNS = [
    "title",
    "body_html",
    "vendor",
    "product_category",
    "tags",
    "published",
    "option1_name",
    "option1_value",
    "variant_price",
    "variant_inventory_qty",
    "status",
]

CATALOG_COLUMNS = [
    "handle",
    *FIRST_VALUE_COLUMNS,
    "image_links",
    "sku_text",
    "sku",
]


def sku_text_parse(export: DataFrame) -> DataFrame:
    """Numeric SKU of each export row (null when the text is not an integral number)."""
    return export.select("row_seq", "variant_sku", parse_sku("variant_sku").alias("sku"))


def _first_non_null(col: str, order: str = "row_seq"):
    # min_by skips rows whose ordering value is null, so masking the order
    # where the value is null yields the first non-null value in export order.
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order))).alias(col)


def consolidate(export: DataFrame) -> DataFrame:
    """One row per product handle.

    Each text column takes its first non-null value in ``row_seq`` order,
    independently of the others; image links are the non-null image URLs
    joined with '; ' in export order ('' when none). Rows without handle and
    handles whose SKU does not parse are dropped. All aggregates are
    partial-aggregation friendly, so a handle with very many rows is combined
    on the map side before the shuffle.
    """
    aggs = [_first_non_null(c) for c in FIRST_VALUE_COLUMNS]
    aggs.append(F.expr("listagg(image_src, '; ') WITHIN GROUP (ORDER BY row_seq)").alias("image_links"))
    aggs.append(_first_non_null("variant_sku").alias("sku_text"))
    grouped = export.where(F.col("handle").isNotNull()).groupBy("handle").agg(*aggs)
    return (
        grouped.withColumn("image_links", F.coalesce(F.col("image_links"), F.lit("")))
        .withColumn("sku", parse_sku("sku_text"))
        .where(F.col("sku").isNotNull())
        .select(*CATALOG_COLUMNS)
    )


def one_product_per_sku(products: DataFrame) -> DataFrame:
    """Of consolidated products with the same SKU only the one with the smallest handle."""
    first = products.groupBy("sku").agg(F.min("handle").alias("handle"))
    return products.join(first.select("handle"), "handle", "left_semi")


def sku_catalog(export: DataFrame) -> DataFrame:
    """One row per SKU of the exports with its product's title, tags and campaign.

    A SKU on several handles belongs to the smallest one, so that joining sales
    to this table never counts a line twice. Option, price and stock are the first
    values of the rows with that handle and SKU; title and tags come from all rows
    of the handle."""
    rows = export.where(F.col("handle").isNotNull())
    variants = (
        rows.withColumn("sku", parse_sku("variant_sku"))
        .where(F.col("sku").isNotNull())
        .groupBy("sku", "handle")
        .agg(*[_first_non_null(c) for c in ("option1_value", "variant_price", "variant_inventory_qty")])
    )
    owners = variants.groupBy("sku").agg(
        F.count(F.lit(1)).alias("n_handles"),
        F.min(F.struct("handle", "option1_value", "variant_price", "variant_inventory_qty")).alias("_v"),
    )
    products = rows.groupBy(F.col("handle").alias("_h")).agg(_first_non_null("title"), _first_non_null("tags"))
    return owners.join(products, F.col("_v.handle") == F.col("_h")).select(
        "sku",
        F.col("_h").alias("handle"),
        "n_handles",
        "title",
        "tags",
        first_campaign("tags").alias("campaign"),
        F.col("_v.option1_value").alias("option1_value"),
        parse_number("_v.variant_price").alias("price"),
        parse_sku("_v.variant_inventory_qty").alias("inventory_qty"),
    )


def product_campaign(products: DataFrame) -> DataFrame:
    """First 'Campaign' tag value of each consolidated product (null when none)."""
    return products.select("handle", "sku", first_campaign("tags").alias("campaign"))
