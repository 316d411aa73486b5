"""Product tags as features: (product, tag) pairs, vocabulary, frequencies,
the wide one-hot matrix and frequent-tag signatures.

Tags stay in long form ``(handle, sku, tag)``: the set of tag columns depends
on the data, and a long table needs no schema decided on the driver. The wide
matrix is only built on request, from an explicit vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailrec import config
from retailrec.functions.text import (
    DESCRIPTION_PREFIXES,
    RECOMMENDER_PREFIXES,
    item_prefix,
    item_value,
    tag_items,
    ustrip,
    value_description,
    value_popularity,
    value_recommender,
    value_vocabulary,
)

MODES = ("recommender", "description", "popularity")


def tag_items_long(products: DataFrame) -> DataFrame:
    """One row per tag item holding a ':' of each tagged product:
    (handle, sku, prefix, raw) with the prefix stripped and the raw value not."""
    items = products.where(F.col("tags").isNotNull()).select(
        "handle", "sku", F.explode(tag_items("tags")).alias("_item")
    )
    item = ustrip(F.col("_item"))
    return (
        items.select("handle", "sku", item.alias("_item"))
        .where(F.instr(F.col("_item"), ":") > 0)
        .select("handle", "sku", item_prefix(F.col("_item")).alias("prefix"), item_value(F.col("_item")).alias("raw"))
    )


def tag_pairs(products: DataFrame, mode: str = "recommender") -> DataFrame:
    """Distinct (handle, sku, tag) with tag = prefix + '_' + normalised value.

    ``recommender``: prefixes Category, SKU Type, Tag; GG/AG dropped before
    stripping, lower-cased, trailing digits dropped with no final strip.
    ``popularity``: same prefixes, digits kept.
    ``description``: prefixes Category, SKU Type, Campaign, Tag; only Tag
    values are cleaned and lower-cased.
    """
    items = tag_items_long(products)
    prefix, raw = F.col("prefix"), F.col("raw")
    if mode == "recommender":
        items, value = items.where(prefix.isin(*RECOMMENDER_PREFIXES)), value_recommender(raw)
    elif mode == "popularity":
        items, value = items.where(prefix.isin(*RECOMMENDER_PREFIXES)), value_popularity(raw)
    elif mode == "description":
        items, value = items.where(prefix.isin(*DESCRIPTION_PREFIXES)), value_description(prefix, raw)
    else:
        raise ValueError(f"unknown tag mode {mode!r}; expected one of {MODES}")
    return items.select("handle", "sku", F.concat(prefix, F.lit("_"), value).alias("tag")).distinct()


def tag_vocabulary(products: DataFrame) -> DataFrame:
    """Distinct (prefix, value) over all prefixes; every value lower-cased,
    'Tag' values also cleaned of GG/AG and trailing digits."""
    items = tag_items_long(products)
    return items.select("prefix", value_vocabulary(F.col("prefix"), F.col("raw")).alias("value")).distinct()


def tag_counts(pairs: DataFrame) -> DataFrame:
    """Number of distinct products per tag."""
    return pairs.groupBy("tag").agg(F.count_distinct("handle").alias("n_products"))


def tag_frequency(pairs: DataFrame, threshold: int = config.TAG_THRESHOLD) -> DataFrame:
    """Tags carried by strictly more than ``threshold`` products."""
    return tag_counts(pairs).where(F.col("n_products") > F.lit(threshold))


def tag_frequency_histogram(
    pairs: DataFrame, cap: int = config.HISTOGRAM_CAP, bins: int = config.HISTOGRAM_BINS
) -> DataFrame:
    """Equal-width histogram of per-tag product counts below ``cap``.

    Bin i (1-based) holds lo + (i-1)w <= v < lo + iw with w = (hi - lo)/bins;
    the last bin also holds hi; with lo = hi every value is in bin 1. The bin
    of v is floor((v - lo) * bins / (hi - lo)) + 1, computed on integers so it
    is exact at the edges. Empty bins are listed with 0.
    """
    spark = pairs.sparkSession
    counts = tag_counts(pairs).where(F.col("n_products") < F.lit(cap)).select(F.col("n_products").alias("v"))
    lo = counts.agg(F.min("v")).scalar()
    hi = counts.agg(F.max("v")).scalar()
    span = hi - lo
    raw_bin = F.floor((F.col("v") - lo) * F.lit(bins) / span) + 1
    bin_of = F.when(span == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    filled = counts.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n_tags"))
    axis = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    width = span.cast("double") / F.lit(float(bins))
    return (
        axis.join(filled, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_low"),
            (lo + F.col("bin") * width).alias("bin_high"),
            F.coalesce(F.col("n_tags"), F.lit(0)).cast("long").alias("n_tags"),
        )
        .orderBy("bin")
    )


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def tag_onehot_wide(products: DataFrame, pairs: DataFrame) -> DataFrame:
    """Wide 0/1 matrix: one row per consolidated product, one int column per
    tag of the vocabulary (sorted), 1 when the product carries the tag.

    The vocabulary becomes the schema, so it is read on the driver: its size is
    that of the result's header. For very large vocabularies the long ``pairs``
    table holds the same information in rows.
    """
    vocab = [r["tag"] for r in pairs.select("tag").distinct().orderBy("tag").collect()]
    keys = products.select("handle", "sku")
    if not vocab:
        return keys
    wide = pairs.groupBy("handle").pivot("tag", vocab).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(_quote(t)), F.lit(0)).cast("int").alias(t) for t in vocab]
    return keys.join(wide, "handle", "left").select("handle", "sku", *cols)


def item_group_signatures(
    products: DataFrame, pairs: DataFrame, threshold: int = config.TAG_THRESHOLD
) -> DataFrame:
    """0/1 signature strings per product over the frequent tags.

    F = tags with more than ``threshold`` products, in binary string order;
    C = members of F starting with 'Category_'. ftag_id has one character per
    member of F ('1' when the product carries it), fcat_id one per member of C.
    The frequent vocabulary is a single array value computed by a scalar
    subquery (its size is bounded by the number of pairs / threshold), so it is
    shipped to tasks as a literal and no join is needed.
    """
    freq = tag_frequency(pairs, threshold)
    vocab = freq.agg(F.coalesce(F.array_sort(F.collect_list("tag")), F.array().cast("array<string>"))).scalar()
    product_tags = pairs.groupBy("handle").agg(F.collect_set("tag").alias("_tags"))
    base = (
        products.select("handle", "sku")
        .join(product_tags, "handle", "left")
        .withColumn("_tags", F.coalesce(F.col("_tags"), F.array().cast("array<string>")))
        .withColumn("_vocab", vocab)
    )

    def signature(vocab_col):
        bits = F.transform(vocab_col, lambda t: F.when(F.array_contains(F.col("_tags"), t), "1").otherwise("0"))
        return F.array_join(bits, "")

    cats = F.filter(F.col("_vocab"), lambda t: t.startswith("Category_"))
    return base.select(
        "handle",
        "sku",
        signature(F.col("_vocab")).alias("ftag_id"),
        signature(cats).alias("fcat_id"),
    )
