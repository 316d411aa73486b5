"""SKUs that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailrec import config
from retailrec.functions.ranking import rank_within, score_key


def pair_counts(lines: DataFrame) -> DataFrame:
    """(a, b, n): baskets that hold both SKUs, for a <= b; a = b counts the baskets with the SKU.

    ``lines`` has the columns channel, basket and sku. A basket becomes its set
    of distinct SKUs, whatever its number of lines, and the pairs are counted
    before they are shuffled."""
    baskets = (
        lines.where(F.col("sku").isNotNull())
        .groupBy("channel", "basket")
        .agg(F.collect_set("sku").alias("skus"))
        .select(F.explode("skus").alias("a"), "skus")
    )
    partners = F.filter("skus", lambda sku: sku >= F.col("a"))
    return baskets.select("a", F.explode(partners).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def bought_together(
    counts: DataFrame, k: int = config.TOP_K, min_together: int = config.MIN_BASKETS_TOGETHER
) -> DataFrame:
    """The k strongest partners of each SKU from :func:`pair_counts`.

    The score divides the shared baskets by the geometric mean of both SKUs'
    baskets, so a SKU that is in most baskets does not lead every list."""
    single = counts.where("a = b")
    pairs = (
        counts.where((F.col("a") != F.col("b")) & (F.col("n") >= min_together))
        .join(single.select("a", F.col("n").cast("double").alias("n_a")), "a")
        .join(single.select("b", F.col("n").cast("double").alias("n_b")), "b")
        .withColumn("score", F.col("n") / F.sqrt(F.col("n_a") * F.col("n_b")))
    )
    rows = [
        pairs.select(F.col(x).alias("sku"), F.col(y).alias("other_sku"), F.col("n").alias("n_together"), "score")
        for x, y in (("a", "b"), ("b", "a"))
    ]
    order = [score_key("score").desc(), F.col("n_together").desc(), F.col("other_sku").asc()]
    return rank_within(rows[0].unionByName(rows[1]), ["sku"], order, k).select(
        "sku", "rank", "other_sku", "n_together", "score"
    )
