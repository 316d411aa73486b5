"""Customer behaviour over time: how soon they buy again, and how many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailrec.functions.text import email_address
from retailrec.functions.time import ntz
from retailrec.operators import sales

# Size of a distinct-count sketch: 2 ** SKETCH_BITS registers, an error of about 1%.
SKETCH_BITS = 13


def reorder_lengths(lines: DataFrame, end: str) -> DataFrame:
    """(sku, days, n_finished, n): intervals between a customer's purchase days of
    a SKU, counted by length. The one since the last purchase is not finished."""
    days = (
        lines.where(sales.is_fulfilled() & (F.col("hour") < ntz(end)) & F.col("variant_sku").isNotNull())
        .select(email_address("customer_email").alias("email"), F.col("variant_sku").alias("sku"), F.to_date("hour").alias("day"))
        .where(F.col("email").isNotNull())
        .distinct()
    )
    following = F.lead("day").over(Window.partitionBy("email", "sku").orderBy("day"))
    intervals = days.withColumn("next", following).select(
        "sku",
        F.date_diff(F.coalesce("next", F.lit(end).cast("date")), "day").alias("days"),
        F.col("next").isNotNull().cast("long").alias("finished"),
    )
    return intervals.groupBy("sku", "days").agg(F.sum("finished").alias("n_finished"), F.count(F.lit(1)).alias("n"))


def reorder_intervals(lengths: DataFrame, horizons: tuple[int, ...] = (30, 90, 180)) -> DataFrame:
    """Per SKU the estimated share of customers who buy it again within each
    horizon, and the median interval (null if fewer than half ever return).

    Unfinished intervals count as long as they last (Kaplan-Meier): at each
    length, the share still waiting falls by finished / all intervals of that
    length or more. A SKU has at most one row per day of the period, so its
    window stays small however often it sells."""
    upwards = Window.partitionBy("sku").orderBy("days")
    at_risk = F.sum("n").over(Window.partitionBy("sku").orderBy(F.col("days").desc()))
    # The product as a sum of logarithms; where everyone left returns, nobody waits any longer.
    stays = F.col("at_risk") - F.col("n_finished")
    steps = lengths.withColumn("at_risk", at_risk).withColumns(
        {"log": F.when(stays > 0, F.log(stays / F.col("at_risk"))), "over": F.max((stays == 0).cast("int")).over(upwards)}
    )
    steps = steps.withColumn(
        "waiting", F.when(F.col("over") == 1, 0.0).otherwise(F.exp(F.coalesce(F.sum("log").over(upwards), F.lit(0.0))))
    )
    # The share still waiting never rises, so its smallest value up to a day is the latest.
    shares = [
        (1 - F.coalesce(F.min(F.when(F.col("days") <= t, F.col("waiting"))), F.lit(1.0))).alias(f"share_{t}")
        for t in horizons
    ]
    return steps.groupBy("sku").agg(
        F.sum("n_finished").alias("n_finished"),
        (F.sum("n") - F.sum("n_finished")).alias("n_unfinished"),
        *shares,
        F.min(F.when(F.round("waiting", 9) <= 0.5, F.col("days"))).alias("median_days"),
    )


def daily_reach(lines: DataFrame) -> DataFrame:
    """(sale_date, shipping_country, customers, n_lines): one distinct-count
    sketch of the buyers per country and day."""
    known = F.col("customer_email").isNotNull() & F.col("shipping_country").isNotNull()
    return (
        lines.where(sales.is_fulfilled() & known)
        .groupBy(F.to_date("hour").alias("sale_date"), "shipping_country")
        .agg(F.hll_sketch_agg("customer_email", SKETCH_BITS).alias("customers"), F.count(F.lit(1)).alias("n_lines"))
    )


def reach(summaries: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct customers and exact lines per country and for all
    countries together (null), over the daily summaries given, grouped by ``by``."""
    merged = summaries.groupBy(*by, "shipping_country").agg(
        F.hll_union_agg("customers").alias("customers"), F.sum("n_lines").alias("n_lines")
    )
    everywhere = merged.groupBy(*by).agg(F.hll_union_agg("customers").alias("customers"), F.sum("n_lines").alias("n_lines"))
    both = merged.unionByName(everywhere.withColumn("shipping_country", F.lit(None).cast("string")))
    return both.select("shipping_country", *by, F.hll_sketch_estimate("customers").alias("est_customers"), "n_lines")
