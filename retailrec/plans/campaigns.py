"""What campaigns bring: sales of their products against all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec import config
from retailrec.operators import catalog, sales
from retailrec.plans.inputs import Inputs


def campaign_uplift(
    spark: SparkSession, data_dir: str, first: str = config.CAMPAIGN_FIRST_MONTH, last: str = config.CAMPAIGN_LAST_MONTH
) -> DataFrame:
    """Per campaign and country: units of its SKUs in the campaign month and the
    month before, the same for SKUs without a campaign, and the ratio of both
    growth rates. Campaign names start with their month as yymm; the month and the
    one before must lie between ``first`` and ``last``."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("web_order_history").unionByName(inputs.sales())
    monthly = (
        lines.where(sales.is_fulfilled() & F.col("shipping_country").isNotNull())
        .groupBy("variant_sku", "shipping_country", F.trunc("hour", "month").alias("sold"))
        .agg(F.sum("ordered_item_quantity").alias("units"))
    )
    skus = catalog.sku_catalog(inputs.export()).select(F.col("sku").alias("variant_sku"), "campaign")
    units = (
        monthly.join(skus, "variant_sku")
        .groupBy("campaign", "shipping_country", "sold")
        .agg(F.sum("units").alias("units"))
    )
    month = F.when(
        F.col("campaign").rlike("^[0-9]{2}(0[1-9]|1[0-2])"),
        F.try_to_timestamp(F.concat(F.lit("20"), F.substring("campaign", 1, 4)), F.lit("yyyyMM")).cast("date"),
    )
    inside = F.col("month").between(F.add_months(F.lit(first).cast("date"), 1), F.lit(last).cast("date"))
    is_month, is_before = F.col("sold") == F.col("month"), F.col("sold") == F.add_months("month", -1)
    campaigns = (
        units.withColumn("month", month)
        .where(inside & (is_month | is_before))
        .groupBy("campaign", "shipping_country", "month")
        .agg(
            F.coalesce(F.sum(F.when(is_month, F.col("units"))), F.lit(0.0)).alias("units"),
            F.coalesce(F.sum(F.when(is_before, F.col("units"))), F.lit(0.0)).alias("units_before"),
        )
    )
    # One row per country and month.
    others = units.where(F.col("campaign").isNull()).select(F.col("shipping_country").alias("in"), "sold", "units")
    for name, shift in (("other_units", 0), ("other_units_before", -1)):
        other = others.select("in", F.add_months("sold", -shift).alias("of"), F.col("units").alias("_other"))
        same = (F.col("shipping_country") == F.col("in")) & (F.col("month") == F.col("of"))
        campaigns = campaigns.join(other, same, "left").withColumn(name, F.coalesce("_other", F.lit(0.0)))
        campaigns = campaigns.drop("in", "of", "_other")
    growth = (F.col("units") / F.col("units_before")) / (F.col("other_units") / F.col("other_units_before"))
    known = (F.col("units_before") > 0) & (F.col("other_units") > 0) & (F.col("other_units_before") > 0)
    return campaigns.withColumn("uplift", F.when(known, growth)).select(
        "campaign", "shipping_country", "month", "units", "units_before", "other_units", "other_units_before", "uplift"
    )
