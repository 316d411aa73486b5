"""Jobs on customer behaviour: reorder intervals and customer reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec import config
from retailrec.operators import customers
from retailrec.plans.inputs import Inputs
from retailrec.sources import out_path


def _all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.table("web_order_history").unionByName(inputs.sales())


def reorder_intervals(spark: SparkSession, data_dir: str, end: str = config.TRAIN_END) -> DataFrame:
    """How soon customers buy each SKU again, those who have not come back by ``end`` included."""
    return customers.reorder_intervals(customers.reorder_lengths(_all_sales(spark, data_dir), end))


def add_days(lines: DataFrame, path: str) -> DataFrame:
    """Write the daily customer summaries of ``lines`` below ``path``, one folder
    per day. Days that are there already and not in ``lines`` stay as they are."""
    daily = customers.daily_reach(lines)
    daily.repartition("sale_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "sale_date"
    ).parquet(path)
    return lines.sparkSession.read.schema(daily.schema).parquet(path)


def reach_between(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Customers and lines per country from ``start`` to ``end``, both included."""
    return customers.reach(summaries.where(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))


def customer_reach(
    spark: SparkSession,
    data_dir: str,
    period_days: int = 28,
    first: str = config.REACH_START,
    last: str = config.REACH_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimated distinct buyers per country over the ``period_days`` up to each
    date from ``first`` to ``last``, merged from stored daily summaries."""
    summaries = add_days(_all_sales(spark, data_dir), output_dir or out_path(spark, data_dir, "customers/daily_reach"))
    ends = F.sequence(
        F.greatest(F.col("sale_date"), F.lit(first).cast("date")),
        F.least(F.date_add("sale_date", period_days - 1), F.lit(last).cast("date")),
    )
    lower, upper = F.date_sub(F.lit(first).cast("date"), period_days - 1), F.lit(last).cast("date")
    periods = summaries.where(F.col("sale_date").between(lower, upper)).withColumn("period_end", F.explode(ends))
    return customers.reach(periods, "period_end")
