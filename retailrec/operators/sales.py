"""Online sales lines: status filters, time windows, decay weights, purchase sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailrec import config
from retailrec.functions.time import age_days, decay, ntz

WINDOW_COLUMNS = [
    "order_name",
    "hour",
    "customer_email",
    "shipping_country",
    "variant_sku",
    "product_title",
    "ordered_item_quantity",
]

CLEAN_COLUMNS = [*WINDOW_COLUMNS, "ingested_at"]


def is_fulfilled(df: DataFrame | None = None) -> Column:
    """Status exactly 'fulfilled' and cancelled exactly 'No'; nulls and other
    spellings ('Fulfilled') fail."""
    return (F.col("fulfillment_status") == F.lit("fulfilled")) & (F.col("cancelled") == F.lit("No"))


def train_sales_window(
    sales: DataFrame,
    start: str | None = config.POPULARITY_START,
    end: str | None = config.POPULARITY_END,
) -> DataFrame:
    """Fulfilled, non-cancelled lines with ``start <= hour <= end``; each bound
    is optional and applied on its own. Repeated rows stay."""
    cond = is_fulfilled()
    if start is not None:
        cond = cond & (F.col("hour") >= ntz(start))
    if end is not None:
        cond = cond & (F.col("hour") <= ntz(end))
    return sales.where(cond).select(*WINDOW_COLUMNS)


def train_lines(sales: DataFrame, end: str = config.TRAIN_END) -> DataFrame:
    """Fulfilled, non-cancelled lines strictly before ``end`` (the hold-out start)."""
    return sales.where(is_fulfilled() & (F.col("hour") < ntz(end))).select(*WINDOW_COLUMNS)


def decay_scores(window_rows: DataFrame, rate_per_day: float = config.DECAY_PER_DAY) -> DataFrame:
    """Weight each line by exp(-rate * age in days), age measured from the latest
    hour among the rows. The latest hour is a scalar subquery: Spark computes it
    once and ships the value to every task, no join needed."""
    now = window_rows.agg(F.max("hour")).scalar()
    age = age_days(F.col("hour"), now)
    return window_rows.select(
        "order_name",
        "hour",
        "customer_email",
        "shipping_country",
        "variant_sku",
        "product_title",
        age.alias("age_days"),
        decay(age, rate_per_day).alias("decay_score"),
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Fulfilled, non-cancelled lines, every other column unchanged, plus the
    sale date (calendar date of the order hour)."""
    return sales.where(is_fulfilled()).select(*CLEAN_COLUMNS, F.to_date("hour").alias("sale_date"))


def purchase_history(train: DataFrame) -> DataFrame:
    """Distinct (customer, SKU) of training lines with the number of lines."""
    return (
        train.where(F.col("customer_email").isNotNull() & F.col("variant_sku").isNotNull())
        .groupBy("customer_email", "variant_sku")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def customer_sku_lines(train: DataFrame) -> DataFrame:
    """Lines per (customer, SKU) of the training lines with an email, null SKU
    kept: the one aggregation of the training lines that the purchase history,
    the shared customers and the item-group interactions are all read from."""
    return (
        train.where(F.col("customer_email").isNotNull())
        .groupBy("customer_email", "variant_sku")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def history_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`purchase_history` read from :func:`customer_sku_lines`."""
    return counts.where(F.col("variant_sku").isNotNull())


def shared_customers_from_counts(counts: DataFrame, holdout: DataFrame) -> DataFrame:
    """:func:`shared_customers` with the training side read from
    :func:`customer_sku_lines`."""
    t = counts.groupBy("customer_email").agg(F.sum("n_lines").cast("long").alias("n_train_lines"))
    h = holdout.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("n_holdout_lines")
    )
    return t.join(h, "customer_email")


def shared_customers(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Customers (exact email text) with lines in both the training period and
    the hold-out week, with their line counts. Each side is counted per email
    first, so the join sees one row per customer and side."""
    t = train.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("n_train_lines")
    )
    h = holdout.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("n_holdout_lines")
    )
    return t.join(h, "customer_email")


def holdout_actual_purchases(holdout: DataFrame) -> DataFrame:
    """Per (customer, country) of the hold-out week: the SKUs bought, sorted,
    repeats kept. Lines are first counted per SKU, so a busy customer ships a
    short (sku, count) list to the final aggregate, expanded only at the end."""
    per_sku = (
        holdout.where(
            F.col("customer_email").isNotNull()
            & F.col("shipping_country").isNotNull()
            & F.col("variant_sku").isNotNull()
        )
        .groupBy("customer_email", "shipping_country", "variant_sku")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.array_sort(F.collect_list(F.struct("variant_sku", "n")))
    skus = F.flatten(F.transform(pairs, lambda x: F.array_repeat(x["variant_sku"], x["n"].cast("int"))))
    return per_sku.groupBy("customer_email", "shipping_country").agg(
        skus.alias("skus"), F.sum("n").alias("n_lines")
    )


def holdout_lines_long(holdout: DataFrame) -> DataFrame:
    """Hold-out lines with customer, country and SKU present (long form)."""
    return holdout.where(
        F.col("customer_email").isNotNull() & F.col("shipping_country").isNotNull() & F.col("variant_sku").isNotNull()
    ).select("customer_email", "shipping_country", "variant_sku")


def weekly_country_sales(sales: DataFrame) -> DataFrame:
    """Per (shipping country, week) of fulfilled, non-cancelled lines: lines,
    distinct orders, distinct customers and units. Weeks start on Monday (the
    date of that Monday); a null country is a group of its own.

    Spark plans the two distinct counts as one expanded aggregation that
    removes repeated (week, country, order) and (week, country, customer)
    rows on the map side, so a busy country ships its distinct orders and
    customers, not its lines."""
    lines = sales.where(is_fulfilled()).select(
        "shipping_country",
        F.to_date(F.date_trunc("week", F.col("hour"))).alias("week_start"),
        "order_name",
        "customer_email",
        "ordered_item_quantity",
    )
    return lines.groupBy("shipping_country", "week_start").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("order_name").alias("n_orders"),
        F.countDistinct("customer_email").alias("n_customers"),
        F.sum("ordered_item_quantity").alias("units"),
    )


def week_from(first: str) -> Column:
    """First day of the line's week; weeks of seven days count from ``first``."""
    start = F.to_date(F.lit(first))
    return F.date_add(start, F.floor(F.date_diff(F.to_date("hour"), start) / 7).cast("int") * 7)


def units_by_week(lines: DataFrame, first: str, end: str) -> DataFrame:
    """Units per country, week and SKU of fulfilled, non-cancelled lines with
    ``first <= hour < end``; weeks of seven days count from ``first``."""
    return (
        lines.where(is_fulfilled() & (F.col("hour") >= ntz(first)) & (F.col("hour") < ntz(end)))
        .where(F.col("shipping_country").isNotNull() & F.col("variant_sku").isNotNull())
        .groupBy("shipping_country", week_from(first).alias("week_start"), "variant_sku")
        .agg(F.sum("ordered_item_quantity").alias("units"))
    )


def window_lines(lines: DataFrame, first: str, weeks: int, days: int) -> DataFrame:
    """Fulfilled, non-cancelled lines once for every week whose window holds them.

    The window of a week runs from ``days`` days to one hour before its start.
    ``week_start`` names the week, ``latest`` the last order hour in its window."""
    hours = F.timestamp_diff("MICROSECOND", ntz(first), F.col("hour")) / F.lit(3_600_000_000)
    earliest = F.greatest(F.ceil((hours + 1) / (7 * 24)), F.lit(0)).cast("int")
    last = F.least(F.floor((hours + days * 24) / (7 * 24)), F.lit(weeks - 1)).cast("int")
    rows = (
        lines.where(is_fulfilled())
        .withColumns({"_from": earliest, "_to": last})
        .where("_from <= _to")
        .withColumn("_week", F.explode(F.sequence("_from", "_to")))
        .select(*WINDOW_COLUMNS, F.date_add(F.to_date(F.lit(first)), F.col("_week") * 7).alias("week_start"))
    )
    # One row per week.
    latest = F.broadcast(rows.groupBy("week_start").agg(F.max("hour").alias("latest")))
    return rows.join(latest, "week_start")


def weekly_lift(weekly: DataFrame, min_previous: float) -> DataFrame:
    """SKUs that sold more than in the week before, with previous_units and
    lift = units / previous_units; at least ``min_previous`` units before.

    Each weekly row also counts as "previous" for the week after it, so one
    aggregation pairs the weeks without a join."""
    key = ["shipping_country", "week_start", "variant_sku"]
    after = weekly.select(
        "shipping_country", F.date_add("week_start", 7).alias("week_start"), "variant_sku",
        F.lit(0.0).alias("units"), F.col("units").alias("previous_units"),
    )
    return (
        weekly.withColumn("previous_units", F.lit(0.0))
        .unionByName(after)
        .groupBy(*key)
        .agg(F.sum("units").alias("units"), F.sum("previous_units").alias("previous_units"))
        .where((F.col("previous_units") >= min_previous) & (F.col("previous_units") > 0))
        .withColumn("lift", F.col("units") / F.col("previous_units"))
        .where("lift > 1")
    )
