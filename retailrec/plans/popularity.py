"""Jobs of the time-decayed popularity recommender.

Relevance of a sales line decays as exp(-0.3 * age in days), age counted from
the latest order hour of the training window. Lists: the same global top 9
for every country, the top 9 per country, and the top 9 per country among
products of campaigns starting with '2411'. Each list is scored on the
hold-out week with precision and recall at 9 per (customer, country).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec import config
from retailrec.functions.ranking import rank_within, score_key
from retailrec.functions.time import age_days, decay, ntz
from retailrec.operators import evaluation, popularity, sales
from retailrec.plans.inputs import Inputs
from retailrec.sources import ensure_checkpoint_dir, out_path, stack_by_name, write_table


def train_sales_window(
    spark: SparkSession,
    data_dir: str,
    start: str | None = config.POPULARITY_START,
    end: str | None = config.POPULARITY_END,
) -> DataFrame:
    """Fulfilled, non-cancelled sales lines within optional closed hour bounds."""
    return sales.train_sales_window(Inputs(spark, data_dir).sales(), start, end)


def decay_scores(spark: SparkSession, data_dir: str, rate_per_day: float = config.DECAY_PER_DAY) -> DataFrame:
    """Decay weight of every line of the default training window."""
    return sales.decay_scores(Inputs(spark, data_dir).window(), rate_per_day)


def country_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decayed relevance per (country, title, SKU)."""
    return popularity.country_relevance(decay_scores(spark, data_dir))


def global_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decayed relevance per SKU over all countries."""
    return popularity.global_relevance(decay_scores(spark, data_dir))


def top_skus_by_country(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The nine most relevant SKUs of each shipping country."""
    return popularity.top_skus_by_country(country_relevance(spark, data_dir), k)


def top_skus_global(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The nine globally most relevant SKUs, listed for every country of the window."""
    inputs = Inputs(spark, data_dir)
    window = inputs.window()
    return popularity.top_skus_global(popularity.global_relevance(sales.decay_scores(window)), window, k)


def campaign_top_skus_by_country(
    spark: SparkSession, data_dir: str, k: int = config.TOP_K, prefix: str = config.CAMPAIGN_PREFIX
) -> DataFrame:
    """Per country, the nine most relevant SKUs of campaign products."""
    inputs = Inputs(spark, data_dir)
    return popularity.campaign_top_skus_by_country(country_relevance(spark, data_dir), inputs.campaigns(), k, prefix)


def trending_campaigns(spark: SparkSession, data_dir: str, days: int = config.TRENDING_DAYS) -> DataFrame:
    """Order lines per campaign over the last days of the training window."""
    inputs = Inputs(spark, data_dir)
    return popularity.trending_campaigns(inputs.window(), inputs.campaigns(), days)


def holdout_actual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer bought per country in the hold-out week."""
    return sales.holdout_actual_purchases(Inputs(spark, data_dir).holdout())


def _holdout_long(holdout: DataFrame) -> DataFrame:
    return sales.holdout_lines_long(holdout).withColumnRenamed("variant_sku", "sku")


def _country_lists(lists: DataFrame) -> DataFrame:
    return lists.select("shipping_country", "rank", F.col("variant_sku").alias("sku"))


def score_country_lists(holdout: DataFrame, lists: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Per (customer, country) of the hold-out week: hits, precision and recall
    of the country's list."""
    scored = evaluation.score_lists(
        _holdout_long(holdout), _country_lists(lists), ["customer_email", "shipping_country"], ["shipping_country"], k
    )
    return scored.select("customer_email", "shipping_country", "hits", "precision_at_k", "recall_at_k")


def holdout_country_counts(holdout: DataFrame) -> DataFrame:
    """Hold-out lines counted per (customer, country, SKU): what every
    country list is scored against."""
    return (
        _holdout_long(holdout)
        .groupBy("customer_email", "shipping_country", "sku")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def score_country_counts(counts: DataFrame, lists: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """:func:`score_country_lists` against :func:`holdout_country_counts`."""
    scored = evaluation.score_counts(
        counts, _country_lists(lists), ["customer_email", "shipping_country"], ["shipping_country"], k
    )
    return scored.select("customer_email", "shipping_country", "hits", "precision_at_k", "recall_at_k")


def popularity_eval_by_country(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    """Per-country lists scored per (customer, country) on the hold-out week."""
    inputs = Inputs(spark, data_dir)
    return score_country_lists(inputs.holdout(), top_skus_by_country(spark, data_dir, k), k)


def popularity_lists(
    inputs: Inputs,
    rate_per_day: float = config.DECAY_PER_DAY,
    k: int = config.TOP_K,
    prefix: str = config.CAMPAIGN_PREFIX,
) -> dict[str, DataFrame]:
    """The three popularity lists keyed by scope: 'general', 'country', 'campaign'.

    The window's lines are read and aggregated once: the decay sums per
    (country, title, SKU) are checkpointed and every list is built from them.
    """
    ensure_checkpoint_dir(inputs.spark)
    decayed = sales.decay_scores(inputs.window(), rate_per_day)
    sums = popularity.relevance_sums(decayed).checkpoint(eager=True)
    by_country = popularity.country_relevance_from_sums(sums)
    return {
        "general": popularity.top_skus_global(popularity.global_relevance_from_sums(sums), sums, k),
        "country": popularity.top_skus_by_country(by_country, k),
        "campaign": popularity.campaign_top_skus_by_country(by_country, inputs.campaigns(), k, prefix),
    }


def popularity_recommender(
    spark: SparkSession,
    data_dir: str,
    k: int = config.TOP_K,
    output_dir: str | None = None,
    inputs: Inputs | None = None,
) -> DataFrame:
    """Build the three popularity lists, write them as (group, rank, sku)
    tables, score each on the hold-out week (read with an explicit schema) and
    write the metrics table: one row per scope with the number of
    (customer, country) pairs and mean precision and recall at k."""
    inputs = inputs or Inputs(spark, data_dir)
    base = output_dir or out_path(spark, data_dir, "popularity")
    # The hold-out week is read and counted once; the three lists are scored against it.
    ensure_checkpoint_dir(spark)
    counts = holdout_country_counts(inputs.holdout()).checkpoint(eager=True)
    rows = []
    for scope, lists in popularity_lists(inputs, k=k).items():
        written = write_table(
            lists.select(
                F.col("shipping_country").alias("group"), "rank", F.col("variant_sku").alias("sku"), "relevance"
            ),
            f"{base}/lists_{scope}",
        )
        scored = score_country_counts(
            counts, written.select(F.col("group").alias("shipping_country"), "rank", F.col("sku").alias("variant_sku")), k
        )
        rows.append(
            evaluation.summarize(scored, [], "n_pairs").select(
                F.lit(scope).alias("scope"), "n_pairs", "precision_at_k", "recall_at_k"
            )
        )
    metrics = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return write_table(metrics, f"{base}/metrics")


def sales_by_country_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly lines, orders, customers and units per shipping country over the
    whole sales report: the series a seasonal popularity baseline starts from."""
    return sales.weekly_country_sales(Inputs(spark, data_dir).sales()).select(
        "shipping_country", "week_start", "n_lines", "n_orders", "n_customers", "units"
    )


def _trending(lines: DataFrame, first: str, k: int, min_previous: float) -> DataFrame:
    lift = sales.weekly_lift(sales.units_by_week(lines, first, config.TRAIN_END), min_previous)
    order = [score_key("lift").desc(), F.col("units").desc(), F.col("variant_sku").asc()]
    return rank_within(lift, ["shipping_country", "week_start"], order, k)


def weekly_trending_skus(
    spark: SparkSession, data_dir: str, k: int = config.TOP_K, min_previous: float = config.TRENDING_MIN_UNITS
) -> DataFrame:
    """Per country and week (from Sunday), the SKUs whose units grew most over the week before."""
    return _trending(Inputs(spark, data_dir).sales(), config.FIRST_WEEK, k, min_previous).select(
        "shipping_country", "week_start", "rank", "variant_sku", "units", "previous_units", "lift"
    )


def seasonal_skus_by_country(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    """Per country and week, the best-selling SKUs of the same week last year:
    364 days earlier, so that it starts on the same weekday."""
    history = Inputs(spark, data_dir).table("web_order_history")
    weekly = sales.units_by_week(history, config.FIRST_WEEK_LAST_YEAR, config.LAST_YEAR_END).where("units > 0")
    order = [F.col("units").desc(), F.col("variant_sku").asc()]
    return rank_within(weekly, ["shipping_country", "week_start"], order, k).select(
        "shipping_country", F.date_add("week_start", 364).alias("week_start"), "rank", "variant_sku", "units"
    )


def popularity_backtest(
    spark: SparkSession, data_dir: str, k: int = config.TOP_K, output_dir: str | None = None
) -> DataFrame:
    """Replay the country lists week by week, each made from earlier sales only.

    Three baselines compete: decayed popularity over the last 31 days, the SKUs
    that grew most in the week before, and the best sellers of the same week
    last year. All weeks are computed together, with the week as a grouping
    key. The lists and the metrics (one row per week and model) are written."""
    ensure_checkpoint_dir(spark)
    base = output_dir or out_path(spark, data_dir, "backtest")
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("web_order_history").unionByName(inputs.sales())

    window = sales.window_lines(lines, config.FIRST_WEEK, config.BACKTEST_WEEKS, config.BACKTEST_DAYS)
    weight = decay(age_days(F.col("hour"), F.col("latest")), config.DECAY_PER_DAY)
    relevance = (
        window.dropna(subset=["shipping_country", "product_title", "variant_sku"])
        .groupBy("week_start", "shipping_country", "product_title", "variant_sku")
        .agg(F.sum(weight).alias("relevance"))
    )
    order = [score_key("relevance").desc(), F.col("product_title").asc(), F.col("variant_sku").asc()]
    trending = _trending(lines, config.FIRST_TRENDING_WEEK, k, config.TRENDING_MIN_UNITS)
    models = {
        "decayed": rank_within(relevance, ["week_start", "shipping_country"], order, k),
        "trending": trending.withColumn("week_start", F.date_add("week_start", 7)),
        "seasonal": seasonal_skus_by_country(spark, data_dir, k),
    }
    columns = ["week_start", "shipping_country", "rank", F.col("variant_sku").alias("sku")]
    lists = write_table(
        stack_by_name([rows.select(F.lit(name).alias("model"), *columns) for name, rows in models.items()]),
        f"{base}/lists",
    )

    tested = lines.where((F.col("hour") >= ntz(config.FIRST_WEEK)) & (F.col("hour") < ntz(config.TRAIN_END)))
    key = ["week_start", "customer_email", "shipping_country"]
    bought = (
        tested.withColumn("week_start", sales.week_from(config.FIRST_WEEK))
        .select(*key, "variant_sku")
        .unionByName(
            inputs.holdout().withColumn("week_start", F.lit(config.HOLDOUT_WEEK).cast("date")).select(*key, "variant_sku")
        )
        .dropna()
        .groupBy(*key, F.col("variant_sku").alias("sku"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .checkpoint(eager=True)
    )
    metrics = []
    for name in models:
        scored = evaluation.score_counts(
            bought, lists.where(F.col("model") == name), key, ["week_start", "shipping_country"], k
        )
        metrics.append(evaluation.summarize(scored, ["week_start"], "n_pairs").withColumn("model", F.lit(name)))
    return write_table(
        stack_by_name(metrics).select("week_start", "model", "n_pairs", "precision_at_k", "recall_at_k"),
        f"{base}/metrics",
    )
