"""Choose recommender settings on an earlier week, before the hold-out week is looked at."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec import config
from retailrec.functions.ranking import rank_within, score_key
from retailrec.functions.time import age_days, decay, ntz
from retailrec.operators import evaluation, sales
from retailrec.plans import collaborative, popularity
from retailrec.plans.inputs import Inputs
from retailrec.sources import ensure_checkpoint_dir, out_path, write_table

DECAYS = (0.03, 0.1, 0.3, 1.0)
WINDOWS = (7, 31, 84)
ALPHAS = (0.1, 1.0, 10.0, 40.0)
_SETTING = "model string, decay double, window_days int, alpha double"


class EarlierWeek(Inputs):
    """Inputs in which the week from the end of training stands in for the hold-out week."""

    def holdout(self) -> DataFrame:
        start = datetime.fromisoformat(self.options.train_end)
        hour = F.col("hour")
        return self.sales().where((hour >= ntz(str(start))) & (hour < ntz(str(start + timedelta(days=7)))))


def country_scores(inputs: Inputs, settings: list[tuple[float, int]], k: int = config.TOP_K) -> DataFrame:
    """Mean precision and recall of the country lists per (decay, window_days).

    The lines of the longest window are read once and weighed for all settings in
    one aggregation; the setting is then one more grouping key."""
    end = datetime.fromisoformat(inputs.options.train_end)
    starts = {days: str(end - timedelta(days=days)) for _, days in settings}
    lines = sales.train_sales_window(inputs.sales(), min(starts.values()), str(end - timedelta(hours=1)))
    age = age_days(F.col("hour"), lines.agg(F.max("hour")).scalar())
    key = ["shipping_country", "product_title", "variant_sku"]
    sums = [
        F.sum(F.when(F.col("hour") >= ntz(starts[days]), decay(age, rate))).alias(f"_{i}")
        for i, (rate, days) in enumerate(settings)
    ]
    relevance = (
        lines.dropna(subset=key)
        .groupBy(*key)
        .agg(*sums)
        .unpivot(key, [f"_{i}" for i in range(len(settings))], "setting", "relevance")
        .where(F.col("relevance").isNotNull())
    )
    order = [score_key("relevance").desc(), F.col("product_title").asc(), F.col("variant_sku").asc()]
    lists = rank_within(relevance, ["setting", "shipping_country"], order, k).select(
        "setting", "shipping_country", "rank", F.col("variant_sku").alias("sku")
    )
    names = F.explode(F.array(*[F.lit(f"_{i}") for i in range(len(settings))])).alias("setting")
    bought = popularity.holdout_country_counts(inputs.holdout()).select("*", names).checkpoint(eager=True)
    scored = evaluation.score_counts(
        bought, lists, ["setting", "customer_email", "shipping_country"], ["setting", "shipping_country"], k
    )
    described = inputs.spark.createDataFrame(
        [(f"_{i}", "country", rate, days, None) for i, (rate, days) in enumerate(settings)], f"setting string, {_SETTING}"
    )
    return described.join(evaluation.summarize(scored, ["setting"], "n_evaluated"), "setting", "left").drop("setting")


def collaborative_scores(inputs: Inputs, alphas: list[float], k: int = config.TOP_K) -> DataFrame:
    """Mean precision and recall of the factorisation's SKU lists per ``alpha``,
    the weight of a purchase in the model's confidence. The sales, the purchases per
    item group and the ids are prepared once."""
    ci = collaborative.CollabInputs.build(inputs.spark, inputs.data_dir, inputs=inputs)
    found = scope = None
    for alpha in alphas:
        scope = collaborative.train_scope(ci, "ftag_id", alpha, scope)
        lists = collaborative.sku_lists(ci, scope, "ftag_id", config.N_GROUPS, k)
        means = evaluation.summarize(collaborative.score_scope(ci, lists, k), [], "n_evaluated")
        part = means.select(
            F.lit("collaborative").alias("model"), F.lit(None).cast("double").alias("decay"),
            F.lit(None).cast("int").alias("window_days"), F.lit(alpha).alias("alpha"), *means.columns,
        ).checkpoint(eager=True)
        found = part if found is None else found.unionByName(part)
    return found


def recommender_tuning(
    spark: SparkSession,
    data_dir: str,
    validation_start: str = config.VALIDATION_START,
    k: int = config.TOP_K,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every setting of the country lists and of the factorisation on the
    week from ``validation_start``, choose the best per model by recall, then
    precision, and score only those on the hold-out week. Written as a table."""
    ensure_checkpoint_dir(spark)
    earlier = EarlierWeek(spark, data_dir, options=config.Options(train_end=validation_start))
    settings = [(rate, days) for rate in DECAYS for days in WINDOWS]
    scores = country_scores(earlier, settings, k).unionByName(collaborative_scores(earlier, list(ALPHAS), k))
    order = [
        score_key("recall_at_k").desc_nulls_last(), score_key("precision_at_k").desc_nulls_last(),
        F.col("decay").asc(), F.col("window_days").asc(), F.col("alpha").asc(),
    ]
    # One row per setting: at most 16.
    scores = rank_within(scores, ["model"], order).withColumn("chosen", F.col("rank") == 1).drop("rank").checkpoint(eager=True)
    best = {row["model"]: row for row in scores.where("chosen").collect()}
    later = Inputs(spark, data_dir)
    held_out = country_scores(later, [(best["country"]["decay"], best["country"]["window_days"])], k).unionByName(
        collaborative_scores(later, [best["collaborative"]["alpha"]], k)
    )
    held_out = held_out.select(
        F.col("model").alias("of"),
        F.col("precision_at_k").alias("holdout_precision_at_k"),
        F.col("recall_at_k").alias("holdout_recall_at_k"),
    )
    table = scores.join(held_out, (F.col("model") == F.col("of")) & F.col("chosen"), "left").select(
        "model", "decay", "window_days", "alpha", F.col("n_evaluated").cast("long").alias("n_evaluated"),
        "precision_at_k", "recall_at_k", "chosen", "holdout_precision_at_k", "holdout_recall_at_k",
    )
    return write_table(table, output_dir or out_path(spark, data_dir, "tuning"))
