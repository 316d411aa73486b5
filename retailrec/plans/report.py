"""Cross-recommender jobs: the long metrics table, the scheduled batch run,
and one customer's recommendations side by side."""

from __future__ import annotations

import hashlib
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec import config
from retailrec.functions.metrics import precision_at_k, recall_at_k
from retailrec.operators import content as content_ops
from retailrec.operators import popularity as pop_ops
from retailrec.operators import sales
from retailrec.plans import collaborative, content, popularity
from retailrec.plans.catalog import catalog_consolidation
from retailrec.plans.ingest import sales_report_ingest
from retailrec.plans.inputs import Inputs
from retailrec.sources import ensure_checkpoint_dir, is_complete, out_path, read_table, stack_by_name, write_table

METRIC_COLUMNS = ["model", "scope", "metric", "k", "value", "population"]


def metrics_long(model: str, summary: DataFrame, population_col: str, k: int = config.TOP_K) -> DataFrame:
    """(model, scope, metric, k, value, population) rows of one recommender's
    per-scope summary: one row for precision and one for recall."""
    return summary.select(
        F.lit(model).alias("model"),
        "scope",
        F.explode(
            F.array(
                F.struct(F.lit("precision").alias("metric"), F.col("precision_at_k").alias("value")),
                F.struct(F.lit("recall").alias("metric"), F.col("recall_at_k").alias("value")),
            )
        ).alias("_m"),
        F.col(population_col).cast("long").alias("population"),
    ).select("model", "scope", "_m.metric", F.lit(k).alias("k"), "_m.value", "population")


def combine_metrics(pop: DataFrame, cont: DataFrame, collab: DataFrame, k: int = config.TOP_K) -> DataFrame:
    return (
        metrics_long("popularity", pop, "n_pairs", k)
        .unionByName(metrics_long("content", cont, "n_users", k))
        .unionByName(metrics_long("collaborative", collab, "n_users", k))
    )


def metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inputs: Inputs | None = None,
    trained: str | None = None,
) -> DataFrame:
    """Run the three recommenders and collect their precision and recall into
    one long metrics table (written). ``trained`` is the output folder of an
    earlier report whose content and collaborative lists are scored again."""
    base = output_dir or out_path(spark, data_dir, "metrics_report")
    pop = popularity.popularity_recommender(spark, data_dir, output_dir=f"{base}/popularity", inputs=inputs)
    cont = content.content_recommender(
        spark, data_dir, output_dir=f"{base}/content", inputs=inputs, trained=trained and f"{trained}/content"
    )
    collab = collaborative.collaborative_recommender(
        spark, data_dir, output_dir=f"{base}/collaborative", inputs=inputs, trained=trained and f"{trained}/collaborative"
    )
    return write_table(combine_metrics(pop, cont, collab), f"{base}/metrics")


def evaluation_options_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The metrics report under each combination of the two evaluation
    options: how far the scores depend on cancelled or unfulfilled hold-out
    lines, and on SKUs that several products share.

    The hold-out filter changes neither training nor catalogue and only removes
    customers, so the lists made without it are scored again with it."""
    base = output_dir or out_path(spark, data_dir, "evaluation_options")
    reports = []
    for fulfilled, dedupe in product((False, True), repeat=2):
        options = config.Options(holdout_status_filter=fulfilled, dedupe_sku=dedupe)
        unfiltered = f"{base}/{'one_product_per_sku' if dedupe else 'all_products'}"
        report = metrics_report(
            spark,
            data_dir,
            f"{unfiltered}-fulfilled" if fulfilled else unfiltered,
            Inputs(spark, data_dir, options=options),
            trained=unfiltered if fulfilled else None,
        )
        reports.append(
            report.select(F.lit(fulfilled).alias("holdout_status_filter"), F.lit(dedupe).alias("dedupe_sku"), "*")
        )
    return stack_by_name(reports)


def input_state(tables: list[DataFrame]) -> str:
    """Short name for the files behind ``tables``: it changes with their paths,
    sizes and modification times."""
    state = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    parts = [t.select(state).distinct().agg(F.coalesce(F.bit_xor("file"), F.lit(0))).first()[0] for t in tables]
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def recommendation_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: config.Options = config.Options(),
) -> DataFrame:
    """Scheduled batch: ingest sales, consolidate the catalogue, run the three
    recommenders on the two written tables and write the metrics report.

    ``options`` names the end of the training window, the popularity window and
    the hold-out table. Every stage writes its tables below a folder named after
    the options and the state of the input files: a run that was stopped goes on
    with its unfinished stages, and new input or other options start a new run.
    Input schemas are checked before anything runs."""
    Inputs(spark, data_dir, options=options).holdout()
    names = ("web_order_lines", options.holdout_table, "product_export")
    state = input_state([read_table(spark, data_dir, name) for name in names])
    run_key = hashlib.sha256(f"{state} {options}".encode()).hexdigest()[:16]
    base = f"{output_dir or out_path(spark, data_dir, 'batch_run')}/{run_key}"
    if not is_complete(spark, f"{base}/sales_clean"):
        sales_report_ingest(spark, data_dir, output_dir=f"{base}/sales_clean")
    if not is_complete(spark, f"{base}/catalog"):
        catalog_consolidation(spark, data_dir, output_dir=f"{base}/catalog")
    inputs = Inputs(spark, data_dir, options=options, prepared=base)

    def staged(name, run):
        path = f"{base}/{name}"
        if is_complete(spark, f"{path}/metrics"):
            return spark.read.parquet(f"{path}/metrics")
        return run(spark, data_dir, output_dir=path, inputs=inputs)

    pop = staged("popularity", popularity.popularity_recommender)
    cont = staged("content", content.content_recommender)
    collab = staged("collaborative", collaborative.collaborative_recommender)
    if is_complete(spark, f"{base}/metrics"):
        return spark.read.parquet(f"{base}/metrics")
    return write_table(combine_metrics(pop, cont, collab), f"{base}/metrics")


def customer_recommendation_report(spark: SparkSession, data_dir: str, email: str | None = None) -> DataFrame:
    """One customer's lists side by side: the per-country popularity list of
    every country they shipped to in the hold-out week, and their content and
    campaign content recommendations. Titles are those of the catalogue
    product of the SKU (first handle in binary order). Without ``email`` the
    smallest email among customers shared by training and hold-out is shown.
    """
    if email is None:
        shared = content.shared_train_holdout_customers(spark, data_dir)
        email = shared.agg(F.coalesce(F.min("customer_email"), F.lit(""))).first()[0]
    ci = content.ContentInputs.build(spark, data_dir, email=email)
    titles = ci.products.groupBy(F.col("sku")).agg(F.min_by("title", "handle").alias("title"))

    countries = (
        sales.holdout_lines_long(ci.holdout)
        .select("customer_email", "shipping_country")
        .distinct()
    )
    lists = pop_ops.top_skus_by_country(popularity.country_relevance(spark, data_dir))
    country_rows = countries.join(lists, "shipping_country").select(
        "customer_email",
        F.lit("country").alias("source"),
        "shipping_country",
        "rank",
        F.col("variant_sku").alias("sku"),
    )
    cands = ci.shortlists().checkpoint(eager=True)
    recs = content_ops.content_recommendations(cands, ci.history, ci.products)
    camp = content_ops.content_campaign_recommendations(cands, ci.history, ci.campaigns)

    def rows(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            "customer_email",
            F.lit(source).alias("source"),
            F.lit(None).cast("string").alias("shipping_country"),
            "rank",
            "sku",
        )

    out = country_rows.unionByName(rows(recs, "content")).unionByName(rows(camp, "content_campaign"))
    return out.join(titles, "sku", "left").select(
        "customer_email", "source", "shipping_country", F.col("rank").cast("int").alias("rank"), "sku", "title"
    )


def recommender_comparison(
    spark: SparkSession, data_dir: str, k: int = config.TOP_K, output_dir: str | None = None
) -> DataFrame:
    """Score every recommender on the same customers and purchases.

    The population is every (customer, country) pair of the hold-out week whose
    customer also bought in training; a pair without a list has an empty one.
    Some recommenders never repeat a purchase. Scope 'new' therefore leaves out
    SKUs that the customer had bought before, from lists and purchases alike;
    scope 'all' takes both whole. The comparison is written."""
    ensure_checkpoint_dir(spark)
    ci = content.ContentInputs.build(spark, data_dir)
    pair = ["customer_email", "shipping_country"]
    known = ci.history.select("customer_email", F.col("variant_sku").alias("sku"), F.lit(True).alias("known"))
    scopes = F.explode(F.when(F.col("known"), F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.lit("new"))))

    def by_scope(rows: DataFrame) -> DataFrame:
        return rows.join(known, ["customer_email", "sku"], "left").withColumn("scope", scopes).drop("known")

    counts = popularity.holdout_country_counts(ci.holdout).join(
        ci.shared.select("customer_email"), "customer_email", "left_semi"
    )
    bought = by_scope(counts).checkpoint(eager=True)
    pairs = bought.where("scope = 'all'").select(*pair).distinct()
    trending = popularity.weekly_trending_skus(spark, data_dir, k).where(F.col("week_start") == config.LAST_WEEK)
    seasonal = popularity.seasonal_skus_by_country(spark, data_dir, k).where(F.col("week_start") == config.HOLDOUT_WEEK)
    lists = {
        "global": popularity.top_skus_global(spark, data_dir, k),
        "country": popularity.top_skus_by_country(spark, data_dir, k),
        "trending": trending,
        "seasonal": seasonal,
        "content": content_ops.content_recommendations(ci.shortlists(k=k), ci.history, ci.products, k).withColumnRenamed(
            "sku", "variant_sku"
        ),
        "collaborative": collaborative.als_sku_recommendations(spark, data_dir, k=k),
    }
    shown = stack_by_name(
        [
            pairs.join(rows.select(key, F.col("variant_sku").alias("sku")), key).withColumn("model", F.lit(model))
            for model, rows in lists.items()
            for key in ["customer_email" if model in ("content", "collaborative") else "shipping_country"]
        ]
    )
    shown = by_scope(shown).checkpoint(eager=True)

    hit = bought.select("scope", *pair, "sku", F.col("sku").alias("hit"))
    listed = (
        shown.join(hit, ["scope", *pair, "sku"], "left")
        .groupBy("model", "scope", *pair)
        .agg(F.count(F.lit(1)).alias("n_listed"), F.countDistinct("hit").alias("hits"))
    )
    models = F.explode(F.array(*[F.lit(model) for model in lists])).alias("model")
    population = bought.groupBy("scope", *pair).agg(F.sum("n_lines").alias("n_bought"))
    scored = (
        population.select("*", models)
        .join(listed, ["model", "scope", *pair], "left")
        .fillna(0, ["n_listed", "hits"])
        .withColumns(
            {
                "precision_at_k": precision_at_k(F.col("hits"), F.col("n_listed"), k),
                "recall_at_k": recall_at_k(F.col("hits"), F.col("n_bought")),
            }
        )
    )
    skus = (
        shown.join(population, ["scope", *pair], "left_semi")
        .groupBy("model", "scope")
        .agg(F.countDistinct("sku").alias("n_skus"))
    )
    means = scored.groupBy("model", "scope").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("n_listed") == 0).alias("n_empty"),
        F.avg("precision_at_k").alias("precision_at_k"),
        F.avg("recall_at_k").alias("recall_at_k"),
    )
    comparison = means.join(skus, ["model", "scope"], "left").fillna(0, ["n_skus"])
    return write_table(comparison, output_dir or out_path(spark, data_dir, "recommender_comparison"))
