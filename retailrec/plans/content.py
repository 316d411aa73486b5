"""Jobs of the content-based recommender.

Training lines end before the hold-out week. A customer's tag profile is the
share of their distinct purchased products carrying each tag; products are
0/1 tag vectors; the 500 products most similar by cosine are the candidates;
the first 9 unbought candidates (or the first 9 of campaign 2411) are the
recommendations, scored on the hold-out lines of known customers and products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec import config
from retailrec.operators import content, evaluation, sales, vectors
from retailrec.plans.inputs import Inputs
from retailrec.sources import ensure_checkpoint_dir, out_path, write_table


@dataclass
class ContentInputs:
    """The derived tables the content jobs share."""

    products: DataFrame
    campaigns: DataFrame
    pairs: DataFrame
    history: DataFrame
    holdout: DataFrame
    shared: DataFrame

    @classmethod
    def build(
        cls, spark: SparkSession, data_dir: str, inputs: Inputs | None = None, email: str | None = None
    ) -> ContentInputs:
        """``email`` limits the sales on both sides to one customer's lines."""
        ensure_checkpoint_dir(spark)
        inputs = inputs or Inputs(spark, data_dir)
        # Catalogue-sized tables read by most steps: computed once, lineage cut.
        products = inputs.products().select("handle", "sku", "title", "tags").checkpoint(eager=True)
        train, holdout = inputs.train(), inputs.holdout()
        if email is not None:
            own = F.col("customer_email") == email
            train, holdout = train.where(own), holdout.where(own)
        # One aggregation of the training lines gives the history and the shared customers.
        counts = sales.customer_sku_lines(train).checkpoint(eager=True)
        return cls(
            products=products,
            campaigns=inputs.campaigns(products),
            pairs=inputs.pairs("recommender", products).checkpoint(eager=True),
            history=sales.history_from_counts(counts),
            holdout=holdout,
            shared=sales.shared_customers_from_counts(counts, holdout),
        )

    def profiles(self) -> DataFrame:
        return content.user_tag_profiles(self.history, self.products, self.pairs)

    def shared_profiles(self) -> DataFrame:
        """The profiles of the shared customers, who alone get lists; purchases of
        all others are left out before anything is joined or counted."""
        history = self.history.join(self.shared.select("customer_email"), "customer_email", "left_semi")
        return content.user_tag_profiles(history, self.products, self.pairs)

    def candidates(self, profiles: DataFrame | None = None, n: int = config.N_CANDIDATES) -> DataFrame:
        prof = profiles if profiles is not None else self.shared_profiles()
        return content.cosine_topk(prof, self.shared, self.products, self.pairs, n)

    def shortlists(
        self,
        profiles: DataFrame | None = None,
        n: int = config.N_CANDIDATES,
        k: int = config.TOP_K,
        prefix: str = config.CAMPAIGN_PREFIX,
    ) -> DataFrame:
        """Those of the candidates that lists of k products can need."""
        prof = profiles if profiles is not None else self.shared_profiles()
        return content.shortlists(
            prof, self.shared, self.products, self.pairs, self.history, self.campaigns, n, k, prefix
        )

    def known_lines(self) -> DataFrame:
        return content.holdout_known_lines(self.holdout, self.history, self.products)


def purchase_history(spark: SparkSession, data_dir: str, train_end: str = config.TRAIN_END) -> DataFrame:
    """Distinct (customer, SKU) of training purchases with line counts."""
    return sales.purchase_history(sales.train_lines(Inputs(spark, data_dir).sales(), train_end))


def shared_train_holdout_customers(spark: SparkSession, data_dir: str, train_end: str = config.TRAIN_END) -> DataFrame:
    """Customers buying both in training and in the hold-out week."""
    inputs = Inputs(spark, data_dir)
    return sales.shared_customers(sales.train_lines(inputs.sales(), train_end), inputs.holdout())


def holdout_known_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out lines of known customers and catalogue products."""
    return ContentInputs.build(spark, data_dir).known_lines()


def user_tag_profiles(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tag profile per customer, written as a table keyed by customer."""
    ci = ContentInputs.build(spark, data_dir)
    path = output_dir or out_path(spark, data_dir, "content/user_tag_profiles")
    return write_table(ci.profiles().repartition("customer_email"), path)


def cosine_topk_products(spark: SparkSession, data_dir: str, n: int = config.N_CANDIDATES) -> DataFrame:
    """The n products most similar to each known customer's profile."""
    return ContentInputs.build(spark, data_dir).candidates(n=n)


def approx_cosine_topk_products(
    spark: SparkSession, data_dir: str, n: int = config.N_CANDIDATES, tags_per_customer: int = 8
) -> DataFrame:
    """Approximate top-n similar products: candidates from each customer's
    heaviest tags only, each scored exactly."""
    ci = ContentInputs.build(spark, data_dir)
    # Read twice: for the heaviest tags and for the search.
    users = ci.shared_profiles().checkpoint(eager=True)
    cands = vectors.approx_candidates(content.profile_counts(users), ci.pairs, tags_per_customer)
    return content.cosine_topk(users, ci.shared, ci.products, ci.pairs, n, candidates=cands)


def content_recommendations(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    """Nine most similar unbought products per known customer."""
    ci = ContentInputs.build(spark, data_dir)
    return content.content_recommendations(ci.shortlists(k=k), ci.history, ci.products, k)


def content_campaign_recommendations(
    spark: SparkSession, data_dir: str, k: int = config.TOP_K, prefix: str = config.CAMPAIGN_PREFIX
) -> DataFrame:
    """Up to nine unbought campaign products among each customer's candidates."""
    ci = ContentInputs.build(spark, data_dir)
    return content.content_campaign_recommendations(
        ci.shortlists(k=k, prefix=prefix), ci.history, ci.campaigns, k, prefix
    )


def score_content(known: DataFrame, recs: DataFrame, campaign_recs: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Per (scope, customer) of the known hold-out lines: precision and recall at k."""
    actual = known.select("customer_email", F.col("variant_sku").alias("sku"))
    users = known.select("customer_email").distinct()
    out = []
    for scope, lists in (("all", recs), ("campaign_2411", campaign_recs)):
        scored = evaluation.score_lists(
            actual, lists.select("customer_email", "rank", "sku"), ["customer_email"], ["customer_email"], k, users
        )
        out.append(
            scored.select(
                F.lit(scope).alias("scope"),
                "customer_email",
                "n_actual",
                "hits",
                "precision_at_k",
                "recall_at_k",
                (F.col("n_predictions") == 0).alias("is_empty"),
            )
        )
    return out[0].unionByName(out[1])


def content_eval(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    """Content lists scored per customer, overall and for campaign 2411."""
    ci = ContentInputs.build(spark, data_dir)
    # Both lists are cut from the same candidates, which are scored once.
    cands = ci.shortlists(k=k).checkpoint(eager=True)
    recs = content.content_recommendations(cands, ci.history, ci.products, k)
    camp = content.content_campaign_recommendations(cands, ci.history, ci.campaigns, k)
    return score_content(ci.known_lines(), recs, camp, k)


def summarize_content(scored: DataFrame) -> DataFrame:
    """Per scope: users, mean precision and recall, users with an empty list."""
    return scored.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("precision_at_k").alias("precision_at_k"),
        F.avg("recall_at_k").alias("recall_at_k"),
        F.count_if("is_empty").cast("long").alias("n_empty"),
    )


def users_without_campaign_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluated customers, and those without any campaign recommendation."""
    scored = content_eval(spark, data_dir).where(F.col("scope") == "campaign_2411")
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("n_users"), F.count_if("is_empty").cast("long").alias("n_empty")
    )


def content_recommender(
    spark: SparkSession,
    data_dir: str,
    k: int = config.TOP_K,
    n: int = config.N_CANDIDATES,
    output_dir: str | None = None,
    inputs: Inputs | None = None,
    trained: str | None = None,
) -> DataFrame:
    """The whole content recommender: write the profile table, the
    recommendation lists per scope and the metrics table; return the metrics
    (scope, n_users, precision_at_k, recall_at_k, n_empty).

    ``trained`` is the output folder of a run over the same training lines and
    catalogue for at least the same customers; its lists are then scored."""
    ci = ContentInputs.build(spark, data_dir, inputs)
    base = output_dir or out_path(spark, data_dir, "content")
    if trained:
        recs, camp = (spark.read.parquet(f"{trained}/{name}") for name in ("recs_all", "recs_campaign_2411"))
    else:
        profiles = write_table(ci.profiles().repartition("customer_email"), f"{base}/user_tag_profiles")
        cands = write_table(ci.shortlists(profiles, n, k), f"{base}/candidates")
        recs = write_table(content.content_recommendations(cands, ci.history, ci.products, k), f"{base}/recs_all")
        camp = write_table(
            content.content_campaign_recommendations(cands, ci.history, ci.campaigns, k), f"{base}/recs_campaign_2411"
        )
    metrics = summarize_content(score_content(ci.known_lines(), recs, camp, k))
    return write_table(metrics.select("scope", "n_users", "precision_at_k", "recall_at_k", "n_empty"), f"{base}/metrics")


def customer_tag_drift(spark: SparkSession, data_dir: str, train_end: str = config.TRAIN_END) -> DataFrame:
    """How far each shared customer's hold-out purchases are from their
    training tag profile: tag counts on both sides and the cosine between the
    two profiles. Customers whose hold-out week shares no tag with their
    history are the ones a content-based list cannot reach."""
    ci = ContentInputs.build(spark, data_dir, Inputs(spark, data_dir, options=config.Options(train_end=train_end)))
    holdout_history = sales.purchase_history(ci.holdout)
    return content.tag_profile_drift(
        content.tag_counts(ci.history, ci.products, ci.pairs),
        content.tag_counts(holdout_history, ci.products, ci.pairs),
        ci.shared,
    )


def holdout_repeat_purchases(spark: SparkSession, data_dir: str, train_end: str = config.TRAIN_END) -> DataFrame:
    """Per customer shared by training and hold-out: how much of the hold-out
    week repeats earlier purchases. The content and collaborative lists drop
    bought SKUs, so this share bounds the recall they can reach."""
    ensure_checkpoint_dir(spark)
    inputs = Inputs(spark, data_dir, options=config.Options(train_end=train_end))
    holdout = inputs.holdout()
    counts = sales.customer_sku_lines(inputs.train()).checkpoint(eager=True)
    return evaluation.repeat_purchase_share(
        holdout, sales.history_from_counts(counts), sales.shared_customers_from_counts(counts, holdout)
    )
