"""Jobs of the collaborative recommender.

Training lines (before the hold-out week) joined to the catalogue give each
customer's purchase counts per item group: products sharing the same
frequent-tag signature (``ftag_id``), or the same Category-only signature
(``fcat_id``) for campaign recommendations. An implicit-feedback ALS model
ranks 20 groups per customer; each group becomes its best-selling SKU the
customer has not bought; the first 9 are scored on the hold-out week.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec import config
from retailrec.operators import collaborative as cf
from retailrec.operators import evaluation, sales, tags
from retailrec.operators.factorisation import Factorisation
from retailrec.plans.inputs import Inputs
from retailrec.sources import ensure_checkpoint_dir, out_path, write_table


@dataclass
class CollabInputs:
    """The derived tables the collaborative jobs share."""

    signatures: DataFrame
    campaigns: DataFrame
    train: DataFrame
    holdout: DataFrame
    shared: DataFrame
    history: DataFrame
    _popularity: DataFrame | None = None
    _bought: DataFrame | None = None
    _candidates: dict[tuple[str, str], DataFrame] = field(default_factory=dict)

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        data_dir: str,
        threshold: int = config.TAG_THRESHOLD,
        inputs: Inputs | None = None,
    ) -> CollabInputs:
        ensure_checkpoint_dir(spark)
        inputs = inputs or Inputs(spark, data_dir)
        # Catalogue-sized tables used by several steps: computed once, lineage cut.
        products = inputs.products().select("handle", "sku", "title", "tags").checkpoint(eager=True)
        pairs = inputs.pairs("recommender", products)
        train = inputs.train()
        holdout = inputs.holdout()
        # The training lines are aggregated once per (customer, SKU); history,
        # shared customers and both interaction tables are read from it.
        counts = sales.customer_sku_lines(train).checkpoint(eager=True)
        return cls(
            signatures=tags.item_group_signatures(products, pairs, threshold).checkpoint(eager=True),
            campaigns=inputs.campaigns(products),
            train=train,
            holdout=holdout,
            shared=sales.shared_customers_from_counts(counts, holdout),
            history=sales.history_from_counts(counts),
        )

    def interactions(self, group: str = "ftag_id") -> DataFrame:
        return cf.group_interactions(self.history, self.signatures, group)

    def bought(self) -> DataFrame:
        """What the shared customers bought, computed once and checkpointed: only
        they get lists, and both scopes' lists leave it out."""
        if self._bought is None:
            rows = self.history.select("customer_email", "variant_sku")
            self._bought = rows.join(self.shared.select("customer_email"), "customer_email", "left_semi").checkpoint(
                eager=True
            )
        return self._bought

    def popularity(self) -> DataFrame:
        """Units per SKU in each item group, computed once and checkpointed:
        both scopes' candidates read it."""
        if self._popularity is None:
            self._popularity = cf.group_item_popularity(self.train, self.signatures, self.campaigns).checkpoint(
                eager=True
            )
        return self._popularity

    def candidates(self, group: str = "ftag_id", prefix: str = config.CAMPAIGN_PREFIX) -> DataFrame:
        """(group_id, variant_sku, rank_in_group) candidate rows of a scope,
        computed once and checkpointed: one row per (group, SKU, title)."""
        if (group, prefix) not in self._candidates:
            pop = self.popularity()
            if group == "fcat_id":
                pop = cf.campaign_item_popularity(pop, prefix)
            rows = pop.select(F.col(group).alias("group_id"), "variant_sku", "rank_in_group")
            self._candidates[group, prefix] = rows.checkpoint(eager=True)
        return self._candidates[group, prefix]


def customer_group_interactions(spark: SparkSession, data_dir: str, group: str = "ftag_id") -> DataFrame:
    """Training lines per (customer, item group)."""
    return CollabInputs.build(spark, data_dir).interactions(group)


def group_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per SKU inside each item group, ranked."""
    return CollabInputs.build(spark, data_dir).popularity()


def dense_user_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based ids of customers ('user') and item groups ('item')."""
    ensure_checkpoint_dir(spark)
    users, items = cf.dense_user_item_ids(CollabInputs.build(spark, data_dir).interactions())
    return users.select(F.lit("user").alias("kind"), F.col("customer_email").alias("value"), F.col("user_idx").alias("idx")).unionByName(
        items.select(F.lit("item").alias("kind"), F.col("group_id").alias("value"), F.col("item_idx").alias("idx"))
    )


def resolve_groups_to_skus(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    """Resolve a stand-in group ranking (most interactions overall first) to
    at most k unbought SKUs per shared customer."""
    ci = CollabInputs.build(spark, data_dir)
    rows = ci.candidates("ftag_id")
    ranked = cf.standin_group_ranking(ci.shared, ci.interactions("ftag_id"), rows, ci.history, k)
    return cf.resolve_groups(ranked, rows, ci.history, k)


@dataclass
class TrainedScope:
    model: Factorisation
    users: DataFrame
    items: DataFrame
    interactions: DataFrame


def train_scope(
    ci: CollabInputs, group: str, alpha: float = config.ALS_ALPHA, like: TrainedScope | None = None
) -> TrainedScope:
    """Id maps (checkpointed) and the ALS model of one group kind. The
    interactions and ids of ``like``, a scope of the same inputs and kind, are
    used again."""
    ensure_checkpoint_dir(ci.train.sparkSession)
    if like is not None:
        model = cf.fit_als(like.interactions, like.users, like.items, alpha=alpha)
        return TrainedScope(model, like.users, like.items, like.interactions)
    interactions = ci.interactions(group).checkpoint(eager=True)
    users, items = cf.dense_user_item_ids(interactions)
    return TrainedScope(cf.fit_als(interactions, users, items, alpha=alpha), users, items, interactions)


def _group_recs(spark: SparkSession, data_dir: str, group: str, n: int) -> DataFrame:
    ci = CollabInputs.build(spark, data_dir)
    scope = train_scope(ci, group)
    return cf.recommend_groups(scope.model, ci.shared, scope.users, scope.items, n)


def als_group_recommendations(spark: SparkSession, data_dir: str, n: int = config.N_GROUPS) -> DataFrame:
    """ALS on ftag_id groups: the n best groups per shared customer."""
    return _group_recs(spark, data_dir, "ftag_id", n)


def als_campaign_group_recommendations(spark: SparkSession, data_dir: str, n: int = config.N_GROUPS) -> DataFrame:
    """ALS on fcat_id (Category-only) groups: the n best groups per shared customer."""
    return _group_recs(spark, data_dir, "fcat_id", n)


def sku_lists(ci: CollabInputs, scope: TrainedScope, group: str, n: int, k: int) -> DataFrame:
    """At most k unbought SKUs per shared customer from the model's n best groups."""
    groups = cf.recommend_groups(scope.model, ci.shared, scope.users, scope.items, n).checkpoint(eager=True)
    ranked = groups.select("customer_email", F.col("rank").alias("group_rank"), "group_id")
    return cf.resolve_groups(ranked, ci.candidates(group), ci.bought(), k)


def als_sku_recommendations(
    spark: SparkSession, data_dir: str, n: int = config.N_GROUPS, k: int = config.TOP_K
) -> DataFrame:
    """Each customer's model-ranked groups resolved to their first k unbought best sellers."""
    ci = CollabInputs.build(spark, data_dir)
    return sku_lists(ci, train_scope(ci, "ftag_id"), "ftag_id", n, k)


def als_campaign_sku_recommendations(
    spark: SparkSession, data_dir: str, n: int = config.N_GROUPS, k: int = config.TOP_K
) -> DataFrame:
    """Model-ranked Category groups resolved to unbought SKUs of campaign 2411."""
    ci = CollabInputs.build(spark, data_dir)
    return sku_lists(ci, train_scope(ci, "fcat_id"), "fcat_id", n, k)


def score_scope(ci: CollabInputs, lists: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Per shared customer: hold-out hits, precision and recall at k of ``lists``."""
    users = ci.shared.select("customer_email")
    actual = (
        ci.holdout.where(F.col("customer_email").isNotNull() & F.col("variant_sku").isNotNull())
        .join(users, "customer_email", "left_semi")
        .select("customer_email", F.col("variant_sku").alias("sku"))
    )
    ranked = lists.select("customer_email", "rank", F.col("variant_sku").alias("sku"))
    scored = evaluation.score_lists(actual, ranked, ["customer_email"], ["customer_email"], k, users)
    return scored.select("customer_email", "n_actual", "hits", "precision_at_k", "recall_at_k")


def score_collab(ci: CollabInputs, recs: DataFrame, campaign_recs: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """:func:`score_scope` of both scopes: (scope, customer_email, ...)."""
    scopes = (("all", recs), ("campaign_2411", campaign_recs))
    both = [score_scope(ci, lists, k).select(F.lit(scope).alias("scope"), "*") for scope, lists in scopes]
    return both[0].unionByName(both[1])


def collaborative_eval(spark: SparkSession, data_dir: str, k: int = config.TOP_K) -> DataFrame:
    """Both ALS scopes scored per shared customer on the hold-out week."""
    ci = CollabInputs.build(spark, data_dir)
    recs = sku_lists(ci, train_scope(ci, "ftag_id"), "ftag_id", config.N_GROUPS, k)
    camp = sku_lists(ci, train_scope(ci, "fcat_id"), "fcat_id", config.N_GROUPS, k)
    return score_collab(ci, recs, camp, k)


def collaborative_recommender(
    spark: SparkSession,
    data_dir: str,
    k: int = config.TOP_K,
    n: int = config.N_GROUPS,
    output_dir: str | None = None,
    inputs: Inputs | None = None,
    trained: str | None = None,
) -> DataFrame:
    """The whole collaborative recommender: write both id maps, save both
    models, write the recommendation lists and the metrics table; return the
    metrics (scope, n_users, precision_at_k, recall_at_k).

    ``trained`` is the output folder of a run over the same training lines and
    catalogue for at least the same customers; its lists are then scored."""
    ci = CollabInputs.build(spark, data_dir, inputs=inputs)
    base = output_dir or out_path(spark, data_dir, "collaborative")
    lists = {}
    for scope_name, group in (("all", "ftag_id"), ("campaign_2411", "fcat_id")):
        if trained:
            lists[scope_name] = spark.read.parquet(f"{trained}/{scope_name}/recommendations")
            continue
        scope = train_scope(ci, group)
        users = write_table(scope.users, f"{base}/{scope_name}/user_ids")
        items = write_table(scope.items, f"{base}/{scope_name}/item_ids")
        model = scope.model.save(f"{base}/{scope_name}/model")
        recs = sku_lists(ci, TrainedScope(model, users, items, scope.interactions), group, n, k)
        lists[scope_name] = write_table(recs, f"{base}/{scope_name}/recommendations")
    scored = score_collab(ci, lists["all"], lists["campaign_2411"], k)
    metrics = evaluation.summarize(scored, ["scope"], "n_users").select(
        "scope", F.col("n_users").cast("long").alias("n_users"), "precision_at_k", "recall_at_k"
    )
    return write_table(metrics, f"{base}/metrics")
