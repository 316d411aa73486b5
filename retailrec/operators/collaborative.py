"""Collaborative filtering over item groups.

Products are grouped by their frequent-tag signature (``ftag_id``, or the
Category-only ``fcat_id``). Customers' purchase counts per group are the
implicit feedback of an ALS model; recommended groups are turned into SKUs by
taking, per group, the best-selling SKU the customer has not bought yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailrec import config
from retailrec.functions.ids import dense_index
from retailrec.functions.ranking import rank_across, rank_within, with_positions
from retailrec.functions.text import starts_with
from retailrec.operators import sales
from retailrec.operators.factorisation import Factorisation, factorise

GROUP_COLUMNS = ("ftag_id", "fcat_id")


def _sku_groups(signatures: DataFrame, group: str) -> DataFrame:
    if group not in GROUP_COLUMNS:
        raise ValueError(f"group must be one of {GROUP_COLUMNS}, got {group!r}")
    return signatures.select(F.col("sku").alias("variant_sku"), F.col(group).alias("group_id"))


def customer_group_interactions(train: DataFrame, signatures: DataFrame, group: str = "ftag_id") -> DataFrame:
    """Lines per (customer, item group): each training line counts once per
    catalogue handle of its SKU. Lines are counted per (customer, SKU) first,
    so the join to the catalogue sees one row per pair rather than per line."""
    return group_interactions(sales.purchase_history(train), signatures, group)


def group_interactions(history: DataFrame, signatures: DataFrame, group: str = "ftag_id") -> DataFrame:
    """:func:`customer_group_interactions` from the purchase history
    (customer_email, variant_sku, n_lines)."""
    return (
        history.join(_sku_groups(signatures, group), "variant_sku")
        .where(F.col("group_id").isNotNull())
        .groupBy("customer_email", "group_id")
        .agg(F.sum("n_lines").alias("n_interactions"))
    )


def group_item_popularity(train: DataFrame, signatures: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Units sold per (ftag_id, fcat_id, sku, title, campaign), ranked per
    ftag_id by quantity descending, then sku, then title."""
    per_sku = (
        train.where(F.col("variant_sku").isNotNull() & F.col("product_title").isNotNull())
        .groupBy("variant_sku", "product_title")
        .agg(F.sum("ordered_item_quantity").alias("_q"))
    )
    groups = signatures.join(campaigns.select("handle", "campaign"), "handle").select(
        F.col("sku").alias("variant_sku"), "ftag_id", "fcat_id", "campaign"
    )
    summed = (
        per_sku.join(groups, "variant_sku")
        .where(F.col("ftag_id").isNotNull() & F.col("fcat_id").isNotNull())
        .groupBy("ftag_id", "fcat_id", "variant_sku", "product_title", "campaign")
        .agg(F.sum("_q").alias("quantity"))
    )
    ranked = rank_across(
        summed,
        "ftag_id",
        [
            F.col("quantity").desc(),
            F.col("variant_sku").asc(),
            F.col("product_title").asc(),
            F.col("fcat_id").asc(),
            F.col("campaign").asc_nulls_first(),
        ],
        "rank_in_group",
    )
    return ranked.select(
        "ftag_id", "fcat_id", "variant_sku", "product_title", "campaign", "quantity", "rank_in_group"
    )


def campaign_item_popularity(popularity: DataFrame, prefix: str = config.CAMPAIGN_PREFIX) -> DataFrame:
    """Rows of campaign products only, re-ranked per fcat_id by quantity
    descending, then sku, then title: the candidates of campaign groups."""
    rows = popularity.where(starts_with("campaign", prefix))
    ranked = rank_across(
        rows,
        "fcat_id",
        [
            F.col("quantity").desc(),
            F.col("variant_sku").asc(),
            F.col("product_title").asc(),
            F.col("ftag_id").asc(),
            F.col("campaign").asc(),
        ],
        "rank_in_group",
    )
    return ranked.select(
        "ftag_id", "fcat_id", "variant_sku", "product_title", "campaign", "quantity", "rank_in_group"
    )


def dense_user_item_ids(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customer_email, user_idx) and (group_id, item_idx): ids 0.. in binary order."""
    users = dense_index(interactions, "customer_email", "user_idx")
    items = dense_index(interactions, "group_id", "item_idx")
    return users, items


def fit_als(
    interactions: DataFrame,
    users: DataFrame,
    items: DataFrame,
    rank: int = config.ALS_RANK,
    max_iter: int = config.ALS_ITERATIONS,
    reg: float = config.ALS_REG,
    alpha: float = config.ALS_ALPHA,
    seed: int = config.ALS_SEED,
    blocks: int = config.ALS_BLOCKS,
) -> Factorisation:
    """Implicit-feedback ALS on interaction counts (counts as confidence), see
    :func:`~retailrec.operators.factorisation.factorise`. Each customer's counts
    are stored as one row; ``blocks`` tasks solve the item groups."""
    bought = F.collect_list(F.struct("item_idx", F.col("n_interactions").cast("float").alias("n")))
    baskets = (
        interactions.join(items, "group_id")
        .groupBy("customer_email")
        .agg(bought.alias("bought"))
        .join(users, "customer_email")
        .select("user_idx", "bought")
        .checkpoint(eager=True)
    )
    return factorise(baskets, items.count(), rank, max_iter, reg, alpha, seed, blocks)


def recommend_groups(
    model: Factorisation, customers: DataFrame, users: DataFrame, items: DataFrame, n: int = config.N_GROUPS
) -> DataFrame:
    """(customer_email, rank, group_id, score): the n best groups per customer
    by predicted score, bought groups included. Customers unknown to the model
    get no rows."""
    known = customers.select("customer_email").distinct().join(users, "customer_email")
    return model.best_groups(known, n).join(items, "item_idx").select("customer_email", "rank", "group_id", "score")


def resolve_groups(
    ranked_groups: DataFrame,
    popularity: DataFrame,
    bought: DataFrame,
    k: int = config.TOP_K,
) -> DataFrame:
    """Turn ranked groups into at most k SKUs per customer.

    ``ranked_groups``: (customer_email, group_rank, group_id).
    ``popularity``: (group_id, variant_sku, rank_in_group), rank unique per group.
    ``bought``: (customer_email, variant_sku) of training purchases.

    For each (customer, group) the pick is the row with the smallest rank whose
    SKU the customer never bought; groups without one are skipped; the first k
    picks in group order are kept and renumbered.

    If b of the group's rows carry SKUs the customer bought, the pick is among
    the first b + 1 rows. So each (customer, group) is paired with positions
    1..b+1 only (an equi-join on the position), never with the whole group.
    """
    rows = popularity.select("group_id", "variant_sku", "rank_in_group")
    bought_rows = (
        bought.select("customer_email", "variant_sku")
        .join(rows.select("group_id", "variant_sku"), "variant_sku")
        .groupBy("customer_email", "group_id")
        .agg(F.count(F.lit(1)).alias("_b"))
    )
    cand = ranked_groups.join(bought_rows, ["customer_email", "group_id"], "left").withColumn(
        "_b", F.coalesce(F.col("_b"), F.lit(0))
    )
    probes = with_positions(cand, F.col("_b") + 1, "rank_in_group")
    picks = (
        probes.join(rows, ["group_id", "rank_in_group"])
        .join(bought.select("customer_email", "variant_sku"), ["customer_email", "variant_sku"], "left_anti")
        .groupBy("customer_email", "group_rank", "group_id")
        .agg(F.min_by("variant_sku", "rank_in_group").alias("variant_sku"))
    )
    top = rank_within(picks, ["customer_email"], [F.col("group_rank").asc()], k)
    return top.select("customer_email", F.col("rank").cast("int").alias("rank"), "variant_sku", "group_id")


def standin_group_ranking(
    customers: DataFrame,
    interactions: DataFrame,
    popularity: DataFrame,
    bought: DataFrame,
    k: int = config.TOP_K,
) -> DataFrame:
    """Every customer gets the same group order: total interactions descending,
    then group id. Returns (customer_email, group_rank, group_id) holding, per
    customer, every group needed to find k picks.

    A group yields no pick for a customer only when all its rows carry SKUs the
    customer bought ("exhausted"); such groups are among those the customer
    bought in. With e exhausted groups the k picks lie within the first k + e
    groups, so each customer is paired with k + e positions of the order
    (equi-join on the position), exhausted groups removed.
    """
    rows = popularity.select("group_id", "variant_sku")
    has_rows = rows.select("group_id").distinct()
    totals = interactions.groupBy("group_id").agg(F.sum("n_interactions").alias("_total"))
    order = [F.col("_total").desc(), F.col("group_id").asc()]
    # One row per group with candidate SKUs: the catalogue bounds this table.
    ranked = totals.join(has_rows, "group_id", "left_semi").withColumn(
        "group_rank", F.row_number().over(Window.orderBy(*order))
    )
    sizes = rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("_size"))
    cust = customers.select("customer_email").distinct()
    bought_rows = (
        bought.select("customer_email", "variant_sku")
        .join(cust, "customer_email", "left_semi")
        .join(rows, "variant_sku")
        .groupBy("customer_email", "group_id")
        .agg(F.count(F.lit(1)).alias("_b"))
    )
    exhausted = bought_rows.join(sizes, "group_id").where(F.col("_b") >= F.col("_size")).select(
        "customer_email", "group_id"
    )
    n_exhausted = exhausted.groupBy("customer_email").agg(F.count(F.lit(1)).alias("_e"))
    n_groups = ranked.agg(F.count(F.lit(1))).scalar()
    need = cust.join(n_exhausted, "customer_email", "left").withColumn("_e", F.coalesce(F.col("_e"), F.lit(0)))
    slots = with_positions(need, F.least(F.lit(k) + F.col("_e"), n_groups), "group_rank")
    return (
        slots.join(ranked.select("group_rank", "group_id"), "group_rank")
        .join(exhausted, ["customer_email", "group_id"], "left_anti")
        .select("customer_email", "group_rank", "group_id")
    )
