"""Content-based recommendation: customer tag profiles, cosine similarity to
product tag vectors, top candidates and unbought recommendations.

Vectors are sparse and stay in long form. A customer's profile weight for a
tag is c / n (c = purchased products with the tag, n = distinct purchased
products); a product's vector is 1 per tag it carries. Then

    cosine(u, p) = sum_{t in p} c_t / (sqrt(sum_t c_t^2) * sqrt(|p|))

which is computed from integer sums, so the score of a pair does not depend on
the order Spark happens to add things up in, and equal scores tie exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailrec import config
from retailrec.functions.ranking import rank_within
from retailrec.functions.text import starts_with
from retailrec.operators.similar_products import most_similar_products

# Digits of the similarity used for ranking, so rounding noise cannot split ties.
RANK_DIGITS = 12


def customer_products(history: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (customer, handle, sku) of catalogue products whose SKU the
    customer bought; a SKU on two handles gives both."""
    keys = products.select("handle", F.col("sku").alias("variant_sku"))
    return (
        history.select("customer_email", "variant_sku")
        .join(keys, "variant_sku")
        .select("customer_email", "handle", F.col("variant_sku").alias("sku"))
        .distinct()
    )


def user_tag_profiles(history: DataFrame, products: DataFrame, pairs: DataFrame) -> DataFrame:
    """(customer, tag, weight, n_products): the share of the customer's
    distinct purchased products that carry the tag."""
    owned = customer_products(history, products)
    n = owned.groupBy("customer_email").agg(F.count(F.lit(1)).alias("n_products"))
    with_tag = _tag_counts(owned, pairs).withColumnRenamed("c", "_c")
    return with_tag.join(n, "customer_email").select(
        "customer_email",
        "tag",
        (F.col("_c") / F.col("n_products")).alias("weight"),
        F.col("n_products").cast("long").alias("n_products"),
    )


def _tag_counts(owned: DataFrame, pairs: DataFrame) -> DataFrame:
    return (
        owned.join(pairs.select("handle", "tag"), "handle")
        .groupBy("customer_email", "tag")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def tag_counts(history: DataFrame, products: DataFrame, pairs: DataFrame) -> DataFrame:
    """(customer, tag, c): how many of the customer's distinct purchased
    catalogue products carry the tag."""
    return _tag_counts(customer_products(history, products), pairs)


def tag_profile_drift(train_counts: DataFrame, holdout_counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer of ``customers``: tags of the training profile, of the
    hold-out profile, tags in common, and the cosine of the two tag-count
    vectors (0.0 when they share no tag or either is empty).

    Both profiles are (customer, tag, c); the cosine of counts equals the
    cosine of the share weights, since each side is scaled by one number. The
    profiles meet in one full outer join on (customer, tag), and one
    aggregation per customer gives the dot product and both norms."""
    keys = customers.select("customer_email").distinct()
    left = train_counts.join(keys, "customer_email", "left_semi").select(
        "customer_email", "tag", F.col("c").alias("_t")
    )
    right = holdout_counts.join(keys, "customer_email", "left_semi").select(
        "customer_email", "tag", F.col("c").alias("_h")
    )
    t, h = F.coalesce(F.col("_t"), F.lit(0)), F.coalesce(F.col("_h"), F.lit(0))
    agg = (
        left.join(right, ["customer_email", "tag"], "full")
        .groupBy("customer_email")
        .agg(
            F.count("_t").alias("_nt"),
            F.count("_h").alias("_nh"),
            F.count(F.col("_t") * F.col("_h")).alias("_nc"),
            F.sum(t * h).alias("_dot"),
            F.sqrt(F.sum(t * t)).alias("_normt"),
            F.sqrt(F.sum(h * h)).alias("_normh"),
        )
    )
    cosine = F.when(F.coalesce(F.col("_dot"), F.lit(0)) > 0, F.col("_dot") / (F.col("_normt") * F.col("_normh")))
    return keys.join(agg, "customer_email", "left").select(
        "customer_email",
        F.coalesce(F.col("_nt"), F.lit(0)).cast("long").alias("n_train_tags"),
        F.coalesce(F.col("_nh"), F.lit(0)).cast("long").alias("n_holdout_tags"),
        F.coalesce(F.col("_nc"), F.lit(0)).cast("long").alias("n_common_tags"),
        F.coalesce(cosine, F.lit(0.0)).alias("tag_cosine"),
    )


def profile_counts(profiles: DataFrame) -> DataFrame:
    """Integer counts c = weight * n back from a stored profile."""
    return profiles.select(
        "customer_email", "tag", F.round(F.col("weight") * F.col("n_products")).cast("long").alias("c")
    )


def cosine_topk(
    profiles: DataFrame,
    users: DataFrame,
    products: DataFrame,
    pairs: DataFrame,
    n_candidates: int = config.N_CANDIDATES,
    candidates: DataFrame | None = None,
    digits: int = RANK_DIGITS,
    history: DataFrame | None = None,
    k: int | None = None,
    marked: DataFrame | None = None,
) -> DataFrame:
    """Per customer, the ``n_candidates`` products most similar to the profile.

    Ranking: similarity descending, then sku, then handle. Products that share no
    tag with the profile have similarity 0 and fill up short lists. Similarities are
    compared after rounding to ``digits`` places. Every profile meets the whole
    catalogue in blocks, see
    :func:`~retailrec.operators.similar_products.most_similar_products`.

    ``candidates`` (customer, tag) makes products that carry one of these tags go
    before all others (see the approximate variant). ``k`` leaves only those of the
    candidates that lists of k products not in ``history`` can need, see
    :func:`shortlists`.
    """
    prof = profiles.join(users.select("customer_email").distinct(), "customer_email", "left_semi")
    return most_similar_products(
        profile_counts(prof), products, pairs, n_candidates, digits, candidates, history, k, marked
    )


def shortlists(
    profiles: DataFrame,
    users: DataFrame,
    products: DataFrame,
    pairs: DataFrame,
    history: DataFrame,
    campaigns: DataFrame | None = None,
    n_candidates: int = config.N_CANDIDATES,
    k: int = config.TOP_K,
    prefix: str = config.CAMPAIGN_PREFIX,
    digits: int = RANK_DIGITS,
) -> DataFrame:
    """The rows of :func:`cosine_topk` that the recommendations need, with their
    ranks: of each customer's ``n_candidates`` products the first k unbought ones
    and, with ``campaigns``, the first k unbought ones of campaigns that start with
    ``prefix``. The full lists, hundreds of rows per customer, are never stored."""
    marked = None if campaigns is None else campaigns.where(starts_with("campaign", prefix)).select("handle")
    return cosine_topk(
        profiles, users, products, pairs, n_candidates, digits=digits, history=history, k=k, marked=marked
    )


def unbought(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates whose SKU the customer did not buy in the training lines."""
    bought = history.select("customer_email", F.col("variant_sku").alias("sku"))
    return candidates.join(bought, ["customer_email", "sku"], "left_anti")


def content_recommendations(
    candidates: DataFrame, history: DataFrame, products: DataFrame, k: int = config.TOP_K
) -> DataFrame:
    """First k unbought candidates per customer, renumbered 1..k, with title."""
    top = rank_within(unbought(candidates, history), ["customer_email"], [F.col("rank").asc()], k, "_r")
    titles = products.select("handle", "title")
    return top.join(titles, "handle", "left").select(
        "customer_email", F.col("_r").cast("int").alias("rank"), "handle", "sku", "title", "similarity"
    )


def content_campaign_recommendations(
    candidates: DataFrame,
    history: DataFrame,
    campaigns: DataFrame,
    k: int = config.TOP_K,
    prefix: str = config.CAMPAIGN_PREFIX,
) -> DataFrame:
    """First k unbought candidates per customer whose product campaign starts
    with ``prefix``. The campaign filter runs on the same candidate list, after
    the top-n cut, never before it."""
    camp = campaigns.where(starts_with("campaign", prefix)).select("handle", "campaign")
    kept = unbought(candidates, history).join(camp, "handle")
    top = rank_within(kept, ["customer_email"], [F.col("rank").asc()], k, "_r")
    return top.select(
        "customer_email", F.col("_r").cast("int").alias("rank"), "handle", "sku", "campaign", "similarity"
    )


def holdout_known_lines(holdout: DataFrame, history: DataFrame, products: DataFrame) -> DataFrame:
    """Hold-out lines (any status) of customers with training purchases and of
    SKUs in the catalogue, one row per matching handle; repeats stay."""
    known = history.select("customer_email").distinct()
    keys = products.select("handle", F.col("sku").alias("variant_sku"))
    return (
        holdout.where(F.col("customer_email").isNotNull() & F.col("variant_sku").isNotNull())
        .join(known, "customer_email", "left_semi")
        .join(keys, "variant_sku")
        .select("customer_email", "shipping_country", "variant_sku", "handle", "hour")
    )
