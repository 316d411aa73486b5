"""Mix the sources of a corpus to target weights, measured in words.

Documents get a hash-random key. Within each source they are range-sorted on
that key, a distributed prefix sum of their sizes places each one on the
source's word axis, and the source's budget cuts that axis at an exact word.
A budget above the source's size repeats whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailrec.functions.ids import dense_index
from retailrec.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096  # key ranges per source, so a source with most of the rows still sorts in parallel
WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: float | None = None, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    ``budget`` words (default: the sum of all sizes) are shared by weight. No
    target passes ``max_epochs`` times its source's size; what a full source
    leaves is shared again by weight among the others, until none is above.
    The loop raises one number, the words per unit of weight, and ends as soon
    as no further source fills up.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = budget
    if total is None:
        total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = -1.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)).alias("filled"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not row["open"]:
            break
        raised = (total - row["filled"]) / row["open"]
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(max(level, 0.0))))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """Words that the mix takes from each document.

    Returns doc_id, size, source_size, target (the source's, in words), taken
    (words taken, repeats counted) and source. Sources are ordered by code
    point, null last, and weigh ``weights`` in turn. The documents of a source
    are taken whole in key order; the one on which the budget ends gives only
    the words up to it, so each source's sum is its target rounded down.

    Null and empty texts have size 0 and give nothing. Rows with equal ids are
    separate documents; ties in the key fall back to the id, then the size,
    and equal rows may swap places without changing the result's rows. An
    empty table gives an empty result; other columns are ignored.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("key"),
        )
    ).withColumn("range", F.pmod(F.shiftright("key", 40), F.lit(RANGES)))

    # One row per source and key range: at most RANGES rows of a source meet in a window.
    ranges = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    sizes = stored(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    ids = dense_index(sizes, "source", "position").withColumnRenamed("source", "named")
    ranked = sizes.join(ids, F.col("source") == F.col("named"), "left").select(
        "source", "source_size", F.coalesce("position", F.lit(ids.count())).alias("position")
    )
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    targets = source_targets(stored(ranked.withColumn("weight", weight)), max_epochs=max_epochs)

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
        .select(
            F.col("source").alias("range_source"), F.col("range").alias("range_no"),
            "range_start", "source_size", "target",
        )
    )
    inside = (
        Window.partitionBy("source", "range")
        .orderBy("key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    start = F.col("range_start") + F.col("start_in_range")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return (
        sized.withColumn("start_in_range", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(placed, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("range_no")))
        .select(
            "doc_id", "size", "source_size", "target",
            (epochs * F.col("size") + part).cast("long").alias("taken"), "source",
        )
    )
