"""Ranking helpers: top-k per group and bounded position lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[Column],
    k: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """``row_number()`` per group in the given order, optionally keeping ranks 1..k.

    A ``rank <= k`` filter right above ``row_number`` lets Spark plan a
    WindowGroupLimit, which keeps only the top k per group on the map side
    before the shuffle, so a hot group never ships all its rows.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def rank_across(df: DataFrame, group: str, order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """:func:`rank_within` without a cut, for groups too large for one task.

    Rows are sorted across range partitions of (group, order). Every partition
    counts its rows per group, and the counts of the partitions before it give
    the offset. The sorted table is checkpointed, so both uses see the same rows.
    ``order_cols`` must not leave ties. An existing ``rank_col`` is replaced.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id()
    ordered = (
        df.repartitionByRange(n, F.col(group), *order_cols)
        .sortWithinPartitions(F.col(group), *order_cols)
        .withColumns({"_row": row, "_part": F.shiftright(row, 33)})
        .checkpoint(eager=True)
    )
    # At most one row per partition and group.
    parts = ordered.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    here = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in"))
    rank = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    return ordered.join(parts, here).select(*(c for c in df.columns if c != rank_col), rank.alias(rank_col))


def score_key(col: str, digits: int = 9) -> Column:
    """Score rounded for ranking, so summation order cannot change ties."""
    return F.round(F.col(col), digits)


def with_positions(df: DataFrame, upto: Column, name: str = "position") -> DataFrame:
    """One row per input row and position 1..upto (upto <= 0 gives none).

    Used to pair a key with a small ranked list through an equi-join on the
    position instead of a cross join; the fan-out per row is ``upto``.
    """
    return df.withColumn(name, F.explode(F.sequence(F.lit(1), F.greatest(upto, F.lit(1))))).where(
        F.col(name) <= upto
    )
