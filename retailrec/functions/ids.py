"""Dense integer ids without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def dense_index(values: DataFrame, col: str, idx: str = "idx", n_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``col`` 0, 1, 2, ... in ascending
    order, without gaps.

    A global ``row_number()`` would pull every value into one task. Instead the
    values are range-partitioned and sorted inside each partition, each row is
    tagged with (partition, position), the per-partition counts (one row per
    partition) give each partition's offset, and offset + position is the id.
    The tagged table is checkpointed so both uses see identical rows even if a
    task is re-run after an executor loss.
    """
    spark = values.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(n, col).sortWithinPartitions(col)
    mid = F.monotonically_increasing_id()
    tagged = ranged.select(
        col,
        F.shiftright(mid, _LOCAL_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_pos"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets holds one row per partition of `tagged`, a bound fixed by n.
    return tagged.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_offset") + F.col("_pos")).cast("int").alias(idx)
    )
