"""Newest values per key, kept by a stream as a Parquet table.

Each micro-batch adds one folder with the keys it touched, so the cost of a
batch follows the batch and not the table. Every ``FULL_EVERY`` batches the
newest row of every key is written out once, and readers start from there;
older folders may then be deleted. A batch that is repeated after a failure
overwrites its own folder, so it counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FULL_EVERY = 50


def write_changes(
    batch: DataFrame, path: str, epoch: int, schema: T.StructType, keys: list[str], full_every: int = FULL_EVERY
) -> None:
    """Add the rows of micro-batch ``epoch``, at most one per key."""
    added = f"{path}/complete=0/epoch={epoch}"
    batch.select(*schema.names).write.mode("overwrite").parquet(added)
    if (epoch + 1) % full_every == 0:
        spark = batch.sparkSession
        last = spark.read.schema(schema).parquet(added).withColumn("epoch", F.lit(epoch).cast("long"))
        rows = read_changes(spark, path, schema, upto=epoch - 1).unionByName(last)
        newest_of(rows, keys).write.mode("overwrite").parquet(f"{path}/complete=1/epoch={epoch}")


def read_changes(spark: SparkSession, path: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """All rows since the last complete copy, that copy included, with their
    ``epoch``. ``upto`` gives the table as it was after that micro-batch. A
    table that no batch has written yet is empty."""
    placed = T.StructType([*schema.fields, T.StructField("complete", T.IntegerType()), T.StructField("epoch", T.LongType())])
    try:
        rows = spark.read.schema(placed).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], placed).drop("complete")
    if upto is not None:
        rows = rows.where(F.col("epoch") <= upto)
    copy = rows.where("complete = 1").agg(F.max("epoch")).first()[0]
    if copy is not None:
        rows = rows.where((F.col("epoch") > copy) | ((F.col("epoch") == copy) & (F.col("complete") == 1)))
    return rows.drop("complete")


def newest_of(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key; null is a key like any other."""
    values = [c for c in changes.columns if c not in (*keys, "epoch")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("newest"))
    return newest.select(*keys, "newest.*")


def read_newest(
    spark: SparkSession, path: str, schema: T.StructType, keys: list[str], upto: int | None = None
) -> DataFrame:
    """The newest row of every key (see :func:`read_changes` for ``upto``)."""
    return newest_of(read_changes(spark, path, schema, upto), keys).select(*schema.names)
