"""Where jobs write their tables, and how.

Output goes below one root folder that every executor can reach: the
session setting ``retailrec.output.dir`` when present, else the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir`` (or the one
set on the SparkContext). Each input folder gets its own sub-folder, so runs
over different data never overwrite each other, while a rerun over the same
data overwrites its own earlier output and leaves each row written once.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OUTPUT_CONF = "retailrec.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise ValueError(f"no output folder: set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder")
    return ckpt.rstrip("/") + "/retailrec"


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder for the jobs run over one input folder."""
    norm = data_dir.rstrip("/")
    digest = hashlib.sha1(os.path.abspath(norm).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{os.path.basename(norm) or 'data'}-{digest}"


def out_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{dataset_dir(spark, data_dir)}/{table}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` and ALS checkpointing use the shared
    folder named by the session; only sets one when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as parquet and return the table read back.

    Partitioned writes first rebalance on the partition columns: adaptive
    execution then splits a hot partition value over several tasks and merges
    small ones, so one busy day neither lands in one task nor leaves thousands
    of tiny files.
    """
    spark = df.sparkSession
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    w = writer_df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    reader = spark.read.schema(schema or df.schema) if (schema or partition_by) else spark.read
    back = reader.parquet(path)
    return back.select(*df.columns)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished table (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False
