"""Profiling and data-quality jobs: store till lines, subscribers, generic
column reports, and the nearest-neighbour search over stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec import config
from retailrec.operators import profiling, sales, subscribers, vectors
from retailrec.plans.inputs import Inputs
from retailrec.sources import POS_TRANSACTIONS, conform, out_path, read_parquet_files, write_table


def read_store_years(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Stack the yearly till files by column name (``till_id`` is missing from
    the older file and null there), in the till-line schema."""
    return conform(read_parquet_files(spark, paths), POS_TRANSACTIONS)


def _pos(spark: SparkSession, data_dir: str, year_files: list[str] | None) -> DataFrame:
    return read_store_years(spark, year_files) if year_files else Inputs(spark, data_dir).table("pos_transactions")


def store_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and lines per store."""
    return profiling.store_entities(_pos(spark, data_dir, None))


def store_transactions_profile(spark: SparkSession, data_dir: str, year_files: list[str] | None = None) -> DataFrame:
    """Receipts, text date range, stores and lines of the stacked yearly files."""
    return profiling.store_transactions_profile(_pos(spark, data_dir, year_files))


def store_valid_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lines neither returned nor cancelled, written as a table."""
    path = output_dir or out_path(spark, data_dir, "store/valid_transactions")
    return write_table(profiling.store_valid_transactions(_pos(spark, data_dir, None)), path)


def store_transactions_quality(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-column quality report of the till lines. Also writes the valid
    lines and the duplicate-row and date-parse reports next to it."""
    pos = _pos(spark, data_dir, None)
    base = output_dir or out_path(spark, data_dir, "store/quality")
    write_table(profiling.store_valid_transactions(pos), f"{base}/valid_transactions")
    write_table(profiling.duplicate_row_count(pos, "pos_transactions"), f"{base}/duplicate_rows")
    write_table(profiling.date_parse_check(pos), f"{base}/date_parse")
    return write_table(profiling.column_quality(pos), f"{base}/columns").orderBy("position")


def distinct_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct return codes and cancel flags with row counts."""
    return profiling.distinct_flag_values(_pos(spark, data_dir, None))


def date_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsable receipt dates and their range, per yearly file and overall."""
    return profiling.date_parse_check(_pos(spark, data_dir, None))


def approx_distinct_receipts(spark: SparkSession, data_dir: str, rsd: float = config.APPROX_RSD) -> DataFrame:
    """Estimated distinct receipts per store and overall."""
    return profiling.approx_distinct_receipts(_pos(spark, data_dir, None), rsd)


def approx_distinct_customers_by_country(
    spark: SparkSession, data_dir: str, rsd: float = config.APPROX_RSD
) -> DataFrame:
    """Estimated distinct buying customers per shipping country (all hours)."""
    lines = sales.train_sales_window(Inputs(spark, data_dir).sales(), None, None)
    return profiling.approx_distinct_customers_by_country(lines, rsd)


def column_null_counts(spark: SparkSession, data_dir: str, table: str = "newsletter_subscribers") -> DataFrame:
    """Null count of every column of a source table."""
    return profiling.column_null_counts(Inputs(spark, data_dir).table(table), table)


def duplicate_row_count(spark: SparkSession, data_dir: str, table: str = "web_order_lines") -> DataFrame:
    """Rows repeating an earlier row exactly, over the whole table."""
    return profiling.duplicate_row_count(Inputs(spark, data_dir).table(table), table)


def schema_report(spark: SparkSession, data_dir: str, table: str = "pos_transactions") -> DataFrame:
    """Column positions, names and types of a stored table."""
    return profiling.schema_report(Inputs(spark, data_dir, check=False).table(table), table)


def subscriber_language_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common language per region and per country."""
    return subscribers.subscriber_language_mode(Inputs(spark, data_dir).table("newsletter_subscribers"))


def subscriber_language_fill(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Contactable subscribers with their language filled, written as a table."""
    filled = subscribers.subscriber_language_fill(Inputs(spark, data_dir).table("newsletter_subscribers"))
    return write_table(filled, output_dir or out_path(spark, data_dir, "subscribers/language_filled"))


def dense_vector_topk(spark: SparkSession, data_dir: str, k: int = 10, query_ids_below: int = 20) -> DataFrame:
    """Exact cosine top-k neighbours of the query embeddings (vec_id below
    ``query_ids_below``) among all stored embeddings."""
    emb = Inputs(spark, data_dir).table("embeddings")
    queries = emb.where(F.col("vec_id") < query_ids_below)
    return vectors.dense_vector_topk(emb, queries, k)
