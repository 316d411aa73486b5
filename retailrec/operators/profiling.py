"""Data profiling and quality checks: schema, null counts, duplicates,
distinct values, dates, and the store till lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailrec import config
from retailrec.functions.time import strict_iso_date


def _q(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def schema_report(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, position, column_name, data_type) of a stored table; the
    type is Spark's SQL name in lower case."""
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


def _unpivot(wide: DataFrame, names: list[str], value: str) -> DataFrame:
    """One-row wide aggregate -> (column_name, position, value) rows."""
    entries = ", ".join(f"'{n.replace(chr(39), chr(39) * 2)}', {i + 1}, `c{i}`" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {entries}) as (column_name, position, {value})")


def column_null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Null count of every column, in one pass over the table."""
    names = df.columns
    wide = df.agg(*[F.count_if(_q(n).isNull()).alias(f"c{i}") for i, n in enumerate(names)])
    return _unpivot(wide, names, "n_null").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("position").cast("int").alias("position"),
        F.col("n_null").cast("long").alias("n_null"),
    )


def _value_text(df: DataFrame, name: str):
    """A column's value as text that is equal exactly where the values are."""
    kind = df.schema[name].dataType
    # Adding zero turns -0.0 into 0.0.
    return (_q(name) + 0.0 if isinstance(kind, (T.DoubleType, T.FloatType)) else _q(name)).cast("string")


def column_quality(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, n_null, n_distinct) per column.

    Every row gives one narrow (position, value) row per column. They are counted
    per value first, combined on the map side, and then per column, so the table is
    read once and its rows are never copied whole."""
    values = F.array(*[F.struct(F.lit(i + 1).alias("position"), _value_text(df, n).alias("value")) for i, n in enumerate(df.columns)])
    counts = df.select(F.inline(values)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("_n"))
    found = counts.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )
    columns = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    zero = F.lit(0).cast("long")
    return (
        columns.join(found, "position", "left")
        .select(
            "position", "column_name", "data_type",
            F.coalesce("n_null", zero).alias("n_null"), F.coalesce("n_distinct", zero).alias("n_distinct"),
        )
        .orderBy("position")
    )


def duplicate_row_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows minus distinct rows over all columns (null equals null), for the
    whole table. Rows are grouped by the SHA-256 of all their values, so a task
    holds and sends 32 bytes per distinct row, however wide the table is."""
    texts = [_value_text(df, c) for c in df.columns]
    # The length before each value keeps its end apart from the next one's start.
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    groups = df.groupBy(F.unhex(F.sha2(F.concat(*marked), 256)).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("n_duplicates"),
    ).select(F.lit(table_name).alias("table_name"), "n_rows", "n_duplicates")


def store_entities(pos: DataFrame) -> DataFrame:
    """Receipts and lines per store entity."""
    return (
        pos.where(F.col("entity").isNotNull())
        .groupBy("entity")
        .agg(
            F.count_distinct("sales_header_pos_id").alias("n_receipts"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


def store_transactions_profile(pos: DataFrame) -> DataFrame:
    """Receipts, text date range, stores and rows of all till lines."""
    return pos.agg(
        F.count_distinct("sales_header_pos_id").alias("n_receipts"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("entity").alias("n_entities"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def store_valid_transactions(pos: DataFrame) -> DataFrame:
    """Lines that are neither returns (return_code null) nor cancelled
    (flag_canceled = 0), with the date parsed where it is a strict ISO date."""
    return pos.where(F.col("return_code").isNull() & (F.col("flag_canceled") == 0)).select(
        "sales_header_pos_id",
        "line_no",
        "date",
        strict_iso_date(F.col("date")).alias("date_parsed"),
        "entity",
        "variant_sku",
        "quantity",
        "amount",
        "source_year",
        "till_id",
    )


def distinct_flag_values(pos: DataFrame) -> DataFrame:
    """Distinct return codes (non-null, '' included) and cancel flags (null
    included) with their row counts. Both come from one grouped pass."""
    pairs = pos.groupBy("return_code", "flag_canceled").agg(F.count(F.lit(1)).alias("_n"))
    codes = (
        pairs.where(F.col("return_code").isNotNull())
        .groupBy(F.col("return_code").alias("value"))
        .agg(F.sum("_n").alias("n_rows"))
        .select(F.lit("return_code").alias("column_name"), "value", "n_rows")
    )
    flags = (
        pairs.groupBy(F.col("flag_canceled").cast("string").alias("value"))
        .agg(F.sum("_n").alias("n_rows"))
        .select(F.lit("flag_canceled").alias("column_name"), "value", "n_rows")
    )
    return codes.unionByName(flags).select("column_name", "value", F.col("n_rows").cast("long").alias("n_rows"))


def date_parse_check(pos: DataFrame) -> DataFrame:
    """Per source year and overall ('all'): rows, null dates, unparsable dates
    and the range of the dates that parse. One pass with a rollup."""
    parsed = strict_iso_date(F.col("date"))
    rolled = pos.rollup("source_year").agg(
        F.grouping("source_year").alias("_total"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("date").isNull()).alias("n_null"),
        F.count_if(F.col("date").isNotNull() & parsed.isNull()).alias("n_unparsable"),
        F.min(parsed).alias("min_date"),
        F.max(parsed).alias("max_date"),
    )
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("source_year")).alias("source_year"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_unparsable").cast("long").alias("n_unparsable"),
        "min_date",
        "max_date",
    )


def approx_distinct_receipts(pos: DataFrame, rsd: float = config.APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct receipts per store and overall ('ALL');
    line counts are exact. The sketches merge on the map side, so a busy store
    costs one sketch per task, not its receipt ids."""
    rolled = pos.rollup("entity").agg(
        F.grouping("entity").alias("_total"),
        F.approx_count_distinct("sales_header_pos_id", rsd).alias("est_receipts"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return rolled.where((F.col("_total") == 1) | F.col("entity").isNotNull()).select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("entity")).alias("entity"),
        F.col("est_receipts").cast("long").alias("est_receipts"),
        F.col("n_lines").cast("long").alias("n_lines"),
    )


def approx_distinct_customers_by_country(train: DataFrame, rsd: float = config.APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer emails per shipping country;
    line counts are exact."""
    return (
        train.where(F.col("shipping_country").isNotNull())
        .groupBy("shipping_country")
        .agg(
            F.approx_count_distinct("customer_email", rsd).alias("est_customers"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .select(
            "shipping_country",
            F.col("est_customers").cast("long").alias("est_customers"),
            F.col("n_lines").cast("long").alias("n_lines"),
        )
    )
