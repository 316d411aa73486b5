"""Readers for the shop's source tables, with the schemas they must have.

Every table lives as ``<data_dir>/<name>.parquet`` (a file or a folder of
parts). Readers check column names and types against the expected schema
before any job runs, so a changed export fails fast instead of producing
silently wrong numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_COLUMNS = (
    ("order_name", _S),
    ("hour", _TS),
    ("customer_email", _S),
    ("shipping_country", _S),
    ("variant_sku", _L),
    ("product_title", _S),
    ("ordered_item_quantity", _D),
    ("fulfillment_status", _S),
    ("cancelled", _S),
)

WEB_ORDER_LINES = _schema(*SALES_COLUMNS, ("ingested_at", _TS))
HOLDOUT_LINES = _schema(*SALES_COLUMNS)

PRODUCT_EXPORT = _schema(
    ("row_seq", _L),
    ("export_file", _S),
    ("handle", _S),
    ("title", _S),
    ("body_html", _S),
    ("vendor", _S),
    ("product_category", _S),
    ("tags", _S),
    ("published", _S),
    ("option1_name", _S),
    ("option1_value", _S),
    ("variant_sku", _S),
    ("variant_price", _S),
    ("variant_inventory_qty", _S),
    ("image_src", _S),
    ("image_position", _S),
    ("status", _S),
)

NEWSLETTER_SUBSCRIBERS = _schema(
    ("customer_id", _L),
    ("email", _S),
    ("country", _S),
    ("state_region", _S),
    ("locale_language", _S),
    ("created_at", _TS),
    ("accepts_email_marketing", _S),
)

POS_TRANSACTIONS = _schema(
    ("sales_header_pos_id", _S),
    ("line_no", _I),
    ("date", _S),
    ("entity", _S),
    ("return_code", _S),
    ("flag_canceled", _I),
    ("variant_sku", _L),
    ("quantity", _D),
    ("amount", _D),
    ("source_year", _S),
    ("till_id", _S),
)

EMBEDDINGS = _schema(
    ("vec_id", _L),
    ("embedding", T.ArrayType(T.FloatType(), True)),
    ("label", _I),
)

# Words that stand for a missing value in text exports.
MISSING_WORDS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)

SCHEMAS: dict[str, T.StructType] = {
    "web_order_lines": WEB_ORDER_LINES,
    "web_order_history": WEB_ORDER_LINES,
    "holdout_lines": HOLDOUT_LINES,
    "product_export": PRODUCT_EXPORT,
    "newsletter_subscribers": NEWSLETTER_SUBSCRIBERS,
    "pos_transactions": POS_TRANSACTIONS,
    "embeddings": EMBEDDINGS,
}


class SchemaMismatch(ValueError):
    """A source table does not have the columns or types a job expects."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str = "table") -> DataFrame:
    """Raise :class:`SchemaMismatch` unless ``df`` has exactly the expected
    column names and types (nullability is not compared)."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(f"{name}: expected {want}; missing or different {missing}; unexpected {extra}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one source table; with ``check`` its schema is compared against
    the expected one first (only the parquet footers are read for that)."""
    df = spark.read.parquet(table_path(data_dir, name))
    if check and name in SCHEMAS:
        check_schema(df, SCHEMAS[name], name)
    return df


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet with an explicit schema: no inference, columns in the
    declared order, missing columns as null."""
    return spark.read.schema(schema).parquet(path)


def stack_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing in one frame is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_csv_exports(spark: SparkSession, paths: list[str], sep: str = ",") -> DataFrame:
    """Read CSV export files (header line, quoted fields with doubled quotes and
    line breaks) as text columns and stack them by name.

    A path may be a file or a folder of parts. Exports with the same header are
    read by one scan; a column present in only some of them survives the stack.
    Multi-line CSV is not splittable, so each file or part is one task: convert
    large exports to parquet once and run the jobs on the parquet copy.
    """
    text = {"header": True, "multiLine": True, "escape": '"', "sep": sep}
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        by_header.setdefault(tuple(spark.read.options(**text).csv(path).columns), []).append(path)
    return stack_by_name(
        [
            spark.read.options(**text).schema(_schema(*[(name, _S) for name in header])).csv(same)
            for header, same in by_header.items()
        ]
    )


def missing_to_null(df: DataFrame) -> DataFrame:
    """Text columns with :data:`MISSING_WORDS` as null; all other text stays as it is."""
    return df.select(*[F.when(~F.col(c).isin(*MISSING_WORDS), F.col(c)).alias(c) for c in df.columns])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in its order and types; missing ones are null."""
    return df.select(
        *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    )


def read_parquet_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read several parquet files that may differ in columns and stack them by name."""
    return stack_by_name([spark.read.parquet(p) for p in paths])
