"""Structured Streaming jobs over the online sales report.

The source is a folder where the sales report lands as parquet files, in
arrival order. Every job keeps its progress and state in a checkpoint folder,
so a restart resumes after the last committed micro-batch: no line is lost and
none is counted twice.

* :func:`start_order_ingest` -- append cleaned lines to a table partitioned by
  sale date, lines without SKU to a quarantine table (file sinks, exactly once).
* :func:`start_country_relevance` -- decayed relevance per (country, title,
  SKU), kept as a table to which a micro-batch adds the keys it touched; optionally
  the current top lists per country are published after every micro-batch.
* :func:`start_daily_campaign_orders` -- order lines and units per (sale day,
  campaign); a late line rewrites only its own day.

Decay without rescoring: exp(-r (now - h)) = exp(-r (now - a)) * exp(r (h - a))
for a fixed anchor a. The state keeps S = sum exp(r (h - a)) per key and the
latest hour; relevance = S * exp(-r (now - a)) with now = the latest hour over
all keys, applied when the state is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from retailrec import config
from retailrec.functions.time import age_days, ntz
from retailrec.operators import popularity as pop_ops
from retailrec.operators.sales import CLEAN_COLUMNS, clean_sales, is_fulfilled
from retailrec.plans.ingest import CLEAN_SALES
from retailrec.sources.tables import WEB_ORDER_LINES
from retailrec.streaming.keyed_table import read_newest, write_changes

STATE_KEYS = ["shipping_country", "product_title", "variant_sku"]

STATE_SCHEMA = T.StructType(
    [
        T.StructField("shipping_country", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("variant_sku", T.LongType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("last_hour", T.TimestampNTZType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("campaign", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("sale_date", T.DateType()),
    ]
)


def sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream, oldest file first; ``files_per_batch``
    limits the files of one micro-batch."""
    reader = spark.readStream.schema(WEB_ORDER_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def triggered(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Run once over all that has arrived, or keep running."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_order_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Two exactly-once file sinks from one source: fulfilled, non-cancelled
    lines with a SKU go to the table (partitioned by sale date, so a late line
    lands in its own day); such lines without SKU go to the quarantine."""
    cleaned = clean_sales(sales_stream(spark, source_dir, files_per_batch))
    good = cleaned.where(F.col("variant_sku").isNotNull())
    bad = cleaned.where(F.col("variant_sku").isNull())
    q1 = triggered(
        good.writeStream.format("parquet")
        .partitionBy("sale_date")
        .option("path", table_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/clean")
        .outputMode("append"),
        available_now,
    ).start()
    q2 = triggered(
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append"),
        available_now,
    ).start()
    return [q1, q2]


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table (only files committed by the stream are visible)."""
    return spark.read.schema(CLEAN_SALES).parquet(table_dir).select(*CLEAN_COLUMNS, "sale_date")


def _relevance_state(
    stream: DataFrame, start: str | None, end: str | None, rate_per_day: float, anchor: str
) -> DataFrame:
    """Per (country, title, SKU) -- null keys included, so the latest hour
    covers every window line -- the anchored decay sum and latest hour."""
    cond = is_fulfilled()
    if start is not None:
        cond = cond & (F.col("hour") >= ntz(start))
    if end is not None:
        cond = cond & (F.col("hour") <= ntz(end))
    lines = stream.where(cond)
    grow = F.exp(F.lit(float(rate_per_day)) * -age_days(F.col("hour"), ntz(anchor)))
    return lines.groupBy(*STATE_KEYS).agg(
        F.sum(grow).alias("s"), F.max("hour").alias("last_hour")
    )


def relevance_from_state(state: DataFrame, rate_per_day: float, anchor: str) -> DataFrame:
    """Country relevance from a state table: S * exp(-r (now - anchor))."""
    now = state.agg(F.max("last_hour")).scalar()
    scale = F.exp(F.lit(-float(rate_per_day)) * age_days(ntz(anchor), now))
    return state.where(
        F.col("shipping_country").isNotNull() & F.col("product_title").isNotNull() & F.col("variant_sku").isNotNull()
    ).select("shipping_country", "product_title", "variant_sku", (F.col("s") * scale).alias("relevance"))


def start_country_relevance(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    start: str | None = config.POPULARITY_START,
    end: str | None = config.POPULARITY_END,
    rate_per_day: float = config.DECAY_PER_DAY,
    anchor: str = config.POPULARITY_START,
    top_dir: str | None = None,
    k: int = config.TOP_K,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain the relevance state table, to which a micro-batch adds only the
    keys it touched; with ``top_dir`` also publish the current top-k lists per
    country after every micro-batch."""
    state = _relevance_state(sales_stream(spark, source_dir, files_per_batch), start, end, rate_per_day, anchor)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_changes(batch, state_dir, epoch_id, STATE_SCHEMA, STATE_KEYS)
        if top_dir:
            rel = read_country_relevance(batch.sparkSession, state_dir, rate_per_day, anchor)
            pop_ops.top_skus_by_country(rel, k).write.mode("overwrite").parquet(top_dir)

    writer = state.writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", checkpoint_dir
    )
    return triggered(writer, available_now).start()


def read_country_relevance(
    spark: SparkSession,
    state_dir: str,
    rate_per_day: float = config.DECAY_PER_DAY,
    anchor: str = config.POPULARITY_START,
) -> DataFrame:
    return relevance_from_state(read_newest(spark, state_dir, STATE_SCHEMA, STATE_KEYS), rate_per_day, anchor)


def start_daily_campaign_orders(
    spark: SparkSession,
    source_dir: str,
    campaigns: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Order lines and units per (sale day, campaign) of fulfilled lines.

    ``campaigns``: (sku, campaign) of catalogue products (static). The state
    holds one row per (day, campaign), so it stays small however late a line
    arrives, and no line is ever dropped as too late. Each micro-batch carries
    the new totals of the keys it touched; they replace those keys, the other
    campaigns of the touched days are kept, and only the touched days'
    partitions are rewritten.
    """
    camp = campaigns.where(F.col("campaign").isNotNull()).select(F.col("sku").alias("variant_sku"), "campaign")
    lines = sales_stream(spark, source_dir, files_per_batch).where(is_fulfilled())
    daily = (
        lines.join(camp, "variant_sku")
        .groupBy(F.to_date("hour").alias("sale_date"), "campaign")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("ordered_item_quantity").alias("quantity"))
    )
    staging = table_dir.rstrip("/") + "_staging"

    def merge(batch: DataFrame, epoch_id: int) -> None:
        # Read three times below; kept so that the stateful stage runs once.
        batch = batch.persist()
        try:
            write(batch)
        finally:
            batch.unpersist()

    def write(batch: DataFrame) -> None:
        sess = batch.sparkSession
        try:
            current = sess.read.schema(DAILY_SCHEMA).parquet(table_dir)
        except AnalysisException:
            current = sess.createDataFrame([], DAILY_SCHEMA)
        touched = batch.select("sale_date").distinct()
        kept = current.join(touched, "sale_date", "left_semi").join(
            batch.select("sale_date", "campaign"), ["sale_date", "campaign"], "left_anti"
        )
        merged = kept.unionByName(batch.select(*[f.name for f in DAILY_SCHEMA.fields]))
        merged.write.mode("overwrite").parquet(staging)
        (
            sess.read.schema(DAILY_SCHEMA)
            .parquet(staging)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_date")
            .parquet(table_dir)
        )

    writer = daily.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return triggered(writer, available_now).start()


def read_daily_campaign_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(table_dir).select("sale_date", "campaign", "n_lines", "quantity")


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for (available-now) queries to finish; re-raise a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
