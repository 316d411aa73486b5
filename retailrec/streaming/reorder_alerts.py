"""Alerts for regular customers who stay away longer than ever before.

A customer's purchase days are the distinct days with a fulfilled sale. After a
purchase day with enough earlier ones, the customer is due back within the
longest gap seen so far. If that day passes without a purchase, the shop gets an
alert, which stays on record with the day the customer came back.

Sales arrive in any order. A late sale may fill a gap and disprove an alert, so
all purchase days are kept (at most one entry per customer and day), and the
alerts follow from them. Today is the day of the latest line seen, whatever its
status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailrec.functions.text import ustrip
from retailrec.operators.sales import is_fulfilled
from retailrec.streaming.keyed_table import newest_of, read_changes, write_changes
from retailrec.streaming.sales_stream import sales_stream, triggered

EARLIER_DAYS = 3

DAYS_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("days", T.ArrayType(T.DateType())),
        T.StructField("last_hour", T.TimestampNTZType()),
    ]
)

ALERT_COLUMNS = ["email", "last_purchase", "longest_gap_days", "due_date", "returned_on"]


def purchase_days(lines: DataFrame) -> DataFrame:
    """Purchase days per email (outer blanks and case don't matter), with the
    latest hour of its lines. Lines that are no sale, or without an email, share
    the null email; they have no days but move the clock."""
    email = F.lower(ustrip("customer_email"))
    buyer = F.when(is_fulfilled() & (email != ""), email)
    return (
        lines.select(buyer.alias("email"), "hour")
        .groupBy("email")
        .agg(
            F.collect_set(F.when(F.col("email").isNotNull(), F.to_date("hour"))).alias("days"),
            F.max("hour").alias("last_hour"),
        )
    )


def overdue(days: DataFrame, today: Column, earlier_days: int = EARLIER_DAYS) -> DataFrame:
    """Purchase days after which a customer stayed away past the longest gap so
    far, seen from ``today``. ``days`` has one row per email."""
    in_order = Window.partitionBy("email").orderBy("last_purchase")
    gap = F.date_diff("last_purchase", F.lag("last_purchase").over(in_order))
    steps = days.select("email", F.explode("days").alias("last_purchase")).select(
        "email",
        "last_purchase",
        gap.alias("gap"),
        F.row_number().over(in_order).alias("day_number"),
        F.lead("last_purchase").over(in_order).alias("returned_on"),
    )
    return (
        steps.withColumn("longest_gap_days", F.max("gap").over(in_order))
        .where(F.col("day_number") > earlier_days)
        .withColumn("due_date", F.date_add("last_purchase", F.col("longest_gap_days")))
        .where((F.col("due_date") < today) & (F.col("returned_on").isNull() | (F.col("returned_on") > F.col("due_date"))))
        .select(*ALERT_COLUMNS)
    )


def _today(changes: DataFrame):
    return changes.agg(F.max(F.to_date("last_hour"))).first()[0]


def _news(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two states of the alerts: ``raised``, ``withdrawn``
    (a late sale disproved it) or ``updated`` (the customer came back, or a late
    sale moved the dates)."""
    key = ["email", "last_purchase"]
    values = [c for c in ALERT_COLUMNS if c not in key]
    old = before.select(*key, F.struct(*values).alias("old"))
    new = after.select(*key, F.struct(*values).alias("new"))
    change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("updated")
    return (
        old.join(new, key, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(*key, F.coalesce("new", "old").alias("alert"), change.alias("change"))
        .select(*key, "alert.*", "change")
    )


def start_reorder_alerts(
    spark: SparkSession,
    source_dir: str,
    days_dir: str,
    news_dir: str,
    checkpoint_dir: str,
    earlier_days: int = EARLIER_DAYS,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Follow the sales report and publish alerts after every micro-batch.

    ``days_dir`` keeps the purchase days (:func:`read_reorder_alerts` shows the
    alerts that stand). ``news_dir`` gets one folder ``epoch=N`` per micro-batch
    with the alerts that it raised, withdrew or updated. A mailing that works
    through these folders in order sees every alert once: a micro-batch repeated
    after a failure writes the same news to the same folder.

    While the day stays the same, only customers of the batch are looked at. When
    a new day begins, the due dates of all customers are compared with it.
    """
    lines = sales_stream(spark, source_dir, files_per_batch)

    def publish(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        write_changes(batch, days_dir, epoch, DAYS_SCHEMA, ["email"])
        before = read_changes(session, days_dir, DAYS_SCHEMA, upto=epoch - 1)
        after = read_changes(session, days_dir, DAYS_SCHEMA, upto=epoch)
        day_before, today = _today(before), _today(after)
        if day_before == today:
            touched = after.where(F.col("epoch") == epoch).select("email")
            before, after = (rows.join(touched, "email", "left_semi") for rows in (before, after))
        old, new = (
            overdue(newest_of(rows, ["email"]), F.lit(day).cast("date"), earlier_days)
            for rows, day in ((before, day_before), (after, today))
        )
        _news(old, new).write.mode("overwrite").parquet(f"{news_dir}/epoch={epoch}")

    writer = purchase_days(lines).writeStream.outputMode("update").foreachBatch(publish)
    return triggered(writer.option("checkpointLocation", checkpoint_dir), available_now).start()


def read_reorder_alerts(spark: SparkSession, days_dir: str, earlier_days: int = EARLIER_DAYS) -> DataFrame:
    """The alerts that stand after the last micro-batch."""
    changes = read_changes(spark, days_dir, DAYS_SCHEMA)
    return overdue(newest_of(changes, ["email"]), F.lit(_today(changes)).cast("date"), earlier_days)
