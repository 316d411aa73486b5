"""Prepare the documents of a corpus for training, stage by stage.

Each stage gets the documents that its predecessor kept and returns documents
with the same columns; the last one adds how many words the mix takes. Every
stage's result is written as Parquet and read again, so a lost executor costs
at most one stage.

Inside a stage, a document is known by a key made from its id, source and text.
So documents without an id and different texts under one id are told apart, and
only rows that are copies in all three share a decision. Null and empty texts have
no language and go in the first stage. Columns of other names travel along
untouched, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec.llm.decontamination import contamination
from retailrec.llm.language_id import identify_languages
from retailrec.llm.mixing import mix_sources
from retailrec.llm.near_duplicates import near_duplicate_classes
from retailrec.llm.scratch import stored
from retailrec.llm.secret_scan import redact, scan_secrets


def _key() -> Column:
    """The documents' key; equal only for rows with the same id, source and text."""
    return F.xxhash64("doc_id", "source", "text", F.col("doc_id").isNull(), F.col("source").isNull())


def _keyed(docs: DataFrame) -> DataFrame:
    """What the operators need of ``docs``, with the key in place of the id."""
    return docs.select(_key().alias("doc_id"), "text", "lang", "source")


def _decided(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to ``decisions`` (doc_id holds the key; one row per key).
    The decisions are stored first, so that the join can tell their real size, and
    come as one column named by ``_free`` so that no name clashes."""
    name = _free(docs)
    rest = [c for c in decisions.columns if c != "doc_id"]
    packed = stored(decisions.select(F.struct(F.col("doc_id").alias("key"), *rest).alias(name)))
    return docs.join(packed, _key() == F.col(f"{name}.key"), how)


def _free(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    return "_" * (1 + max(map(len, docs.columns)))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in which no language can be recognised, and write the
    recognised one into ``lang`` where it differs."""
    found = identify_languages(_keyed(docs), F.lit(True)).select("doc_id", "lang_pred").distinct()
    known = _keyed(docs).select(F.col("doc_id").alias("known"), "lang").distinct()
    changed = found.join(known, F.col("doc_id") == F.col("known")).where("not lang_pred <=> lang")
    joined = _decided(docs, changed.select("doc_id", "lang_pred").distinct(), "left")
    predicted = F.col(f"{_free(docs)}.lang_pred")
    return joined.where(predicted.isNull() | (predicted != "und")).select(
        *[F.coalesce(predicted, F.col("lang")).alias("lang") if c == "lang" else F.col(f"`{c}`") for c in docs.columns]
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of it."""
    classes = stored(near_duplicate_classes(_keyed(docs)))
    kept = _decided(docs, classes.where("doc_id != class_id").select("doc_id").distinct(), "left_anti")
    # Only keys on several rows need a second look.
    repeated = stored(classes.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    name = _free(docs)
    copies = _decided(kept, repeated, "left_semi").withColumn(name, _key()).dropDuplicates([name]).drop(name)
    return _decided(kept, repeated, "left_anti").unionByName(copies)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = contamination(_keyed(docs), benchmark).where("contaminated")
    return _decided(docs, found.select("doc_id").distinct(), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts and correct their lengths."""
    keyed = docs.withColumn("doc_id", F.struct(_key().alias("key"), "doc_id"))
    clean = redact(keyed, scan_secrets(_keyed(docs)), keyed["doc_id"]["key"])
    return clean.withColumns(
        {"doc_id": F.col("doc_id.doc_id"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix uses, with ``taken``: the words it takes,
    repeats counted. Copies share evenly what is taken of them, rounded down."""
    taken = mix_sources(_keyed(docs)).groupBy("doc_id").agg(F.floor(F.sum("taken") / F.count(F.lit(1))).alias("taken"))
    name = _free(docs)
    return _decided(docs, taken.where("taken > 0"), "inner").select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "taken"], F.col(f"{name}.taken").alias("taken")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, over the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
