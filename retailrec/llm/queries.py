"""Jobs over the stored tables: each reads its tables whole and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailrec.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    periodicity,
    repeats,
    resampling,
    secret_scan,
    similarity_join,
    vector_search,
)


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def fold(parts: int) -> Column:
    """Part of the corpus a document belongs to, from the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie inside a ten-word window of a benchmark item."""
    found = decontamination.contamination(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without the 35-word passages that repeat in the corpus."""
    return repeats.remove_repeats(_read(spark, sf_dir, "documents"), with_text=False)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a third of the documents teaches nothing."""
    found = language_id.identify_languages(_read(spark, sf_dir, "documents"), fold(3) != 1)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words to take from every document so that the sources meet their target weights."""
    return mixing.mix_sources(_read(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_read(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth stored vector."""
    vectors = _read(spark, sf_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def credential_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in the documents, by place and checksum; the values stay in the texts."""
    findings = _read(spark, sf_dir, "labelled_credentials")
    found = secret_scan.scan_secrets(_read(spark, sf_dir, "documents"), findings).where("secret")
    return found.select(
        "doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score"
    )


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of every document under links between nearly equal sets of three-word n-grams."""
    return similarity_join.similar_components(_read(spark, sf_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Loops of every text in ``docs``: their number, the longest one (ties: the
    first, then the shortest period) and digests of all of them and of the text
    without the repetitions."""
    found = periodicity.periodic_runs(docs, with_text=False)
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", F.array_max(ranked))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        "collapsed_sha256",
    )


def benchmark_like_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance of every document for the wording of the benchmark, and a tenth drawn by it."""
    return resampling.resample(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))
