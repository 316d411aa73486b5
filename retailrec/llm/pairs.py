"""Compare chosen pairs of texts in full."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailrec.llm.scratch import stored

BLOCK = 256  # texts that meet one partner in a task
MARK_WORDS = 1 << 21  # size of the bitmap of wanted texts, in words of 64 bits


def parity_bits(rows: np.ndarray, hashes: np.ndarray, n_rows: int, groups: int) -> list[pa.Array]:
    """Whether each row has an odd number of items in each of ``groups`` hash
    groups (a power of two from 64 on), as columns of 64 bits. Rows that differ in
    some bits differ in at least as many items."""
    group = (hashes >> np.uint64(65 - groups.bit_length())).astype(np.int64)
    odd = np.bincount(rows * groups + group, minlength=n_rows * groups).astype(np.uint8) & 1
    packed = np.packbits(odd).view(np.int64).reshape(n_rows, groups // 64)
    return [pa.array(np.ascontiguousarray(packed[:, i])) for i in range(groups // 64)]


def different_bits(columns: list[str]) -> Column:
    """In how many bits ``columns`` differ from the same columns of the other side."""
    return sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in columns)


def _marks(keys: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with one bit set for every ``text_key`` in ``keys``."""
    words = keys.groupBy(F.shiftright("text_key", 6).bitwiseAND(F.lit(MARK_WORDS - 1)).alias("word"))
    bit = F.expr("shiftleft(1L, cast(text_key & 63 as int))")
    found = words.agg(F.bit_or(bit).alias("bits")).toPandas()
    marks = np.zeros(MARK_WORDS, dtype=np.int64)
    marks[found["word"]] = found["bits"]
    return marks


def _marked(marks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("text_key"))
            hit = (marks.value[(keys >> 6) & (MARK_WORDS - 1)] >> (keys & 63)) & 1
            yield batch.filter(pa.array(hit.astype(bool)))

    return run


def texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """One text per wanted content: (content, text).

    ``wanted`` has content, doc_id and text_key of one row that holds the text,
    ``docs`` has doc_id, text and text_key. Both sides grow with the corpus, so
    the hint keeps this join a shuffle at every size. A bitmap of the wanted keys
    holds back most other texts before that; in a corpus too large for it, more
    texts travel, and the join still decides.
    """
    place = stored(wanted.select("content", F.col("doc_id").alias("place"), "text_key"))
    marks = docs.sparkSession.sparkContext.broadcast(_marks(place))
    some = docs.select("doc_id", "text", "text_key").mapInArrow(_marked(marks), "doc_id long, text string, text_key long")
    place = place.withColumnRenamed("text_key", "place_key").hint("merge")
    same = (F.col("text_key") == F.col("place_key")) & F.col("doc_id").eqNullSafe(F.col("place"))
    found = some.join(place, same).select("content", "text")
    return stored(found.groupBy("content").agg(F.first("text").alias("text")))


def _compare(describe: Callable, alike: Callable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partner = None
        for batch in batches:
            keep = []
            heads = batch.column("a").is_null().to_pylist()
            for i, item in enumerate(describe(batch.column("text"))):
                if heads[i]:
                    partner = item
                elif alike(partner, item):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    return run


def alike_pairs(pairs: DataFrame, texts: DataFrame, describe: Callable, alike: Callable) -> DataFrame:
    """The pairs (a, b) of contents whose texts are alike.

    ``describe`` turns a text column into one description per text, and ``alike``
    compares two of them. The partners of b meet it in blocks, so a text with
    many partners is spread over tasks, is described once per block, and each
    partner's text travels once per pair.
    """
    sizes = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = stored(
        pairs.select("a", "b").join(sizes, "b").select("a", "b", F.pmod(F.xxhash64("a"), "blocks").alias("block"))
    )
    heads = placed.select("b", "block").distinct().select(F.lit(None).cast("long").alias("a"), "b", "block")
    needed = heads.unionByName(placed).withColumn("content", F.coalesce("a", "b"))
    rows = needed.join(texts, "content").select("a", "b", "block", "text")
    met = rows.repartition("b", "block").sortWithinPartitions("b", "block", F.col("a").asc_nulls_first())
    return stored(met.select("a", "b", "text").mapInArrow(_compare(describe, alike), "a long, b long"))
