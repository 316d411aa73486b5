"""Draw the documents of a corpus that look most like a target text collection.

Word n-grams fall into hashed buckets. A bucket's gain says how much more common
it is in the target than in the corpus; a document's weight is the mean gain of
its n-grams. Adding Gumbel noise to the weights and taking the highest sums draws
without replacement in proportion to the importance of each document.

Inside a task, the n-grams of a batch are interned in an open-addressed table, so
that each different n-gram is hashed into its bucket once; afterwards every
occurrence only carries the number of its slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailrec.llm.scratch import stored
from retailrec.llm.words import NON_ALNUM, Words, words_in

LONGEST = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# The five primes of xxHash64.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
)
_PART_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number each."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))


def xxhash64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """xxHash64 (seed 0) of many byte spans; those below 32 bytes at once."""
    eights = _eights(data)
    length = ends - starts
    h = length.astype(np.uint64) + _P5
    at, left = starts.copy(), np.where(length < 32, length, 0)
    for size in (8, 4, 1):
        while True:
            some = np.flatnonzero(left >= size)
            if not len(some):
                break
            lane = eights[at[some]]
            if size == 8:
                h[some] = _turn(h[some] ^ (_turn(lane * _P2, 31) * _P1), 27) * _P1 + _P4
            elif size == 4:
                h[some] = _turn(h[some] ^ ((lane & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
            else:
                h[some] = _turn(h[some] ^ ((lane & np.uint64(0xFF)) * _P5), 11) * _P1
            at[some] += size
            left[some] -= size
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(length >= 32):
        h[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return h


class NgramTable:
    """Different n-grams of one batch in an open-addressed table.

    ``slots`` holds the slot of every occurrence; ``buckets`` and ``counts`` are
    indexed by slot. Equal hashes share a slot only if their bytes agree.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int):
        size = 1 << max(2 * len(starts) - 1, 1).bit_length()
        keys = xxhash64(data, starts, ends)
        eights = _eights(data)
        owner = np.full(size, -1, dtype=np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        todo = np.arange(len(starts))
        while len(todo):
            at = self.slots[todo]
            free = owner[at] < 0
            owner[at[free]] = todo[free]
            holder = owner[at]
            same = keys[holder] == keys[todo]
            same[same] = _equal_spans(eights, starts, ends, holder[same], todo[same])
            todo = todo[~same]
            self.slots[todo] = (self.slots[todo] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        raw = data.tobytes()
        spans = zip(starts[owner[used]].tolist(), ends[owner[used]].tolist())
        self.buckets = np.zeros(size, dtype=np.int64)
        self.buckets[used] = np.fromiter((zlib.crc32(raw[a:b]) % buckets for a, b in spans), np.int64, len(used))
        self.counts = np.bincount(self.slots, minlength=size)


def _equal_spans(
    eights: np.ndarray, starts: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Whether the bytes of the occurrences ``a`` and ``b`` agree, pair by pair."""
    left = ends[a] - starts[a]
    equal = left == ends[b] - starts[b]
    todo = np.flatnonzero(equal & (a != b))
    done = 0
    while len(todo):
        surplus = np.uint64(8) * np.maximum(8 - (left[todo] - done), 0).astype(np.uint64)
        x, y = eights[starts[a[todo]] + done], eights[starts[b[todo]] + done]
        agree = ((x ^ y) << surplus) == 0
        equal[todo[~agree]] = False
        done += 8
        todo = todo[agree & (left[todo] > done)]
    return equal


def _ngrams(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of 1 to ``longest`` words of each row: (bytes with one blank
    between words, starts, ends, rows)."""
    length = words.ends - words.starts
    begin = np.cumsum(length + 1) - length - 1
    data = np.full(int((length + 1).sum()), 0x20, dtype=np.uint8)
    inside = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    data[np.repeat(begin, length) + inside] = words.data[np.repeat(words.starts, length) + inside]
    rows = words.rows()
    starts, ends, owners = [], [], []
    for n in range(1, longest + 1):
        last = np.arange(n - 1, len(rows))
        last = last[rows[last] == rows[last - n + 1]]
        starts.append(begin[last - n + 1])
        ends.append(begin[last] + length[last])
        owners.append(rows[last])
    return data, np.concatenate(starts), np.concatenate(ends), np.concatenate(owners)


def _count(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, words in words_in(batch.column("text"), NON_ALNUM, True):
                table = NgramTable(*_ngrams(words, longest)[:3], buckets)
                np.add.at(total, table.buckets, table.counts)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found), "n": pa.array(total[found])})

    return run


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences of n-grams per bucket over all ``texts``. Each task sends one
    row per bucket at most, and ``buckets`` sums reach the driver."""
    found = texts.select("text").mapInArrow(_count(longest, buckets), "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target and in the
    corpus, in thousandths, rounded down."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(size)) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words in words_in(batch.column("text"), NON_ALNUM, True):
                data, starts, ends, rows = _ngrams(words, longest)
                table = NgramTable(data, starts, ends, len(gains))
                features = np.bincount(rows, minlength=end - first)
                total = np.zeros(end - first, dtype=np.int64)
                np.add.at(total, rows, gains[table.buckets][table.slots])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, end - first),
                        "n_words": pa.array(words.counts.astype(np.int64)),
                        "n_features": pa.array(features),
                        "weight": pa.array(total // np.maximum(features, 1)),
                    }
                )

    return run


def _ranked(scored: DataFrame, draws: int) -> DataFrame:
    """(key, rank) of the ``draws`` highest scores. Rows are sorted across all
    partitions; the counts of the partitions, one row each, give the offsets."""
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("key")]
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()
    ordered = stored(
        scored.select("key", "score", "doc_id")
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select(
            F.col("key").alias("drawn"),
            F.shiftright(place, _PART_BITS).alias("part"),
            place.bitwiseAND(F.lit((1 << _PART_BITS) - 1)).alias("place"),
        )
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    # offsets has at most one row per shuffle partition.
    ranked = ordered.join(F.broadcast(offsets), "part").select("drawn", (F.col("offset") + F.col("place") + 1).alias("rank"))
    return ranked.where(F.col("rank") <= draws)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Importance of every document for the ``target`` texts, and the draw.

    Returns doc_id, n_features, weight, score and rank. Of the documents with
    ``min_words`` words or more, ``percent`` per cent are drawn (rounded down):
    those with the highest scores, ties to the smaller doc_id; rank is null for
    all others. The same seed gives the same draw.

    Null and empty texts have no features and weight 0. Rows without an id share
    one noise value and come last among ties; repeated rows take ranks of their
    own. An empty target makes rare words heavier, an empty corpus gives an empty
    result. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long"
    )
    identity = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(identity, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + F.lit(0.5)) / F.lit(4294967296.0))))
    scored = stored(
        weighed.withColumn("score", F.col("weight") + noise).withColumn("key", F.monotonically_increasing_id())
    )
    eligible = scored.where(F.col("n_words") >= min_words)
    ranked = _ranked(eligible, eligible.count() * percent // 100)
    return scored.join(ranked, F.col("key") == F.col("drawn"), "left").select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
