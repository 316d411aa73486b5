"""Find passages that repeat themselves back to back, such as loops in generated text.

A run is a stretch of words that equals itself shifted by a period. Periods are
searched octave by octave (1, 2-3, 4-7, ...). Each octave cuts the text into
overlapping tiles whose size follows the period, with boundaries so close that
every run crosses one. A tile is solved on its own: where the words behind a
boundary occur again one period later, the Z-function of the tile at that
boundary, forwards and backwards, tells how far both copies agree. What a tile
edge cuts off is stitched afterwards, per document and period, in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailrec.llm.scratch import stored
from retailrec.llm.words import Words, mix, spread, words_in

MIN_LENGTH = 12
TILE = 1 << 18  # words; tiles of long periods are larger
RUNS = "array<struct<start: long, length: long, period: long>>"
_FRAGMENT = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def z_values(words: np.ndarray, at: np.ndarray, shift: np.ndarray, most: int) -> np.ndarray:
    """Z-function of ``words`` from each position ``at``, at offset ``shift``:
    for how many words both sides agree, up to ``most``. Hashes of 1, 2, 4, ...
    words are compared from long to short, for all positions at once."""
    levels = [words]
    while 2 << (len(levels) - 1) <= min(most, len(words)):
        half = 1 << (len(levels) - 1)
        levels.append(mix(levels[-1][:-half], levels[-1][half:]))
    same = np.zeros(len(at), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        hashes = levels[level]
        left, right = at + same, at + shift + same
        fits = right < len(hashes)
        equal = hashes[np.where(fits, left, 0)] == hashes[np.where(fits, right, 0)]
        same += (fits & equal).astype(np.int64) << level
    return np.minimum(same, most)


def _solve(words: np.ndarray, first: int, end: int, low: int, high: int, step: int) -> tuple[np.ndarray, ...]:
    """Stretches of a tile that equal the words one period later, for periods
    from ``low`` to below ``high``: (period, start, end, cut off by the tile)."""
    grams = spread(words, step, mix)
    bounds = np.arange(first, min(end, len(grams)), step)
    later = np.zeros(max(len(grams), end + high) + 1, dtype=np.uint64)
    later[: len(grams)] = grams
    windows = np.lib.stride_tricks.sliding_window_view(later[low:], high - low)
    which, period = np.nonzero(windows[bounds] == grams[bounds][:, None])
    order = np.lexsort((which, period))
    which, period = which[order], period[order] + low
    opens = np.ones(len(which), dtype=bool)
    opens[1:] = (period[1:] != period[:-1]) | (which[1:] != which[:-1] + 1)
    heads = np.flatnonzero(opens)
    tails = np.append(heads[1:], len(which))[: len(heads)] - 1
    period, begin, finish = period[heads], bounds[which[heads]], bounds[which[tails]] + step
    if not len(heads):
        return period, begin, finish, opens
    after = z_values(words, finish, period, step)
    before = z_values(words[::-1], len(words) - begin - period, period, step)
    return period, begin - before, finish + after, (before == step) | (after == step)


def fragments(words: Words, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, ...]:
    """Pieces of runs of all rows: (row, period, start, end); word i of the row
    equals word i + period for all i from start to below end."""
    rows = words.rows()
    place = np.arange(len(rows)) - words.bounds[rows]
    hashes = mix(words.hashes, rows.astype(np.uint64))  # words of different rows never match
    found = []
    low = 1
    while True:
        keep = words.counts[rows] >= max(2 * low, min_length)
        if not keep.any():
            break
        if not keep.all():
            rows, place, hashes = rows[keep], place[keep], hashes[keep]
        high = 2 * low
        # Words that agree with their copy in the shortest run of this octave.
        least = low if 2 * low >= min_length else min(max(q, min_length - q) for q in range(low, high))
        step = max(least // 2, 1)
        core = -(-max(TILE, 2 * high) // step) * step
        for first in range(0, len(hashes), core):
            start = max(first - step, 0)
            tile = hashes[start : first + core + high + 2 * step]
            period, begin, end, cut = _solve(tile, first - start, first - start + core, low, high, step)
            keep = cut | (end - begin >= np.maximum(period, min_length - period))
            period, begin, end = period[keep], begin[keep], end[keep]
            at = begin + start
            found.append((rows[at], period, place[at], place[at] + end - begin))
        low = high
    if not found:
        return (np.empty(0, dtype=np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*found))


def _find(min_length: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, end, words in words_in(texts):
                row, period, begin, finish = fragments(words, min_length)
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], np.arange(end - first + 1)).astype(np.int32)
                values = [pa.array(column[order]) for column in (period, begin, finish)]
                plain = np.diff(cuts) == 0
                part = texts.slice(first, end - first)
                kept = [" ".join(_split(t.as_py())) if p else None for t, p in zip(part, plain)]
                yield pa.record_batch(
                    {
                        "key": batch.column("key").slice(first, end - first),
                        "doc_id": batch.column("doc_id").slice(first, end - first),
                        "n_words": pa.array(words.counts.astype(np.int64)),
                        "fragments": pa.ListArray.from_arrays(
                            pa.array(cuts), pa.StructArray.from_arrays(values, fields=list(_FRAGMENT))
                        ),
                        "text": pa.array([None if p else t.as_py() for t, p in zip(part, plain)], pa.string()),
                        "collapsed": pa.array(kept if with_text else [None] * len(kept), pa.string()),
                        "collapsed_sha256": pa.array([_digest(k) for k in kept], pa.string()),
                    }
                )

    return run


def _split(text: str | None) -> list[str]:
    """Words between blanks, tabs and line ends; other white space is part of a word."""
    return [w.decode() for w in (text or "").encode().split()]


def _digest(text: str | None) -> str | None:
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


def _collapse(with_text: bool):
    """Keep the first period of every run and drop its repetitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                words = _split(text.as_py())
                change = np.zeros(len(words) + 1, dtype=np.int64)
                if runs.is_valid and len(runs.values):
                    start, length, period = (np.asarray(runs.values.field(f)) for f in ("start", "length", "period"))
                    np.add.at(change, start + period, 1)
                    np.add.at(change, start + length, -1)
                drop = np.cumsum(change[:-1]) > 0
                kept.append(" ".join([w for w, d in zip(words, drop.tolist()) if not d]))
            out = batch.select(["doc_id", "n_words", "runs"])
            out = out.append_column("collapsed", pa.array(kept if with_text else [None] * len(kept), pa.string()))
            yield out.append_column("collapsed_sha256", pa.array([_digest(k) for k in kept], pa.string()))

    return run


def _stitched(pieces: DataFrame, min_length: int) -> DataFrame:
    """Runs per text from the pieces of all tiles: (key, runs). Pieces of one
    period that touch are one stretch; of equal stretches the smallest period
    counts, since the others are its multiples."""
    order = Window.partitionBy("key", "period").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reach, 0).otherwise(1)
    stretches = (
        pieces.withColumn("opens", opens)
        .withColumn("stretch", F.sum("opens").over(order))
        .groupBy("key", "period", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("key", "period", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(min_length), 2 * F.col("period")))
    )
    return (
        stretches.groupBy("key", "start", "length")
        .agg(F.min("period").alias("period"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("found"))
        .select(
            F.col("key").alias("run_key"),
            F.transform("found", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(RUNS).alias("runs"),
        )
    )


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, with_text: bool = True) -> DataFrame:
    """Runs of every text and the text without their repetitions.

    Returns doc_id, n_words, runs (start, length and period in words, ordered by
    start and period), collapsed (the kept words joined by one blank; null
    unless ``with_text``) and collapsed_sha256. A run has ``min_length`` words or
    more, holds its smallest period at least twice and can't be extended; of
    each run only the first period is kept.

    Words are compared by 64-bit hashes. Null and empty texts have no words and
    no runs. Repeated rows and rows without an id each give their own row. Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    found = stored(
        rows.mapInArrow(
            _find(min_length, with_text),
            "key long, doc_id long, n_words long, fragments array<struct<period: long, start: long, end: long>>, "
            "text string, collapsed string, collapsed_sha256 string",
        )
    )
    looping = found.where(F.size("fragments") > 0)
    runs = _stitched(looping.select("key", F.inline("fragments")), min_length)
    collapsed = (
        looping.select("key", "doc_id", "n_words", "text")
        .join(runs, F.col("key") == F.col("run_key"), "left")
        .select("doc_id", "n_words", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
        .mapInArrow(
            _collapse(with_text),
            f"doc_id long, n_words long, runs {RUNS}, collapsed string, collapsed_sha256 string",
        )
    )
    plain = found.where(F.size("fragments") == 0).select(
        "doc_id", "n_words", F.array().cast(RUNS).alias("runs"), "collapsed", "collapsed_sha256"
    )
    return plain.unionByName(collapsed)
