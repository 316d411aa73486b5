"""Remove long word sequences that repeat anywhere in a corpus.

The windows of 35 words are the edges of a De Bruijn graph over the corpus.
Instead of one row per edge, neighbouring edges that share their anchor (the
8-word gram with the smallest hash inside the window) form one piece of a
path. Equal windows always have equal anchors, so:

1. a piece whose anchor occurs once in the corpus holds no repeated edge;
2. pieces with equal content, joined on anchor and content, are a path without
   branches: all their edges repeat, and they stay compact;
3. only where different pieces share an anchor (the graph branches there) are
   the edges of one copy of each piece compared one by one.

Source coordinates (document, word position) lead back to the texts, where the
covered words are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailrec.llm.scratch import stored
from retailrec.llm.words import Words, mix, row_hashes, spread, words_in

WINDOW = 35
ANCHOR = 8
_INDEX_BITS = np.uint64(30)
_LENGTH_BITS = 8  # a piece spans at most window - anchor + 1 edges


def _edges(words: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Pieces of neighbouring edges with one anchor: (row, first word in the
    row, edges in the piece, anchor hash, edge hashes of all positions,
    position of the piece's first edge)."""
    hashes = words.hashes
    grams = spread(hashes, anchor, mix)
    edges = spread(hashes, window, mix)
    low = (np.uint64(1) << _INDEX_BITS) - np.uint64(1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    at = (spread(ranked, window - anchor + 1, np.minimum) & low).astype(np.int64)
    rows = words.rows()[: len(at)]
    inside = np.arange(len(at)) + window <= words.bounds[1:][rows]
    starts = np.flatnonzero(inside)
    if not len(starts):
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64), edges, none
    at, rows = at[starts], rows[starts]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (rows[1:] != rows[:-1])]))
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    return rows[first], begin - words.bounds[rows[first]], count, grams[at[first]], edges, begin


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def find_pieces(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words in words_in(batch.column("text")):
                rows, place, count, anchors, edges, begin = _edges(words, window, anchor)
                content = mix(mix(edges[begin], edges[begin + count - 1]), count.astype(np.uint64))
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(rows + first)),
                        "text_key": _signed(row_hashes(words)[rows] >> np.uint64(32)).cast(pa.int32(), safe=False),
                        "piece": pa.array((place << _LENGTH_BITS) | count),
                        "anchor": _signed(anchors),
                        "content": _signed(content),
                    }
                )

    return run


def expand_pieces(window: int, anchor: int):
    """Edge hashes of the wanted pieces of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("pieces").to_pylist()
            keys = np.asarray(batch.column("wanted_key"))
            for first, end, words in words_in(batch.column("text")):
                edges = spread(words.hashes, window, mix)
                found = (row_hashes(words) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                for row in range(first, end):
                    if keys[row] != found[row - first]:
                        continue
                    pieces = np.array([(p["piece"], p["copies"]) for p in wanted[row]], dtype=np.int64)
                    count = pieces[:, 0] & ((1 << _LENGTH_BITS) - 1)
                    place = np.repeat(pieces[:, 0] >> _LENGTH_BITS, count)
                    place += np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count)
                    yield pa.record_batch(
                        {
                            "edge": _signed(edges[place + words.bounds[row - first]]),
                            "copies": pa.array(np.repeat(pieces[:, 1], count)),
                            "doc_id": pa.array([batch.column("doc_id")[row].as_py()] * len(place), pa.int64()),
                            "text_key": pa.array(np.full(len(place), keys[row], dtype=np.int32)),
                            "piece": pa.array((place << _LENGTH_BITS) | 1),
                        }
                    )

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Source coordinates of all repeated edges: (doc_id, text_key, piece), a
    piece being first word * 256 + number of edges."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(
        texts.mapInArrow(
            find_pieces(window, anchor), "doc_id long, text_key int, piece long, anchor long, content long"
        )
    )
    shared = stored(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    pieces = stored(pieces.join(shared, "anchor", "left_semi"))

    # Paths without branches: one row per distinct content, with one of its places.
    paths = stored(
        pieces.groupBy("anchor", "content").agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("doc_id").alias("doc_id"),
            F.first("text_key").alias("text_key"),
            F.first("piece").alias("piece"),
        )
    )
    whole = pieces.join(paths.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")

    # Branches: anchors with several contents.
    branching = paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = stored(
        paths.join(branching, "anchor", "left_semi")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("piece", F.least("copies", F.lit(2)).alias("copies"))).alias("pieces"))
    ).select(F.col("doc_id").alias("wanted_id"), F.col("text_key").alias("wanted_key"), "pieces")
    edges = stored(
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")))
        .select("doc_id", "text", "wanted_key", "pieces")
        .mapInArrow(expand_pieces(window, anchor), "edge long, copies long, doc_id long, text_key int, piece long")
    )
    repeated = edges.groupBy("edge").agg(F.sum("copies").alias("n")).where("n > 1").select("edge")
    single = edges.where("copies = 1").join(repeated, "edge", "left_semi")
    return whole.select("doc_id", "text_key", "piece").unionByName(single.select("doc_id", "text_key", "piece"))


def cut_spans(window: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, keys = batch.column("pieces"), batch.column("span_key")
            out = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept": []}
            for first, end, words in words_in(batch.column("text")):
                found = (row_hashes(words) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                for row in range(first, end):
                    low, high = words.bounds[row - first : row - first + 2]
                    keep = np.ones(high - low, dtype=bool)
                    for key, pieces in zip(keys[row].as_py() or (), spans[row].as_py() or ()):
                        if key != found[row - first]:
                            continue
                        pieces = np.array(pieces, dtype=np.int64)
                        place = pieces >> _LENGTH_BITS
                        step = np.zeros(high - low + 1, dtype=np.int64)
                        np.add.at(step, place, 1)
                        np.add.at(step, place + (pieces & ((1 << _LENGTH_BITS) - 1)) + window - 1, -1)
                        keep = np.cumsum(step[:-1]) == 0
                    data = words.data[words.starts[low] : words.ends[high - 1]].tobytes() if high > low else b""
                    tokens = data.split()
                    kept = b" ".join(t for t, k in zip(tokens, keep) if k) if not keep.all() else b" ".join(tokens)
                    out["n_words"].append(int(high - low))
                    out["n_removed"].append(int((~keep).sum()))
                    out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                    out["kept"].append(kept.decode() if with_text else None)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array(out["n_words"], pa.int64()),
                    "n_removed": pa.array(out["n_removed"], pa.int64()),
                    "kept_sha256": pa.array(out["kept_sha256"], pa.string()),
                    "kept": pa.array(out["kept"], pa.string()),
                }
            )

    return run


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, with_text: bool = True
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also
    starts anywhere else, in the same document or in another.

    Words are runs without ASCII white space, unchanged. Windows are judged on
    the input, so all copies of a repeated passage go. Returns doc_id, n_words,
    n_removed, kept_sha256 and, if ``with_text``, kept: the other words joined
    by one space. Null texts have no words and keep the empty text; texts
    shorter than a window stay whole. Repeated rows are copies of each other
    like any other two documents. An empty table gives an empty result; other
    columns are ignored. ``window`` - ``anchor`` must stay below 255.
    """
    spans = stored(
        repeated_spans(docs, window, anchor)
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set("piece")).alias("pieces"))
        .groupBy(F.col("doc_id").alias("span_id"))
        .agg(F.collect_list("text_key").alias("span_key"), F.collect_list("pieces").alias("pieces"))
    )
    result = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(spans, F.col("doc_id").eqNullSafe(F.col("span_id")), "left")
        .select("doc_id", "text", "span_key", "pieces")
        .mapInArrow(
            cut_spans(window, with_text),
            "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string",
        )
    )
    return result if with_text else result.drop("kept")
