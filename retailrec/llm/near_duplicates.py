"""Group near-duplicate texts with BagMinHash signatures.

A text is a bag of five-word shingles, weighted by how often each occurs. Every
shingle owns a random process of points in time; a point belongs to one
signature position and to one level of weight, and counts only for texts that
hold the shingle often enough. Levels double in height and are drawn lazily, so
heavy shingles cost little more than light ones. The earliest point of each
position is the signature, and two texts agree on a position with a probability
equal to their weighted Jaccard similarity.

Signatures are cut into bands. Each text first meets the most central text that it
shares a band with; every such pair is checked on the full bags before it links.
Members of a band that this leaves in different groups then meet representatives
of the band, until every two texts of a band are connected, checked, or known to
differ in too many shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailrec.llm.components import connected_components
from retailrec.llm.pairs import alike_pairs, parity_bits, texts_of
from retailrec.llm.scratch import stored
from retailrec.llm.words import NON_ALNUM, Words, mix, row_hashes, spread, words_in

SHINGLE = 5
BANDS = 55
ROWS = 5
SIMILARITY = 0.8
DRAWN = 8  # representatives of a band in the first round
GROWTH = 256  # factor by which the representatives of a band grow from round to round
BLOCK = 1024  # members of a band that meet its representatives in one piece
GROUPS = 512  # hash groups of shingles, of which each text keeps the parity
PARITIES = [f"parity_{i}" for i in range(GROUPS // 64)]
_SET = ["content", "component", "size", *PARITIES]
_ROW_BITS = np.uint64(24)


def shingle_bags(words: Words, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all rows: (row, shingle hash, times), ordered by
    row and hash. A row with fewer words than a shingle has one of them all."""
    hashes = spread(words.hashes, shingle, mix)
    rows = words.rows()[: len(hashes)]
    inside = np.arange(len(hashes)) + shingle <= words.bounds[1:][rows]
    short = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    rows = np.concatenate([rows[inside], short]).astype(np.uint64)
    hashes = np.concatenate([hashes[inside], row_hashes(words)[short]])
    keys, times = np.unique((rows << (np.uint64(64) - _ROW_BITS)) | (hashes >> _ROW_BITS), return_counts=True)
    return (keys >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), keys << _ROW_BITS, times


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(rows: np.ndarray, shingles: np.ndarray, times: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signature of each row: the time of the earliest point per position."""
    signature = np.full((n_rows, size), np.inf)
    flat = signature.reshape(-1)
    levels = np.ceil(np.log2(times)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(rows)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    height = np.where(level == 0, 1, low)
    state = mix(shingles[owner], level.astype(np.uint64))
    row, weight = rows[owner], times[owner]
    clock = np.zeros(len(owner))
    latest = np.full(n_rows, np.inf)
    while len(row):
        state = mix(state, np.uint64(1))
        clock = clock - np.log(_uniform(state)) / height
        place = mix(state, np.uint64(2))
        counts = low + (_uniform(mix(state, np.uint64(3))) * height).astype(np.int64) < weight
        early = clock < latest[row]
        hit = counts & early
        np.minimum.at(flat, row[hit] * size + (place[hit] % np.uint64(size)).astype(np.int64), clock[hit])
        touched = np.unique(row)
        latest[touched] = signature[touched].max(axis=1)
        stay = clock < latest[row]
        state, row, weight, clock, low, height = (x[stay] for x in (state, row, weight, clock, low, height))
    return signature


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, words in words_in(batch.column("text"), NON_ALNUM, True):
            bags = shingle_bags(words)
            times = signatures(*bags, end - first, BANDS * ROWS).view(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), times.shape[:2]).copy()
            for i in range(ROWS):
                keys = mix(keys, times[:, :, i])
            empty = words.counts == 0
            rows, shingles, often = bags
            odd = often % 2 == 1
            parities = parity_bits(rows[odd], shingles[odd], end - first, GROUPS)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(first, end - first),
                    "text_key": batch.column("text_key").slice(first, end - first),
                    "content": pa.array(row_hashes(words).view(np.int64), mask=empty),
                    "size": pa.array(np.maximum(words.counts - SHINGLE + 1, 1).astype(np.int64)),
                    **dict(zip(PARITIES, parities)),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), BANDS).cast(
                        pa.list_(pa.int64())
                    ),
                }
            )


def _bags(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for first, end, words in words_in(column, NON_ALNUM, True):
        rows, shingles, times = shingle_bags(words)
        cuts = np.searchsorted(rows, np.arange(end - first + 1))
        yield from ((shingles[a:b], times[a:b]) for a, b in zip(cuts[:-1], cuts[1:]))


def _possible(members: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of ``members`` and ``others`` (columns as in ``_SET``) are in different
    groups, with sizes and parities that allow the similarity."""
    left, right = members[:, None, :], others[None, :, :]
    size, other = left[..., 2], right[..., 2]
    allowed = (1 - similarity) * (size + other) + 1e-6  # the small term keeps pairs that rounding would put beyond
    fits = (left[..., 1] != right[..., 1]) & (np.minimum(size, other) >= similarity * np.maximum(size, other))
    x, y = np.nonzero(fits)
    bits = np.bitwise_count((members[x, 3:] ^ others[y, 3:]).view(np.uint64)).sum(axis=1)
    keep = (1 + similarity) * bits <= allowed[x, y]
    return np.stack([members[x[keep], 0], others[y[keep], 0]])


def _meet(similarity: float):
    """Possible pairs of each piece of a band, whose members come before the
    representatives that they meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, members = None, []
        for batch in batches:
            band, block, other = (np.asarray(batch.column(c)) for c in ("band", "block", "other"))
            rows = np.stack([np.asarray(batch.column(c)) for c in _SET], axis=1)
            cuts = 1 + np.flatnonzero((np.diff(band) != 0) | (np.diff(block) != 0) | (np.diff(other) != 0))
            found = []
            for first, end in zip([0, *cuts], [*cuts, len(rows)]):
                if (band[first], block[first]) != piece:
                    piece, members = (band[first], block[first]), []
                if other[first]:
                    for part in range(first, end, BLOCK // 4):
                        some = rows[part : min(part + BLOCK // 4, end)]
                        found += [_possible(m, some, similarity) for m in members]
                else:
                    members.append(rows[first:end])
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pa.record_batch({"a": pa.array(np.maximum(a, b)), "b": pa.array(np.minimum(a, b))})

    return run


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs of contents whose full bags are similar enough."""

    def alike(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> bool:
        _, x, y = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
        common = np.minimum(left[1][x], right[1][y]).sum()
        return common >= similarity * (left[1].sum() + right[1].sum() - common)

    return alike_pairs(pairs, texts, _bags, alike)


def _central_partners(meetings: DataFrame) -> DataFrame:
    """One pair (a, b) for each content a: b is the most central text that it shares a
    band with. ``meetings`` has band, content and n, the band's members.

    A text is the more central, the more members its bands have: edited copies
    resemble their original more than each other. The most central text of all has no
    partner, so the pairs never form a circle.
    """
    weighted = meetings.withColumn("weight", F.sum("n").over(Window.partitionBy("content")))
    centres = weighted.groupBy("band").agg(F.max(F.struct("weight", "content")).alias("centre"))
    return (
        meetings.join(centres, "band")
        .where("content != centre.content")
        .groupBy(F.col("content").alias("a"))
        .agg(F.max("centre").alias("centre"))
        .select("a", F.col("centre.content").alias("b"))
    )


def _roots(links: DataFrame) -> DataFrame:
    """Where the links from each a to its only b end: (node, component). Every step
    doubles the way that a link goes."""
    ways = stored(links.select(F.col("a").alias("node"), F.col("b").alias("component")))
    while True:
        ahead = ways.select(F.col("node").alias("component"), F.col("component").alias("ahead"))
        if ways.join(ahead, "component", "left_semi").isEmpty():
            return ways
        ways = stored(
            ways.join(ahead, "component", "left").select("node", F.coalesce("ahead", "component").alias("component"))
        )


def _join_the_rest(members: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``groups`` (node, component) after every two ``members`` of a band are connected
    or checked. Members have band, content, size and parities; a text that is no node
    is its own component.

    Each round draws representatives of the bands, GROWTH times as many as the
    last, so that in the end whole bands meet. The draw depends on the text only, so
    bands with the same members share their representatives. A text that has met
    its band leaves it. Pairs whose lengths or parities rule out the similarity need
    no check.
    """
    drawn = DRAWN
    while True:
        placed = members.join(groups.withColumnRenamed("node", "content"), "content", "left").withColumn(
            "component", F.coalesce("component", "content")
        )
        split = placed.groupBy("band").agg(
            F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        apart = stored(placed.join(split.where("low != high").select("band", "n"), "band"))
        chosen = F.pmod(F.xxhash64("content"), F.lit(1 << 31)) * F.col("n") < drawn << 31
        blocks = F.ceil(F.col("n") / BLOCK)
        every = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
        pieces = apart.select("band", F.pmod(F.xxhash64("content"), blocks).alias("block"), F.lit(0).alias("other"), *_SET)
        pieces = pieces.unionByName(
            apart.where(chosen).select("band", every.alias("block"), F.lit(1).alias("other"), *_SET)
        )
        met = pieces.repartition("band", "block").sortWithinPartitions("band", "block", "other")
        pairs = stored(met.mapInArrow(_meet(similarity), "a long, b long").distinct())
        if not pairs.isEmpty():
            links = _similar(pairs, texts, similarity)
            if not links.isEmpty():
                groups = _connected(groups, links)
        members = apart.where(~chosen).select(*members.columns)
        if members.isEmpty():
            return groups
        drawn *= GROWTH


def _connected(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after ``links`` (a, b) between their members or other contents."""
    named = links
    for end in ("a", "b"):
        found = groups.select(F.col("node").alias(end), F.col("component").alias("of"))
        named = named.join(found, end, "left").withColumn(end, F.coalesce("of", end)).drop("of")
    merged = stored(connected_components(named).withColumnRenamed("component", "merged"))
    moved = groups.join(merged.withColumnRenamed("node", "component"), "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    # Components are named after one of their texts, which may be no node yet.
    names = merged.select("node", F.col("merged").alias("component")).join(groups, "node", "left_anti")
    return stored(moved.unionByName(names))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near duplicates of each document: doc_id, class_id, class_size.

    Two texts are linked if the weighted Jaccard similarity of their bags of
    five-word shingles (digits, letters and non-ASCII characters, A-Z in lower
    case) is ``similarity`` or more; a class is everything connected by links,
    named after its smallest doc_id. Texts with equal words share a class
    whatever their number and count once in all comparisons.

    Every two texts that share a band end up connected or checked: the most
    promising partner first, then others that would join two classes. A pair at
    exactly 0.8 shares no band in about 3 of 10 billion cases.

    Null texts and texts without words are alone in their class, with their own
    doc_id. Rows without an id are compared like all others; a class without any
    id has a null class_id. Repeated rows are copies. An empty table gives an
    empty result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    parities = "".join(f"{name} long, " for name in PARITIES)
    signed = stored(
        docs.mapInArrow(
            _band_keys, f"doc_id long, text_key long, content long, size long, {parities}bands array<long>"
        )
    )
    first = F.min(F.struct("doc_id", "text_key", "size", *PARITIES, "bands")).alias("row")
    distinct = stored(signed.where("content is not null").groupBy("content").agg(first).select("content", "row.*"))
    entries = distinct.select("content", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    meetings = stored(entries.join(shared, "band"))
    partners = stored(_central_partners(meetings))
    near = stored(distinct.drop("bands").join(meetings, "content", "left_semi"))
    texts = texts_of(near, docs)
    groups = _roots(_similar(partners, texts, similarity))
    members = meetings.select("band", "content").join(near.select("content", "size", *PARITIES), "content")
    groups = _join_the_rest(members, groups, texts, similarity)
    classed = stored(
        signed.join(groups, F.col("content") == F.col("node"), "left").select(
            "doc_id", F.coalesce("component", "content").alias("component")
        )
    )
    names = classed.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size")
    )
    return classed.join(names, "component", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size")
    )
