"""Link documents whose sets of word n-grams are nearly equal.

Every set is ordered from rare to frequent n-grams. Two sets that are similar
enough share an n-gram in the first few places, the prefix, so documents only meet
there. Three filters then rule pairs out without reading the texts: their lengths;
how many prefix n-grams they share and where the last one stands, which bounds what
can follow; and in how many hash groups one set has an odd and the other an even
number of n-grams. What is left is compared in full, once per pair.

A family of copies would give pairs in the square of its size. So every document
first meets one partner per n-gram, the one with the fewest rarer n-grams before
it, which for edited copies is their original. After that only documents of
different components that still share a prefix n-gram have to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailrec.llm.components import connected_components
from retailrec.llm.pairs import alike_pairs, different_bits, parity_bits, texts_of
from retailrec.llm.scratch import stored
from retailrec.llm.words import Words, mix, row_hashes, spread, words_in

SHINGLE = 3
PERCENT = 90
RANGE_BITS = 22  # counters of n-gram frequencies that a task holds at once, as a power of two
SLOT_BITS = 24  # size of the table of frequencies that all tasks get; it decides the order only
FREQUENT = 8  # n-grams below this count are equally rare
ENOUGH = 16  # occurrences of an n-gram that a slice of texts reports at most
GROUPS = 128  # hash groups of the last filter, one bit each
PARITIES = ["parity_low", "parity_high"]  # those bits
FINE_GROUPS = 512  # the same for large sets, which differ in most of the groups above
FINE_PARITIES = [f"fine_{i}" for i in range(FINE_GROUPS // 64)]
LARGE = 400  # n-grams from which a set is large


def _shingles(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles as (row, hash), repeats included; a row with fewer words
    than a shingle has one of them all."""
    hashes = spread(words.hashes, shingle, mix)
    rows = words.rows()[: len(hashes)]
    inside = np.arange(len(hashes)) + shingle <= words.bounds[1:][rows]
    short = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
    return np.concatenate([rows[inside], short]), np.concatenate([hashes[inside], row_hashes(words)[short]])


def _by_range(shingle: int, range_bits: int):
    """Counter numbers of all shingles, packed by range. Of a shingle that fills
    a slice of texts, ENOUGH are sent: more would not change its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in words_in(batch.column("text"), fold_case=True):
                found = np.sort(_shingles(words, shingle)[1] >> np.uint64(64 - RANGE_BITS - range_bits))
                new = np.ones(len(found), dtype=bool)
                new[ENOUGH:] = found[ENOUGH:] != found[:-ENOUGH]
                found = found[new]
                ranges, cuts = np.unique(found >> np.uint64(RANGE_BITS), return_index=True)
                numbers = (found & np.uint64((1 << RANGE_BITS) - 1)).astype(np.int32)
                ends = (np.append(cuts, len(found)) * numbers.itemsize).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer(ends), pa.py_buffer(numbers)])
                yield pa.record_batch({"range": pa.array(ranges.astype(np.int64)), "numbers": packed})

    return run


def _levels(range_bits: int):
    """Count the shingles of one range after the other: the powers of two that
    the largest counter of each slot reaches."""

    def packed(number: int, counts: np.ndarray) -> pa.RecordBatch:
        most = counts.reshape(1 << (SLOT_BITS - range_bits), -1).max(axis=1)
        levels = np.where(most < FREQUENT, 0, np.log2(np.maximum(most, 1))).astype(np.uint8)
        return pa.record_batch({"range": pa.array([number]), "levels": pa.array([levels.tobytes()], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, None
        for batch in batches:
            for number, numbers in zip(batch.column("range").to_pylist(), batch.column("numbers")):
                if number != current:
                    if current is not None:
                        yield packed(current, counts)
                    current, counts = number, np.zeros(1 << RANGE_BITS, dtype=np.int32)
                np.add.at(counts, np.frombuffer(numbers.as_buffer(), dtype=np.int32), 1)
        if current is not None:
            yield packed(current, counts)

    return run


def shingle_levels(texts: DataFrame, shingle: int = SHINGLE) -> np.ndarray:
    """How frequent the shingles of each slot are in all texts, as powers of two.

    There are about as many counters as shingles, spread over tasks by ranges of
    hashes, so a passage that few texts share stands out in a large corpus too.
    What reaches the driver is one byte per slot, whatever the corpus."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = max((size // 4).bit_length(), SLOT_BITS) - RANGE_BITS
    found = texts.select("text").mapInArrow(_by_range(shingle, range_bits), "range long, numbers binary")
    counted = (
        found.repartition("range").sortWithinPartitions("range").mapInArrow(_levels(range_bits), "range long, levels binary")
    )
    width = 1 << (SLOT_BITS - range_bits)
    levels = np.zeros(1 << SLOT_BITS, dtype=np.uint8)
    for row in counted.collect():
        levels[row["range"] * width : (row["range"] + 1) * width] = np.frombuffer(row["levels"], dtype=np.uint8)
    return levels


def _sets(words: Words, shingle: int, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, rare ones first: (hashes, rows, cuts
    between the rows). Without ``levels`` they are ordered by hash alone."""
    rows, hashes = _shingles(words, shingle)
    keys = [hashes, rows] if levels is None else [hashes, levels[hashes >> np.uint64(64 - SLOT_BITS)], rows]
    order = np.lexsort(keys)
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, rows, np.searchsorted(rows, np.arange(len(words.counts) + 1))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _prefixes(shingle: int, percent: int, frequencies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = frequencies.value
        for batch in batches:
            for first, end, words in words_in(batch.column("text"), fold_case=True):
                hashes, rows, cuts = _sets(words, shingle, levels)
                size = np.diff(cuts)
                prefix = np.where(size > 0, size - -(-size * percent // 100) + 1, 0)
                place = np.arange(len(rows)) - cuts[rows]
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
                content = mix(sums[cuts[1:]] - sums[cuts[:-1]], size.astype(np.uint64))
                large = size[rows] >= LARGE
                fine = parity_bits(rows[large], hashes[large], len(size), FINE_GROUPS)
                part = slice(first, end)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id")[part],
                        "text_key": batch.column("text_key")[part],
                        "content": pa.array(_signed(content), mask=size == 0),
                        "size": pa.array(size),
                        **dict(zip(PARITIES, parity_bits(rows, hashes, len(size), GROUPS))),
                        **dict(zip(FINE_PARITIES, fine)),
                        "prefix": pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)),
                            pa.array(_signed(hashes[place < prefix[rows]])),
                        ),
                    }
                )

    return run


def _describe(shingle: int):
    def run(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, words in words_in(column, fold_case=True):
            hashes, _, cuts = _sets(words, shingle)
            yield from (hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:]))

    return run


def _alike(percent: int):
    def run(left: np.ndarray, right: np.ndarray) -> bool:
        common = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * common >= percent * (len(left) + len(right) - common)

    return run


def _possible(percent: int) -> Column:
    """Whether the sizes and the hash groups of two sets allow the similarity."""
    size, other = F.col("size"), F.col("other_size")
    lengths = 100 * F.least(size, other) >= percent * F.greatest(size, other)
    # An n-gram that only one of the sets has changes the parity of its group.
    return lengths & ((100 + percent) * different_bits(PARITIES) <= (100 - percent) * (size + other))


def _possible_if_large(percent: int) -> Column:
    """The same by the finer groups, which only large sets have."""
    size, other = F.col("size"), F.col("other_size")
    near = (100 + percent) * different_bits(FINE_PARITIES) <= (100 - percent) * (size + other)
    return (F.least(size, other) < LARGE) | near


def _with_centres(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of a member (a) and the centre (b) of one of its n-grams, with the
    number of n-grams that brought them together."""
    overlap = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    near = (100 + percent) * overlap >= percent * (F.col("size") + F.col("other_size"))
    met = shared.where(F.col("content") != F.col("other")).where(near & _possible(percent))
    return met.groupBy(F.col("content").alias("a"), F.col("other").alias("b")).agg(F.count(F.lit(1)).alias("shared"))


def _once(pairs: DataFrame) -> DataFrame:
    """Each pair in one direction only."""
    return (
        pairs.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .agg(F.min(F.struct("b", "a")).alias("pair"))
        .select("pair.a", "pair.b")
    )


def _as_other(members: DataFrame, *columns: str) -> DataFrame:
    """The same members as the other side of a pair."""
    renamed = {"content": "other", **{c: f"other_{c}" for c in columns}}
    return members.select("shingle", *(F.col(c).alias(name) for c, name in renamed.items()))


def _still_apart(shared: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be similar enough.

    Most members of an n-gram are in its centre's component, so only the others
    look for partners. Every pair meets once for each prefix n-gram it shares.
    Where the last of them stands bounds the overlap: those shared so far, and at
    most everything behind it in the shorter rest.
    """
    placed = (
        shared.join(components, F.col("content") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "content"))
        .drop("node")
    )
    centre = components.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    placed = stored(
        placed.join(centre, F.col("other") == F.col("centre"), "left")
        .withColumn("outside", F.col("component") != F.coalesce("main", "other"))
        .select("shingle", "content", "size", *PARITIES, "place", "component", "outside")
    )
    columns = ["size", *PARITIES, *FINE_PARITIES, "place", "component", "outside"]
    split = placed.where("outside").select("shingle").distinct()
    placed = stored(placed.join(split, "shingle").join(sets.select("content", *FINE_PARITIES), "content"))
    # Wherever a shared n-gram stands, no more can be shared than what fits before and from there on.
    before = F.least("place", "other_place")
    rest = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    met = (
        placed.where("outside")
        .join(_as_other(placed, *columns), "shingle")
        .where("component != other_component and (content > other or not other_outside)")
        .where(_possible(percent) & _possible_if_large(percent))
        .where((100 + percent) * (before + rest) >= percent * (F.col("size") + F.col("other_size")))
    )
    behind = F.least(F.min(F.col("size") - F.col("place")), F.min(F.col("other_size") - F.col("other_place"))) - 1
    return (
        met.groupBy(F.greatest("content", "other").alias("a"), F.least("content", "other").alias("b"))
        .agg((F.count(F.lit(1)) + behind).alias("overlap"), F.first(F.col("size") + F.col("other_size")).alias("both"))
        .where((100 + percent) * F.col("overlap") >= percent * F.col("both"))
        .select("a", "b")
    )


def _ends(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """A row of ``sets`` for every content in ``pairs``."""
    ends = pairs.select(F.col("a").alias("content")).unionByName(pairs.select(F.col("b").alias("content"))).distinct()
    return sets.select("content", "doc_id", "text_key").join(ends, "content")


def similar_components(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """Components of documents linked by similar n-gram sets: doc_id,
    n_shingles, component_id.

    Two documents link when the Jaccard similarity of their sets of
    ``shingle``-word n-grams is at least ``percent`` per cent (words are split at
    white space, A-Z in lower case). component_id is the smallest doc_id that
    links lead to. No link is lost, except by a collision of 64-bit hashes.

    Null texts and texts without words have an empty set and stay alone. A text
    with fewer words than a shingle is one shingle. Equal sets count once in all
    comparisons. Rows without an id take part; component_id is null if no row of
    the component has an id. Repeated rows each give a row, other columns are
    ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, shingle))
    signed = stored(
        docs.mapInArrow(
            _prefixes(shingle, percent, frequencies),
            "doc_id long, text_key long, content long, size long, "
            + "".join(f"{name} long, " for name in PARITIES + FINE_PARITIES)
            + "prefix array<long>",
        )
    )
    sets = stored(signed.where("content is not null").dropDuplicates(["content"]))
    # Most prefix n-grams belong to one set only; these narrow rows sort them out.
    entries = sets.select("content", F.posexplode("prefix").alias("place", "shingle"))
    repeated = entries.groupBy("shingle").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    entries = entries.join(repeated.where("low != high").select("shingle"), "shingle")
    entries = stored(entries.join(sets.select("content", "size", *PARITIES), "content"))
    centres = (
        entries.groupBy("shingle")
        .agg(F.min(F.struct("place", "content", "size", *PARITIES)).alias("first"))
        .select("shingle", "first.*")
    )
    shared = stored(entries.join(_as_other(centres, "size", *PARITIES, "place"), "shingle"))
    best = (
        _with_centres(shared, percent)
        .groupBy("a")
        .agg(F.max(F.struct("shared", "b")).alias("best"))
        .select("a", F.col("best.b").alias("b"))
    )
    best = stored(_once(best))
    describe, alike = _describe(shingle), _alike(percent)
    links = alike_pairs(best, texts_of(_ends(best, sets), docs), describe, alike)
    rest = _still_apart(shared, connected_components(links), sets, percent)
    tried = best.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    same = (F.least("a", "b") == F.col("low")) & (F.greatest("a", "b") == F.col("high"))
    rest = stored(rest.join(tried, same, "left_anti"))
    if not rest.isEmpty():
        links = links.unionByName(alike_pairs(rest, texts_of(_ends(rest, sets), docs), describe, alike))
    components = connected_components(links)
    classed = stored(
        signed.join(components, F.col("content") == F.col("node"), "left").select(
            "doc_id", "size", F.coalesce("component", "content").alias("component")
        )
    )
    names = classed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return classed.join(names, "component", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
