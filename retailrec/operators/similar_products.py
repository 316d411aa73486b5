"""Most similar products of every customer profile, without a table of pairs.

Products with the same tags are equally similar to a profile, so they are scored
together. Profiles are cut into groups. Every group gets the whole catalogue streamed
past it in order of SKU and handle and keeps the best products per profile seen so
far. So a task holds one group and one batch, whatever the sizes of both tables, and
only finished lists leave it. Lists of a few recommendations are picked there too.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailrec.functions.ranking import rank_within

PROFILES = 2048  # customer profiles in a group, about
TAGS = 512  # tags of products looked up at a time
ROWS = 32768  # rows of finished lists that leave at a time

# The functions below travel to the executors by value, which need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the number of values per row; a null has none."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), sizes


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size says."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class _Group:
    """Profiles of one group and their best products so far."""

    def __init__(self, rows: pa.RecordBatch, n: int, digits: int, k: int | None):
        self.rows, self.n, self.scale, self.k = rows, n, 10.0**digits, k
        tags, sizes = _flat(rows.column("tags"))
        counts = _flat(rows.column("counts"))[0].astype(np.float64)
        self.tags = np.unique(tags)
        # One row per tag and a last one of zeros for tags that no profile has.
        self.weights = np.zeros((len(self.tags) + 1, len(sizes)))
        self.weights[np.searchsorted(self.tags, tags), np.repeat(np.arange(len(sizes)), sizes)] = counts
        self.norms = np.sqrt((self.weights**2).sum(axis=0))
        self.main = None
        if rows.column("main_tags").null_count < len(sizes):
            tags, main = _flat(rows.column("main_tags"))
            self.main = np.zeros(self.weights.shape, dtype=bool)
            self.main[np.searchsorted(self.tags, tags), np.repeat(np.arange(len(main)), main)] = True
        # Per find: the profile, the place on the shelf, the key it is ranked by and the similarity.
        self.finds = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0), np.empty(0))]
        self.new = self.on_shelf = 0
        self.shelf: list[pa.ListArray] = []
        self.floor = np.full(len(sizes), -np.inf)

    def meet(self, rows: pa.RecordBatch) -> None:
        sizes = _flat(rows.column("tags"))[1]
        part = np.cumsum(sizes + 1) // TAGS
        cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            self._score(rows.slice(start, end - start))

    def _score(self, rows: pa.RecordBatch) -> None:
        tags, sizes = _flat(rows.column("tags"))
        at = np.minimum(np.searchsorted(self.tags, tags), len(self.tags) - 1)
        known = np.where(self.tags[at] == tags, at, len(self.tags))
        # Each row starts with the row of zeros, so that none is empty.
        ends = np.cumsum(sizes + 1)
        starts = ends - sizes - 1
        chosen = np.full(ends[-1], len(self.tags))
        inside = np.ones(len(chosen), dtype=bool)
        inside[starts] = False
        chosen[inside] = known
        dots = np.add.reduceat(self.weights[chosen], starts, axis=0)
        cosine = dots / self.norms / np.sqrt(np.maximum(sizes, 1))[:, None]
        keys = np.rint(cosine * self.scale)
        if self.main is not None:
            keys[~np.logical_or.reduceat(self.main[chosen], starts, axis=0)] = -1
        # Products come in order of SKU and handle, so a later one must be better to get in.
        item, owner = np.nonzero(keys > self.floor)
        found = (owner.astype(np.int32), (item + self.on_shelf).astype(np.int32), keys[item, owner], cosine[item, owner])
        self.finds.append(found)
        self.shelf.append(rows.column("products"))
        self.on_shelf += len(rows)
        self.new += len(item)
        if self.new > len(self.floor) * self.n // 2:
            self._trim()

    def _trim(self) -> None:
        """Keep the n best finds of each profile, and their products."""
        owner, item, key, score = (np.concatenate(column) for column in zip(*self.finds))
        order = np.lexsort((-key, owner))
        first = np.searchsorted(owner[order], np.arange(len(self.floor)))
        place = np.arange(len(order)) - first[owner[order]]
        last = order[place == self.n - 1]
        self.floor[owner[last]] = key[last]
        order = order[place < self.n]
        used, item = np.unique(item[order], return_inverse=True)
        self.shelf = [pa.concat_arrays(self.shelf).take(pa.array(used))]
        self.finds = [(owner[order], item.astype(np.int32), key[order], score[order])]
        self.new, self.on_shelf = 0, len(used)

    def lists(self) -> Iterator[pa.RecordBatch]:
        if not self.shelf:
            return
        self._trim()
        owner, item, key, score = self.finds[0]
        products = self.shelf[0].flatten()
        places, skus, marks = (products.field(c).to_numpy(zero_copy_only=False) for c in ("place", "sku", "marked"))
        sizes = _flat(self.shelf[0])[1]
        starts = np.cumsum(sizes) - sizes
        bought, n_bought = _flat(self.rows.column("bought"))
        bought = np.split(bought, np.cumsum(n_bought)[:-1])
        bounds = np.searchsorted(owner, np.arange(len(self.floor) + 1))
        done, waiting = [], 0
        for profile in range(len(self.floor)):
            found = slice(bounds[profile], bounds[profile + 1])
            items, keys = item[found], key[found]
            # Finds below the one that completes the list can't get into it.
            enough = np.searchsorted(np.cumsum(sizes[items]), self.n)
            if enough < len(items):
                items = items[: np.searchsorted(-keys, -keys[enough], side="right")]
            each = sizes[items]
            at = _spread(starts[items], each)
            scores, keys = np.repeat(score[found][: len(items)], each), np.repeat(keys[: len(items)], each)
            best = np.lexsort((places[at], -keys))[: self.n]
            if self.main is not None:
                best = best[np.lexsort((places[at[best]], -np.rint(scores[best] * self.scale)))]
            at, scores = at[best], scores[best]
            ranks = np.arange(len(at))
            if self.k is not None:
                new = np.flatnonzero(~np.isin(skus[at], bought[profile]))
                ranks = np.union1d(new[: self.k], new[marks[at[new]]][: self.k])
            done.append((np.full(len(ranks), profile), ranks + 1, at[ranks], scores[ranks]))
            waiting += len(ranks)
            if waiting >= ROWS or profile == len(self.floor) - 1:
                profiles, ranks, at, scores = (np.concatenate(column) for column in zip(*done))
                chosen = products.take(pa.array(at))
                yield pa.record_batch(
                    {
                        "customer_email": self.rows.column("customer_email").take(pa.array(profiles)),
                        "rank": pa.array(ranks.astype(np.int32)),
                        "handle": chosen.field("handle"),
                        "sku": chosen.field("sku"),
                        "similarity": pa.array(scores),
                    }
                )
                done, waiting = [], 0


def _search(n: int, digits: int, k: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, group = None, [], None
        for batch in batches:
            groups = batch.column("group").to_numpy()
            profile = batch.column("place").is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (profile[1:] != profile[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(groups)]):
                rows = batch.slice(start, end - start)
                if groups[start] != number:
                    if group is not None:
                        yield from group.lists()
                    number, waiting, group = groups[start], [], None
                if profile[start]:
                    waiting.append(rows)
                    continue
                if group is None:
                    if not waiting:
                        continue
                    group = _Group(pa.concat_batches(waiting), n, digits, k)
                group.meet(rows)
        if group is not None:
            yield from group.lists()

    return run


def most_similar_products(
    counts: DataFrame,
    products: DataFrame,
    pairs: DataFrame,
    n: int,
    digits: int,
    main_tags: DataFrame | None = None,
    history: DataFrame | None = None,
    k: int | None = None,
    marked: DataFrame | None = None,
) -> DataFrame:
    """(customer_email, rank, handle, sku, similarity): the ``n`` products with
    the highest cosine to each customer's tag counts.

    ``counts`` is (customer_email, tag, c), ``products`` (handle, sku), ``pairs``
    one row per handle and tag. Similarities are compared after rounding to
    ``digits`` places, ties go to the smaller SKU, then handle. Products without a
    common tag have similarity 0 and fill up short lists.

    With ``main_tags`` (customer_email, tag) products that carry one of them go
    before all others. With ``k`` only those of the ``n`` products leave, under
    their ranks, that a list of ``k`` needs: the first ``k`` whose SKU is not in
    the customer's ``history`` (customer_email, variant_sku), and the first ``k``
    of these whose handle is in ``marked``.
    """
    spark = counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = F.xxhash64("tag")
    profiles = (
        counts.groupBy("customer_email")
        .agg(F.collect_list(F.struct(tag.alias("tag"), "c")).alias("_t"))
        .select("customer_email", F.col("_t.tag").alias("tags"), F.col("_t.c").alias("counts"))
    )
    none = F.lit(None).cast("array<long>")
    for name, rows, value in (("main_tags", main_tags, tag), ("bought", history, F.col("variant_sku"))):
        if rows is None:
            profiles = profiles.withColumn(name, none)
        else:
            lists = rows.groupBy("customer_email").agg(F.collect_list(value.cast("long")).alias(name))
            profiles = profiles.join(lists, "customer_email", "left")
    profiles = profiles.checkpoint(eager=True)
    groups = max(-(-profiles.count() // PROFILES), 1)

    tagged = pairs.groupBy(F.col("handle").alias("_h")).agg(F.array_sort(F.collect_list(tag)).alias("tags"))
    shown = products.select("handle", "sku").join(tagged, F.col("handle") == F.col("_h"), "left").drop("_h")
    if marked is None:
        shown = shown.withColumn("marked", F.lit(False))
    else:
        marks = marked.select("handle", F.lit(True).alias("marked")).distinct()
        shown = shown.join(marks, "handle", "left").fillna(False, ["marked"])
    # Range partitions in order of SKU and handle number the catalogue without one task for all.
    catalogue = (
        shown.repartitionByRange(parts, "sku", "handle")
        .sortWithinPartitions("sku", "handle")
        .withColumns({"tags": F.coalesce("tags", F.array().cast("array<long>")), "place": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    # Of products with equal tags only the first n can get into a list.
    alike = (
        rank_within(catalogue, ["tags"], [F.col("place").asc()], n, "_r")
        .groupBy("tags")
        .agg(F.array_sort(F.collect_list(F.struct("place", "handle", "sku", "marked"))).alias("products"))
        .withColumn("place", F.col("products")[0]["place"])
        .checkpoint(eager=True)
    )
    shelf = alike.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    rows = profiles.withColumn("group", F.pmod(F.xxhash64("customer_email"), F.lit(groups)).cast("int"))
    return (
        rows.unionByName(shelf, allowMissingColumns=True)
        .repartitionById(groups, "group")
        .sortWithinPartitions("group", F.col("place").asc_nulls_first())
        .mapInArrow(
            _search(n, digits, k), "customer_email string, rank int, handle string, sku long, similarity double"
        )
    )
