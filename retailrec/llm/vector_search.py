"""Nearest neighbours with randomly rotated one-bit codes.

Vectors are centred, scaled to length one and rotated at random; only the sign
of each coordinate is kept, packed into bits, with two correction scalars. The
signs estimate the inner product with a query, and the estimate's error bound
decides which original vectors are worth an exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailrec.llm.scratch import stored

BLOCK = 4096  # queries per pass over the vectors, and vectors per matrix product
BOUND = 3.0  # width of the error bound, in standard deviations


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null, zero and non-finite vectors and rows without an id."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    some = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0)
    return vectors.where(some & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )


def rotation(size: int, seed: int = 11) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the centre, and inner product of each unit vector with its code."""
    moved = vectors - centre
    norm = np.linalg.norm(moved, axis=1)
    turned = (moved / np.maximum(norm, 1e-300)[:, None]) @ turn
    return np.packbits(turned >= 0, axis=1), norm, np.abs(turned).sum(axis=1) / np.sqrt(len(centre))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten()
    return np.asarray(values, dtype=np.float64).reshape(len(column), -1)


def _index(centre: np.ndarray, turn: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits, norm, match = encode(_matrix(batch.column("vector")), centre, turn)
                yield pa.record_batch(
                    {
                        **{name: batch.column(name) for name in ("vec_id", "vector")},
                        "code": pa.array([row.tobytes() for row in bits], pa.binary()),
                        "norm": pa.array(norm),
                        "match": pa.array(match),
                    }
                )

    return run


def best(query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k nearest per query, ties to the smaller id."""
    order = np.lexsort((ids, distance, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _search(ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, turn: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre)
        moved = queries - centre
        length = np.linalg.norm(moved, axis=1)
        turned = ((moved / np.maximum(length, 1e-300)[:, None]) @ turn / np.sqrt(size)).astype(np.float32)
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        worst = np.full(len(ids), np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                vec_ids, vectors = np.asarray(part.column("vec_id")), _matrix(part.column("vector"))
                norm, match = (np.asarray(part.column(name)) for name in ("norm", "match"))
                packed = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(part), -1)
                signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
                match = np.maximum(match, 1e-9)
                cosine = (signs @ turned.T) / match[:, None]
                error = BOUND * np.sqrt(np.maximum(1 - match**2, 0) / (match**2 * max(size - 1, 1)))
                spread = 2 * norm[:, None] * length
                centre_part = norm[:, None] ** 2 + length**2
                if np.isinf(worst).any() and len(part) > k:
                    # A first guess by estimated distance alone gives every query a bound.
                    guess = np.argpartition(centre_part - spread * cosine, k, axis=0)[: k + 1]
                    exact = np.sqrt(((vectors[guess] - queries[None]) ** 2).sum(axis=2))
                    exact[vec_ids[guess] == ids[None]] = np.inf
                    worst = np.minimum(worst, np.sort(exact, axis=0)[k - 1])
                nearest = centre_part - spread * np.minimum(cosine + error[:, None], 1)
                row, query = np.nonzero(nearest <= worst**2 * (1 + 1e-6) + 1e-9)
                other = vec_ids[row] != ids[query]
                row, query = row[other], query[other]
                distance = np.empty(len(row))
                for at in range(0, len(row), 1 << 16):
                    cut = slice(at, at + (1 << 16))
                    distance[cut] = np.sqrt(((vectors[row[cut]] - queries[query[cut]]) ** 2).sum(axis=1))
                merged = [np.concatenate(x) for x in zip(found, (query, vec_ids[row], distance))]
                keep = best(*merged, k)
                found = tuple(x[keep] for x in merged)
                full = np.bincount(found[0], minlength=len(ids)) >= k
                last = np.zeros(len(ids))
                np.maximum.at(last, found[0], found[2])
                worst = np.where(full, np.minimum(worst, last), worst)
        yield pa.record_batch(
            {"query_id": pa.array(ids[found[0]]), "vec_id": pa.array(found[1]), "score": pa.array(found[2])}
        )

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = 10_000) -> DataFrame:
    """The ``k`` nearest vectors of every query by Euclidean distance.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, the exact distance in double precision; ties go to the
    smaller vec_id. Rows with the query's own vec_id are no candidates. Null,
    zero and non-finite vectors take no part, nor do rows without an id and vectors
    of another length than most in ``vectors`` (of equally frequent ones, the shorter). Repeated rows count once. The codes are centred on the mean of at most
    ``sample`` vectors; every vector is indexed. Queries are worked through in
    blocks of BLOCK, each compared with all vectors in one pass whose tasks
    keep k rows per query, so no vector is shuffled for a search. An empty table gives an
    empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    # A repeated row would take several of the k places that a task keeps.
    good = stored(usable(vectors).distinct())
    rows = good.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score double"
    found = spark.createDataFrame([], result)
    if rows:
        size = rows["size"]
        good = good.where(F.size("vector") == size)
        # Only rows with small keys, about four times the sample, are sorted.
        key = F.xxhash64("vec_id")
        small = key <= min(int((4 * sample / rows["n"] - 0.5) * 2**64), 2**63 - 1)
        picked = good.where(small).orderBy(key, "vec_id").limit(sample)
        means = picked.agg(*[F.avg(F.get("vector", F.lit(i))).alias(f"m{i}") for i in range(size)]).first()
        centre, turn = np.array(means, dtype=float), rotation(size)
        index = stored(
            good.mapInArrow(_index(centre, turn), "vec_id long, vector array<double>, code binary, norm double, match double")
        )
        asked = stored(usable(queries).where(F.size("vector") == size).distinct())
        blocks = -(-asked.count() // BLOCK)
        for block in range(blocks):
            part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
            if part:
                ids = np.array([r["vec_id"] for r in part], dtype=np.int64)
                matrix = np.array([r["vector"] for r in part], dtype=np.float64)
                found = found.unionByName(index.mapInArrow(_search(ids, matrix, centre, turn, k), result))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
