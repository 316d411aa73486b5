"""Exact cosine nearest neighbours over dense embedding vectors.

Candidates stay distributed: each task scores its partition of candidates
against a block of queries with numpy and keeps its own
top k per query; a final top-k per query over those partial lists gives the
exact answer. This is the flat-index search, done per partition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailrec.functions.ranking import rank_within

QUERY_BLOCK = 2048  # query vectors that every task holds at a time

# The functions below travel to the executors by value, which need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _unit_rows(vectors: list, size: int) -> np.ndarray:
    """Stack vectors as float64 rows of length one. Null and zero vectors and
    those of another length than ``size`` become zero rows (similarity 0)."""
    mat = np.zeros((len(vectors), size), dtype=np.float64)
    fits = [i for i, v in enumerate(vectors) if v is not None and len(v) == size]
    if fits:
        mat[fits] = np.stack([vectors[i] for i in fits])
    norms = np.sqrt((mat * mat).sum(axis=1))
    return np.divide(mat, norms[:, None], out=np.zeros_like(mat), where=norms[:, None] > 0)


def dense_vector_topk(
    candidates: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vec_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, similarity) for the k candidates most similar
    to each query; ties by vec_id ascending. Similarity is computed in double
    precision and is 0 when either vector is zero, null or shorter than the
    longest query. Queries go through in blocks of QUERY_BLOCK, one pass over
    the candidates each."""
    asked = queries.select(F.col(id_col).alias("query_id"), F.col(vec_col).alias("v"))
    n, size = asked.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    size = max(size, 0)
    result = "query_id long, vec_id long, similarity double"

    def search(q_ids: np.ndarray, q_mat: np.ndarray):
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Running top k per query, merged batch by batch: memory stays at
            # one Arrow batch plus k rows per query, whatever the partition size.
            best = [(np.empty(0, dtype=np.int64), np.empty(0)) for _ in q_ids]
            for pdf in batches:
                ids = pdf["vec_id"].to_numpy(dtype=np.int64)
                sims = _unit_rows(pdf["v"].tolist(), size) @ q_mat.T
                for j, (best_ids, best_sims) in enumerate(best):
                    column = sims[:, j]
                    # Everything from the k-th similarity on, so that ties at the cut can be settled by id.
                    near = column >= np.partition(column, -k)[-k] if len(column) > k else slice(None)
                    all_ids, all_sims = np.append(best_ids, ids[near]), np.append(best_sims, column[near])
                    order = np.lexsort((all_ids, -all_sims))[:k]
                    best[j] = all_ids[order], all_sims[order]
            for query, (best_ids, best_sims) in zip(q_ids, best):
                yield pd.DataFrame({"query_id": query, "vec_id": best_ids, "similarity": best_sims})

        return score

    rows = candidates.select(F.col(id_col).alias("vec_id"), F.col(vec_col).alias("v"))
    partial = rows.sparkSession.createDataFrame([], result)
    blocks = -(-n // QUERY_BLOCK)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()
        if part:
            ids = np.array([r["query_id"] for r in part], dtype=np.int64)
            partial = partial.unionByName(rows.mapInPandas(search(ids, _unit_rows([r["v"] for r in part], size)), result))
    ranked = rank_within(partial, ["query_id"], [F.col("similarity").desc(), F.col("vec_id").asc()], k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "similarity")


def approx_candidates(counts: DataFrame, pairs: DataFrame, tags_per_customer: int = 8) -> DataFrame:
    """(customer_email, tag): each customer's ``tags_per_customer`` heaviest tags
    (ties by tag name) that a product of ``pairs`` carries. Products with one of them
    are the approximate candidates of the content recommender; products sharing only
    light tags are missed, which costs recall only where similarities are low.
    Candidates are then scored exactly.
    """
    heavy = rank_within(
        counts, ["customer_email"], [F.col("c").desc(), F.col("tag").asc()], tags_per_customer, "_r"
    ).select("customer_email", "tag")
    return heavy.join(pairs.select("tag").distinct(), "tag", "left_semi").select("customer_email", "tag")
