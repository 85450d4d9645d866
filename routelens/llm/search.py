"""Exact top-k search by inner product over integer vectors, by MaxScore.

Each dimension is a query term whose postings are the block's values of that
dimension. Shifted by the least product it can have in a block, every term adds
between 0 and a known bound. Terms whose bounds together can't lift a vector into
the results are non-essential: the essential postings are added up for all
vectors, and the others are probed, best bound first, only for vectors that can
still compete. Blocks of vectors are searched separately and their results merged.

Vectors that are null, or hold null or non-finite components, take no part. Equal
scores rank by smaller id. A row is known by its id: repeated ids are separate
candidates, but none for a query of the same id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelens.llm.blocks import every_block

#: Vectors in a block of candidates, and queries in a block.
CANDIDATES, QUERIES = 8192, 1024

MATCHES = "query_id long, vec_id long, score long"


def integer_vector(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if a component is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def max_score(ids: np.ndarray, postings: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (ids, scores) of one block; postings has a row for each dimension."""
    query = query.astype(postings.dtype)
    ends = np.stack([postings.min(1), postings.max(1)]) * query
    least, bound = ends.min(0), np.abs(ends[1] - ends[0])
    order = np.argsort(-bound, kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
    own = ids == query_id
    # A first full score of some vectors gives the score to beat.
    tried = query @ postings[:, : 8 * k]
    tried = tried[~own[: 8 * k]]
    beat = np.partition(tried, -k)[-k] if len(tried) >= k else -np.inf
    base = least.sum()
    essential = int(np.argmax(base + rest < beat)) if base + rest[-1] < beat else len(order)
    near = order[:essential]
    scores = query[near] @ postings[near] + least[order[essential:]].sum()
    found = np.flatnonzero((scores + rest[essential] >= beat) & ~own)
    scores = scores[found]
    for i in range(essential, len(order)):
        d = order[i]
        scores = scores + query[d] * postings[d, found] - least[d]
        able = scores + rest[i + 1] >= beat
        found, scores = found[able], scores[able]
    if len(found) > k:
        able = scores >= np.partition(scores, -k)[-k]
        found, scores = found[able], scores[able]
    best = np.lexsort((ids[found], -scores))[:k]
    return ids[found[best]], scores[best]


def _exact(a: np.ndarray, b: np.ndarray, dimensions: int) -> type:
    """The fastest type in which all inner products stay exact."""
    most = max(dimensions, 1) * float(np.abs(a).max(initial=1)) * float(np.abs(b).max(initial=1)) * 4
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def _search(k: int, query_rows: pa.Table, rows: pa.Table) -> pa.Table:
    """The k best of one block of vectors for each query of a block."""
    found = []
    if len(query_rows) and len(rows):
        ids, query_ids = rows["vec_id"].to_numpy(), query_rows["vec_id"].to_numpy()
        queries, vectors = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (query_rows, rows))
        postings = np.ascontiguousarray(vectors.T.astype(_exact(queries, vectors, vectors.shape[1])))
        found = [(np.full(k, i), *max_score(ids, postings, i, q, k)) for i, q in zip(query_ids, queries)]
        found = [(i[: len(best)], best, scores) for i, best, scores in found]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k best vectors: query_id, rank, vec_id and score.

    Both tables have vec_id and an integer `vector`; only vectors with as many
    dimensions as the query meet it. Of queries that share an id, the one with the
    smallest vector counts. Every block of queries meets every block of vectors once,
    so a task holds two blocks however many rows there are.
    """

    def sound(df: DataFrame) -> DataFrame:
        return df.where("vector is not null and vec_id is not null and size(vector) > 0").select(F.col("vec_id").cast("long").alias("vec_id"), "vector")

    asked = sound(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = every_block(asked, sound(vectors), lambda a, b: _search(k, a, b), MATCHES, (QUERIES, CANDIDATES))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
