"""Hard negatives: vectors of another label that score almost as high as a positive.

Scores are exact inner products of integer vectors. To pass over most vectors, each
one is cut into segments, and the mean and deviation of every segment are stored
with it. For two segments of n components, n times the product of the means, plus or
minus the product of the deviations, bounds the inner product. Vectors that the
bounds of four long segments can't rule out are bounded by sixteen short ones, and
only those left are scored themselves.

Anchors meet all vectors in blocks of a fixed size: Spark sends each block of
anchors to every block of vectors, so a task holds one of each.

Rows with a null label, id or vector take no part. Of rows that share an id the one
with the smallest label and vector counts. Only vectors of the same length meet. Ties
go to the smaller id. Scores must fit 53 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from routelens.llm.blocks import every_block
from routelens.llm.tables import written

#: Vectors and anchors in a block, and anchors that are bounded together.
VECTORS, ANCHORS, TOGETHER = 8192, 4096, 16

#: Segments of the first and second bounds.
COARSE, FINE = 4, 16


def _edges(dimensions: int, segments: int) -> np.ndarray:
    return np.arange(segments + 1) * dimensions // segments


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The sum of each row's values between two edges."""
    total = np.zeros((len(values), values.shape[1] + 1))
    np.cumsum(values, axis=1, out=total[:, 1:])
    return np.diff(total[:, edges], axis=1)


def summary(vectors: np.ndarray) -> np.ndarray:
    """The means of each vector's fine segments, then their deviations: the root of the
    summed squares of what differs from the mean."""
    edges = _edges(vectors.shape[1], FINE)
    length = np.maximum(np.diff(edges), 1)
    means = _sums(vectors, edges) / length
    spread = _sums((vectors - np.repeat(means, np.diff(edges), axis=1)) ** 2, edges)
    return np.hstack([means, np.sqrt(spread)])


class _Block:
    """Vectors of one length with the summaries of their segments, in order of id."""

    def __init__(self, rows: pa.Table) -> None:
        order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
        self.id, self.label = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.vectors, fine = (
            rows[c].combine_chunks().flatten().to_numpy().reshape(len(order), -1)[order].astype(np.float64) for c in ("vector", "segments")
        )
        length = np.diff(_edges(self.vectors.shape[1], FINE))
        means, spread = fine[:, :FINE], fine[:, FINE:]
        join = np.arange(0, FINE, FINE // COARSE)
        whole = np.maximum(np.add.reduceat(length, join), 1)
        means_4 = np.add.reduceat(means * length, join, axis=1) / whole
        apart = (means - np.repeat(means_4, FINE // COARSE, axis=1)) ** 2 * length
        spread_4 = np.sqrt(np.add.reduceat(spread**2 + apart, join, axis=1))
        # With means weighed by the root of the length, products of both parts are bounds.
        self.levels = [(means_4 * np.sqrt(whole), spread_4), (means * np.sqrt(length), spread)]


def _scores(anchors: _Block, some: slice, block: _Block, able: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The scores of some anchors with the vectors that may lie between the least and the
    most wanted score of one of them, and the places of these vectors in the block.

    `able` says which vectors each anchor may take."""
    left = np.flatnonzero(able.any(0))
    for (mean, spread), (other_mean, other_spread) in zip(anchors.levels, block.levels):
        middle, reach = mean[some] @ other_mean[left].T, spread[some] @ other_spread[left].T
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # what rounding may have taken
        wanted = (middle + reach >= least[:, None]) & (middle - reach <= most[:, None]) & able[:, left]
        left = left[wanted.any(0)]
    return anchors.vectors[some] @ block.vectors[left].T, left


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest finite scores; of equal ones, the first."""
    able = np.flatnonzero(scores > -np.inf)
    if len(able) > k:
        able = able[scores[able] >= np.partition(scores[able], -k)[-k]]
    return able[np.argsort(-scores[able], kind="stable")[:k]]


def _table(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0)] * len(names)
    return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(names, columns)})


def _positives(k: int, anchor_rows: pa.Table, rows: pa.Table) -> pa.Table:
    """The k best vectors of each anchor's label in one block."""
    found = []
    if len(anchor_rows) and len(rows):
        anchors, block = _Block(anchor_rows), _Block(rows)
        for start in range(0, len(anchors.id), TOGETHER):
            some = slice(start, start + TOGETHER)
            able = (anchors.label[some, None] == block.label) & (anchors.id[some, None] != block.id)
            # The scores of the first vectors of the label are the ones to beat.
            least = np.full(len(able), -np.inf)
            for i, row in enumerate(able):
                tried = np.flatnonzero(row)[: 4 * k]
                if len(tried) >= k:
                    least[i] = np.partition(block.vectors[tried] @ anchors.vectors[start + i], -k)[-k]
            scores, left = _scores(anchors, some, block, able, least, np.full(len(able), np.inf))
            scores[~able[:, left]] = -np.inf
            for anchor_id, row in zip(anchors.id[some], scores):
                best = _first(row, k)
                found.append((np.full(len(best), anchor_id), block.id[left[best]], row[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(k: int, least_percent: int, anchor_rows: pa.Table, rows: pa.Table) -> pa.Table:
    """For each of an anchor's positives, the k best vectors of other labels in one block
    that score no higher than it and at least so many percent of it."""
    found = []
    if len(anchor_rows) and len(rows):
        anchors, block = _Block(anchor_rows), _Block(rows)
        order = np.argsort(anchor_rows["vec_id"].to_numpy(), kind="stable")
        positives = anchor_rows["positives"].take(pa.array(order)).to_pylist()
        for start in range(0, len(anchors.id), TOGETHER):
            some = slice(start, start + TOGETHER)
            able = anchors.label[some, None] != block.label
            ends = [[p["score"] for p in those if p["score"] >= 0] or [-1] for those in positives[some]]
            least, most = np.array([min(e) * least_percent / 100 for e in ends]), np.array([max(e) for e in ends], float)
            able &= most[:, None] >= 0  # below 0 nothing is both higher than a share of it and not higher than it
            scores, left = _scores(anchors, some, block, able, least, most)
            scores[~able[:, left]] = -np.inf
            for anchor_id, those, row in zip(anchors.id[some], positives[some], scores):
                for p in those:
                    fits = (100 * row >= least_percent * p["score"]) & (row <= p["score"])
                    best = _first(np.where(fits, row, -np.inf), k)
                    found.append((np.full(len(best), anchor_id), np.full(len(best), p["id"]), block.id[left[best]], np.full(len(best), p["score"]), row[best]))
    return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _summaries() -> Column:
    def segments(vectors: pa.Array) -> pa.Array:
        out = np.zeros((len(vectors), 2 * FINE))
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            alike = np.flatnonzero(sizes == size)
            rows = vectors.take(pa.array(alike)).flatten().to_numpy().reshape(len(alike), -1)
            out[alike] = summary(rows.astype(np.float64))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * 2 * FINE, pa.int32()), out.ravel())

    segments.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(segments, ArrayType(DoubleType()))("vector")


def _ranked(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives for the best positives of each anchor: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    `vectors` has vec_id, label and an integer `vector`; the condition `anchors` on vec_id
    chooses the anchors. Positives are an anchor's best vectors of its own label. A
    negative has another label and scores at most what the positive does, and at least
    `least_percent` of it."""
    sound = vectors.where("vec_id is not null and label is not null and vector is not null and size(vector) > 0")
    one = sound.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("v"))
    stored = one.select("vec_id", "v.label", "v.vector")
    stored = written(stored.select("*", _summaries().alias("segments")), "vector-summaries")
    chosen = stored.where(anchors)
    best = every_block(
        chosen, stored, lambda a, b: _positives(positives, a, b), "anchor_id long, positive_id long, positive_score long", (ANCHORS, VECTORS)
    )
    best = _ranked(best, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    chosen = written(chosen.join(listed, "vec_id"), "anchor-positives")
    found = every_block(
        chosen,
        stored,
        lambda a, b: _negatives(negatives, least_percent, a, b),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
        (ANCHORS, VECTORS),
    )
    ranked = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
