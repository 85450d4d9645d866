"""Quality rules: rule statistics of whole texts, judged by an isolation forest.

`rule_statistics` counts what hand-written quality rules look at. Documents that
break the fixed rules go. The others are scored by an isolation forest: random
splits isolate unusual documents after few steps, so a short mean path marks an
anomaly. The score from which a document goes is calibrated on labelled rows.

A null or empty text has no words, breaks the fixed rules and goes. Rows that
repeat are judged alike, each for itself. Other columns are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelens.llm.words import WHITE, Words, row_slices, runs_of, segment_hashes, split_words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5

#: Fixed rules: fewest words, and most words in repeated windows in percent.
LEAST_WORDS, MOST_REPEATED = 10, 20


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated_words(words: Words) -> np.ndarray:
    """Words inside 5-word windows that occur twice or more in their document."""
    at, h = runs_of(words, REPEAT_WINDOW)
    h = h ^ (words.document[at].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    twice = np.zeros(len(h), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.hash), bool)
    for i in range(REPEAT_WINDOW):
        covered[at[twice] + i] = True
    return _per_row(covered, words.first)


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(offsets, breaks, "right") - 1
    rows = np.arange(len(offsets) - 1)
    start = np.concatenate([offsets[:-1], breaks + 1])
    end = np.concatenate([breaks, offsets[1:]])
    document = np.concatenate([rows, row])
    start.sort()
    end.sort()
    document.sort()
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, document = start[worded], end[worded], document[worded]
    h = segment_hashes(data, start, end)
    order = np.lexsort((h, document))
    h, document = h[order], document[order]
    again = (h[1:] == h[:-1]) & (document[1:] == document[:-1])
    return np.bincount(document[1:][again], minlength=len(rows))


def _statistics(texts: pa.Array) -> pa.Array:
    parts = []
    for first, last in row_slices(texts):
        words = split_words(texts.slice(first, last - first))
        points = ~WHITE[words.data] & ((words.data & 0xC0) != 0x80)
        parts.append(
            np.stack(
                [
                    words.counts,
                    _per_row(points, words.offsets),
                    _per_row(SYMBOLS[words.data], words.offsets),
                    _repeated_lines(words),
                    _repeated_words(words),
                ]
            )
        )
    columns = np.concatenate(parts, 1) if parts else np.zeros((len(STATISTICS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(STATISTICS))


def rule_statistics(text: Column | str) -> Column:
    """A struct of n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in 5-word windows found twice or more)."""
    return F.arrow_udf(_statistics, ", ".join(f"{c} long" for c in STATISTICS))(text)


def breaks_rules(s: Column) -> Column:
    return (s.n_words < LEAST_WORDS) | (100 * s.n_repeat_words > MOST_REPEATED * s.n_words)


def _features(s: pa.StructArray) -> np.ndarray:
    """Mean word length and softened symbols per word. Repetition stays with the
    fixed rule: good texts also repeat a heading or a refrain."""
    n, chars, symbols = (np.asarray(s.field(c), np.float64) for c in STATISTICS[:3])
    n = np.maximum(n, 1)
    # Softened so that a random cut parts none from some as readily as some from many.
    return np.stack([chars / n, symbols / (symbols + 0.05 * n)], 1)


@dataclass
class IsolationForest:
    """Trees in arrays: node k of a tree splits `feature[k]` at `cut[k]` into the
    nodes child[k] and child[k] + 1; at a leaf, child is 0 and `depth` holds the
    path length with the mean length of the unsplit rest."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    expected: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score in (0, 1]; near 1 means isolated after few splits."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, cut, child, depth in zip(self.feature, self.cut, self.child, self.depth):
            node = np.zeros(len(x), np.int64)
            while (inner := child[node] > 0).any():
                node = np.where(inner, child[node] + (x[rows, feature[node]] >= cut[node]), node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.expected)


def _unsplit(n: int) -> float:
    """Mean path length of an unsuccessful search among n points."""
    return 0.0 if n < 2 else 2.0 * (np.log(n - 1) + np.euler_gamma) - 2.0 * (n - 1) / n if n > 2 else 1.0


def grow_forest(x: np.ndarray, trees: int, points: int, seed: int = 7) -> IsolationForest:
    rng = np.random.default_rng(seed)
    points = min(points, len(x))
    most = int(np.ceil(np.log2(max(points, 2))))
    grown = []
    for _ in range(trees):
        feature, cut, child, depth = [0], [0.0], [0], [0.0]
        todo = [(0, x[rng.choice(len(x), points, replace=False)], 0)]
        while todo:
            node, own, level = todo.pop()
            spread = np.flatnonzero(own.min(0) < own.max(0)) if len(own) > 1 and level < most else []
            if not len(spread):
                depth[node] = level + _unsplit(len(own))
                continue
            f = int(rng.choice(spread))
            at = rng.uniform(own[:, f].min(), own[:, f].max())
            feature[node], cut[node], child[node] = f, at, len(child)
            for side in (own[own[:, f] < at], own[own[:, f] >= at]):
                todo.append((len(child), side, level + 1))
                feature.append(0), cut.append(0.0), child.append(0), depth.append(0.0)
        grown.append((np.array(feature), np.array(cut), np.array(child), np.array(depth)))
    return IsolationForest(*zip(*grown), expected=max(_unsplit(points), 1.0))


@dataclass
class QualityModel:
    forest: IsolationForest | None
    threshold: float

    def score(self, statistics: Column) -> Column:
        forest = self.forest

        def scored(s: pa.Array) -> pa.Array:
            return pa.array(forest.score(_features(s)) if forest and len(s) else np.zeros(len(s)), pa.float64())

        return F.arrow_udf(scored, "double")(statistics)

    def keeps(self, statistics: Column) -> Column:
        return ~breaks_rules(statistics) & (self.score(statistics) <= self.threshold)


def fit_quality_model(
    measured: DataFrame,
    labels: DataFrame,
    trees: int = 100,
    points: int = 256,
    most_good_lost: float = 0.01,
) -> QualityModel:
    """Grow the forest and calibrate its threshold.

    `measured` has doc_id and `statistics`; `labels` has doc_id and quality (1
    good, 0 bad; others are left out). The forest is grown from at most
    trees * points documents that pass the fixed rules, chosen by a hash of their
    id. All labelled documents that pass them choose the threshold: the one that
    finds most bad documents while at most `most_good_lost` of the good ones go.
    Without labels of both kinds, nothing but the fixed rules rejects.
    """
    passing = measured.where(~breaks_rules(F.col("statistics"))).select("doc_id", "statistics")
    sample = passing.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trees * points).select("statistics.*").toArrow()
    if not sample.num_rows:
        return QualityModel(None, 1.0)
    x = _features(pa.StructArray.from_arrays([c.combine_chunks() for c in sample.columns], sample.column_names))
    model = QualityModel(grow_forest(x, trees, points), 1.0)
    steps = 1000
    counts = np.zeros((2, steps + 1))
    scored = passing.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").select(
        "quality", F.ceil(model.score(F.col("statistics")) * steps).alias("step")
    )
    for quality, step, n in scored.groupBy("quality", "step").count().collect():
        counts[int(quality), int(step)] = n
    if counts.sum(1).min() > 0:
        above = counts.sum(1, keepdims=True) - counts.cumsum(1)
        lost, found = above[1] / counts[1].sum(), above[0] / counts[0].sum()
        allowed = lost <= most_good_lost
        best = np.flatnonzero(allowed & (found == found[allowed].max()))
        model.threshold = float(best[len(best) // 2]) / steps
    return model
