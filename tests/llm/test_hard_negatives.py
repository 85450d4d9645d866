import random

import numpy as np
from pyspark.sql import functions as F

from routelens.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, size int, segments string, positives int"


def vectors(spark, rows):
    """Vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3)


def brute(rows, anchor, positives=5, negatives=5, percent=80):
    best = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and vector:
            best[i] = min(best.get(i, (label, vector)), (label, vector))
    out = set()
    for a, (label, vector) in best.items():
        if a % anchor:
            continue
        scored = sorted((-int(np.dot(v, vector)), i, k) for i, (k, v) in best.items() if i != a and len(v) == len(vector))
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, k in scored if k != label and percent * -score <= 100 * -s <= 100 * -score]
            out |= {(a, p, r + 1, i, -score, s) for r, (i, s) in enumerate(fits[:negatives])}
    return out


def check(spark, rows, anchor=5):
    got = [tuple(r) for r in hard_negatives.mine(vectors(spark, rows), F.col("vec_id") % anchor == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute(rows, anchor)


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTORS", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rng = random.Random(1)
    centres = [[rng.randrange(-90, 90) for _ in range(20)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [x + rng.randrange(-30, 30) for x in rng.choice(centres)]) for i in range(300)]
    check(spark, rows)


def test_ties_repeated_rows_and_lengths(spark):
    rng = random.Random(2)
    rows = [(i, i % 2, rng.choice([[1, 2], [2, 1], [3], [0, 0], [-1, 0], [1] * 40])) for i in range(60)]
    rows += rows[:20] + [(5, 9, [7, 7]), (None, 1, [1, 2]), (70, None, [1, 2]), (75, 1, None), (80, 1, [])]
    check(spark, rows)


def test_empty_tables_and_lone_labels(spark):
    check(spark, [])
    check(spark, [(5, 1, [1, 2])])
    check(spark, [(i, i, [1, 2]) for i in range(12)])


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(-300, 300, (50, 23)).astype(float) for _ in range(2))
    length = np.diff(np.arange(hard_negatives.FINE + 1) * 23 // hard_negatives.FINE)
    (mean_a, spread_a), (mean_b, spread_b) = (np.hsplit(hard_negatives.summary(x), 2) for x in (a, b))
    off = np.abs(a @ b.T - (mean_a * length) @ mean_b.T)
    assert (off <= spread_a @ spread_b.T + 1e-6).all()
