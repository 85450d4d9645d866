import math
import random
from fractions import Fraction

from routelens.operators.quantiles import nearest_rank


def brute(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[math.ceil(Fraction(str(q)) * len(vals)) - 1]


def test_nearest_rank_matches_sorting(spark):
    rng = random.Random(5)
    rows = []
    # A hot group with mostly distinct values, small groups, ties, nulls and a null key.
    rows += [("hot", rng.random() * 1000) for _ in range(40000)]
    rows += [("small", float(v)) for v in [3, 1, 2, 2, 2]]
    rows += [("single", 7.0), ("nulls", None), ("nulls", None)]
    rows += [(None, float(v)) for v in range(1, 11)]
    rows += [("ties", 5.0)] * 50 + [("ties", 1.0)] * 3
    df = spark.createDataFrame(rows, "k string, v double")
    qs = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p07": 0.07}
    got = {r.k: r for r in nearest_rank(df, ["k"], "v", qs, count_name="n").collect()}
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    assert set(got) == set(by_key)
    for k, vals in by_key.items():
        assert got[k].n == sum(v is not None for v in vals)
        for name, q in qs.items():
            assert getattr(got[k], name) == brute(vals, q), (k, name)
