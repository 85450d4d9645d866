"""Exact nearest-rank quantiles that scale with skewed groups.

The nearest-rank q-quantile of a group is the value at position ceil(q * n) of its
n non-null values sorted ascending. No task ever holds a group's values:

1. approximate percentiles a little below and above q bracket the wanted value;
2. values below the bracket are counted, combined map-side;
3. only values inside it, a few in ten thousand, are ranked.

Positions use exact integer arithmetic on q as a fraction.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routelens.session import fresh_location

#: The approximate percentiles are off by at most one rank in this many.
ACCURACY = 10_000


def _target(n: F.Column, q: float) -> F.Column:
    frac = Fraction(q).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    # ceil(num * n / den) for non-negative integers
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")


def nearest_rank(
    df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], count_name: str | None = None
) -> DataFrame:
    """Per group of `keys`: the nearest-rank quantiles of `value`.

    Returns keys, one column per entry of `quantiles` (null when the group has
    no non-null value) and, when count_name is given, the non-null count.
    Groups whose values are all null still appear (with a zero count).
    """
    v, margin = F.col(value), 3 / ACCURACY
    ends = [min(max(q + side, 0.0), 1.0) for q in quantiles.values() for side in (-margin, margin)]
    near = F.percentile_approx(v, F.array(*map(F.lit, ends)), ACCURACY)
    groups = df.groupBy(*keys).agg(F.count(v).alias("_n"), F.min(v).alias("_least"), F.max(v).alias("_most"), near.alias("_near"))
    edges = [F.col("_least") if end == 0 else F.col("_most") if end == 1 else F.col("_near")[i] for i, end in enumerate(ends)]
    brackets = [e.alias(f"_{('low', 'high')[i % 2]}{i // 2}") for i, e in enumerate(edges)]
    # As a table, so that the log is read for them once and Spark sees how few they are.
    groups = groups.select(*keys, "_n", *brackets)
    location = fresh_location(df.sparkSession, "quantile-brackets")
    groups.write.parquet(location)
    groups = df.sparkSession.read.schema(groups.schema).parquet(location)

    def same(left: str, right: str):
        return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])

    # Each value adds to the count below a bracket, or is kept for ranking. Values
    # below share one row, with a null value, which sorts first.
    placed = F.array(
        *(
            F.when(v <= F.col(f"g._high{i}"), F.struct(F.lit(i).alias("i"), F.when(v >= F.col(f"g._low{i}"), v).alias("v")))
            for i in range(len(quantiles))
        )
    )
    met = df.where(v.isNotNull()).select(*keys, value).alias("d").join(groups.alias("g"), same("d", "g"))
    met = met.select(*[F.col(f"d.{k}").alias(k) for k in keys], F.col("g._n").alias("_n"), F.explode(F.array_compact(placed)).alias("_p"))
    counts = met.groupBy(*keys, "_n", "_p.i", "_p.v").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys, "i").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_to", F.sum("_c").over(running))
    picks = []
    for i, (name, q) in enumerate(quantiles.items()):
        target = _target(F.col("_n"), q)
        hit = (F.col("i") == i) & (F.col("_to") - F.col("_c") < target) & (target <= F.col("_to"))
        picks.append(F.max(F.when(hit, F.col("v"))).alias(name))
    chosen = ranked.groupBy(*keys).agg(*picks)
    return groups.alias("g").join(chosen.alias("c"), same("g", "c"), "left").select(
        *[F.col(f"g.{k}").alias(k) for k in keys],
        *([F.col("g._n").alias(count_name)] if count_name else []),
        *[F.col(f"c.{name}").alias(name) for name in quantiles],
    )
