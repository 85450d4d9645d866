"""Searches of one set of vectors against all others, in blocks of a fixed size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelens.llm.tables import written


def every_block(
    queries: DataFrame, vectors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], columns: str, most: tuple[int, int]
) -> DataFrame:
    """`search` over each block of queries with each block of vectors of the same length.

    Both tables have `vector`. Blocks hold about as many queries and vectors as `most`
    says, whatever the tables' size and however often a row repeats an id."""
    sizes = [df.groupBy(F.size("vector").alias("size")).agg(F.ceil(F.count("*") / n).alias(name)) for df, n, name in zip((queries, vectors), most, ("rows", "columns"))]
    cuts = written(sizes[0].join(sizes[1], "size"), "vector-blocks")  # a row for each vector length

    def one_of(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.col(count))

    def each_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def placed(df: DataFrame, row: Column, column: Column) -> DataFrame:
        joined = df.withColumn("size", F.size("vector")).join(cuts, "size")
        return joined.select(*df.columns, "size", row.alias("row"), column.alias("column"))

    left = placed(queries, one_of("rows"), each_of("columns"))
    left = left.toDF(*left.columns)  # columns of its own, where both sides come from one table
    right = placed(vectors, each_of("rows"), one_of("columns"))
    keys = ["size", "row", "column"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, columns)
