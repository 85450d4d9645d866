"""Intermediate results as tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routelens.session import fresh_location


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows as a table: computed once, and still there when an executor is lost."""
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
