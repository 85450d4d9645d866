import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_only_what_they_should(spark, data_root):
    """The whole pipeline over a small documents table."""
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = corpus_pipeline.written(stage(spark, docs, tables), "stage")
        assert done.columns == docs.columns and 0 < done.count() <= left, name
        docs, left = done, done.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert pieces.select("doc_id").distinct().count() == left


def test_repeated_ids_and_odd_columns(spark, data_root):
    """Rows that share an id: of equal texts one stays, of different ones each."""
    a, b, c = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(1, a), (1, a), (2, b), (2, c), (3, b + " more"), (4, a), (None, c), (None, None), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"a.b": F.lit(1), "Cut": F.lit(2), "rows": F.lit(3)})
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    left = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert left == sorted([(1, a), (2, b), (2, c), (None, c), (None, None), (5, None), (6, "")], key=str)
    for stage in (corpus_pipeline.without_repeats, corpus_pipeline.without_personal_data):
        done = stage(spark, docs, "")
        assert done.columns == docs.columns and done.count() == docs.count()


def test_empty_tables_pass_every_stage(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0, name
