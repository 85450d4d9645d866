"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left and returns those that
remain, with the columns they came with; the last returns the packed pieces. Rows
need `doc_id` and `text`; where they have `n_chars`, it follows the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelens.llm import near_duplicates, packing, personal_data, quality, repeats
from routelens.llm.tables import written
from routelens.sources.tables import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed quality rules and the isolation forest."""
    measured = written(docs.select("doc_id", quality.rule_statistics("text").alias("statistics")), "statistics")
    model = quality.fit_quality_model(measured, read_table(spark, sf_dir, "labels"))
    return docs.where(model.keeps(quality.rule_statistics("text")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles.

    Of rows that repeat an id and a text one stays. Where an id has several texts, it
    can't say which of them belongs to a group, so each of these texts stays."""
    text = F.xxhash64("text")
    of_id = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("of_id"))
    again = written(of_id.agg(F.count("*").alias("rows"), (F.min(text) != F.max(text)).alias("vague")).where("rows > 1"), "repeated-ids")
    same = docs["doc_id"] == F.col("of_id")
    docs = docs.join(again, same, "left_anti").union(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    extra = near_duplicates.groups(docs).where("not kept").select(F.col("doc_id").alias("of_id"))
    extra = extra.join(again.where("vague"), "of_id", "left_anti")
    return docs.join(extra, docs["doc_id"] == extra["of_id"], "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that start earlier; others keep their layout."""
    cut = "cut"
    while cut in map(str.lower, docs.columns):
        cut += "_"
    done = repeats.remove_repeats(docs, cut)
    text = F.when(done[cut]["n_removed"] > 0, done[cut]["kept_text"]).otherwise(done["text"])
    return _with_text(done, text).drop(cut)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_text(docs, personal_data.redacted(docs["text"], personal_data.fit_field(docs)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of balanced attention cost."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
