"""The corpus operators applied to a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelens.llm import licenses, lm_scoring, near_duplicates, packing, personal_data, quality, repeats, search, tokens, url_filter
from routelens.llm.tables import written
from routelens.llm.words import row_slices
from routelens.sources.tables import read_table


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and the keep-or-reject verdict of every document."""
    documents = read_table(spark, tables_dir, "documents")
    measured = written(documents.select("doc_id", quality.rule_statistics("text").alias("statistics")), "statistics")
    model = quality.fit_quality_model(measured, read_table(spark, tables_dir, "labels"))
    s = F.col("statistics")
    return measured.select(
        "doc_id",
        "statistics.*",
        quality.breaks_rules(s).alias("base_failed"),
        model.keeps(s).alias("kept"),
        model.score(s).alias("anomaly"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    documents = read_table(spark, tables_dir, "documents")
    field = personal_data.fit_field(documents)
    found = documents.select("doc_id", personal_data.personal_spans("text", field).alias("found"))

    def written_out(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("found", lambda s: s.base)
    counts = [F.size(F.array_remove(F.transform(base, lambda s: s.kind == F.lit(k)), False)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written_out(base), 256).alias("base_sha256"), written_out(F.col("found")).alias("spans"))


def bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def digests(batches):
        cache = tokens.WordCache(path, tokens.prefix_trie_encoder)
        number = list(map(str, range(max(cache.decoded) + 1)))
        for texts in batches:
            rows = []
            for first, last in row_slices(texts):
                for ids in cache.encode(texts.slice(first, last - first).to_pylist()):
                    joined = " ".join(map(number.__getitem__, ids.tolist()))
                    digest = [hashlib.sha256(t.encode()).hexdigest() for t in (joined, cache.decode(ids))]
                    rows.append((len(ids), *digest))
            columns = list(zip(*rows)) or [[]] * 3
            types = [pa.int64(), pa.string(), pa.string()]
            names = ["n_tokens", "ids_sha256", "decoded_sha256"]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    digests.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    digest = F.arrow_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    documents = read_table(spark, tables_dir, "documents")
    return documents.select("doc_id", digest("text").alias("digest")).select("doc_id", "digest.*")


#: Hosts and paths whose pages are taken or refused whatever their URL looks like.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by a rule or else by the language models,
    which learn from the URLs that rules decide."""
    host, path = url_filter.host(F.col("url")), url_filter.path(F.col("url"))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", url_filter.matching_rule(F.col("host"), F.col("path"), URL_RULES))
    by_rule = F.create_map(*(F.lit(x) for rule in URL_RULES.items() for x in rule))[F.col("rule")]
    model = url_filter.fit_url_model(pages.where("rule is not null").select("url", (by_rule == "allow").alias("accepted")))
    by_model = F.when(model.allows(F.col("url")), "allow").otherwise("block")
    return pages.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", search.integer_vector(F.col("embedding")).alias("vector"))
    return search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that start earlier."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeats.remove_repeats(documents)
    digest = F.sha2(F.coalesce("cut.kept_text", F.lit("")), 256)
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", digest.alias("kept_sha256"))


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better every document fits good texts than the whole corpus."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return lm_scoring.scores(documents, labels.where("quality = 1"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by its two-word shingles."""
    return near_duplicates.groups(read_table(spark, tables_dir, "documents"), shingle=2, percent=80)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document, and the best match of a licence template."""
    documents = read_table(spark, tables_dir, "documents")
    finder = licenses.LicenceFinder(licenses.word_counts(documents))
    found = documents.select("doc_id", licenses.licences(F.col("text"), finder).alias("found")).select("doc_id", "found.*")
    places, named, matched = F.col("phrases.first"), F.col("phrases.licence"), F.col("blocks.licence")

    def listed(licences):
        return F.array_join(F.array_sort(F.array_distinct(licences)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.concat(named, matched)).alias("labels"),
        F.coalesce(F.array_max("blocks.contained"), F.lit(0.0)).alias("score"),
    )
