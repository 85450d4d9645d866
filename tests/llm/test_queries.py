"""The registered text queries on tables with nulls and repeated rows, by plain versions."""

import hashlib
import math
import os
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from routelens.llm import queries
from routelens.llm.personal_data import KINDS
from tests.llm.plain import tokenizer_file, words
from tests.llm.test_personal_data import plain_spans


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    return [(r.doc_id, r.text or "") for r in rows]


def same(got, expected):
    assert Counter(map(tuple, got.collect())) == Counter(expected) and expected


def test_personal_data(spark, odd_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = plain_spans(text)
        kinds = Counter(k for k, _, _ in spans)
        expected.append((doc_id, *(kinds[k] for k in range(4)), sha(",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans))))
    found = queries.personal_data_spans(spark, odd_dir)
    same(found.drop("spans"), expected)
    for row in found.where("n_email + n_ip + n_card + n_phone > 0").collect():
        assert len(row.spans.split(",")) >= row.n_email + row.n_ip + row.n_card + row.n_phone


def test_bpe(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    same(queries.bpe_digests(spark, odd_dir), expected)


def test_quality_rules(spark, odd_dir, texts):
    expected = []
    for doc_id, text in texts:
        w = words(text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        often, again = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                again.update(range(i, i + 5))
        lines = [line for line in text.split("\n") if words(line)]
        failed = len(w) < 10 or 100 * len(again) > 20 * len(w)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected.append((doc_id, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(again), failed))
    got = queries.quality_verdicts(spark, odd_dir)
    same(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    assert got.where("base_failed and kept").count() == 0


def test_nearest_vectors(spark, odd_dir):
    vectors = {}
    for r in spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).collect():
        if r.vec_id is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding):
            vectors.setdefault(r.vec_id, set()).add(tuple(math.floor(64 * x) for x in r.embedding))
    assert all(len(v) == 1 for v in vectors.values())
    vectors = {i: v.pop() for i, v in vectors.items()}
    expected = []
    for query in (i for i in vectors if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    same(queries.nearest_vectors(spark, odd_dir).select("query_id", "rank", "vec_id", "score"), expected)
