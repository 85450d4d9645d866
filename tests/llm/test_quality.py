import random
from collections import Counter

import pyspark.sql.functions as F

from routelens.llm import quality
from tests.llm.plain import documents, words


def plain_statistics(text):
    w = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    often = {x for x, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, x in enumerate(windows) if x in often for k in range(5)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices(["a", "b", "é", "漢 ", " ", "\n", "#", "a b\n", "\r\n"], k=rng.randrange(120)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "a"), (904, "same line\n" * 50), (905, "x" * 200_000)]
    got = documents(spark, rows).select("doc_id", quality.rule_statistics("text").alias("s")).collect()
    assert {r.doc_id: tuple(r.s) for r in got} == {i: plain_statistics(t) for i, t in rows}


def test_forest_rejects_held_out_anomalies(spark):
    rng = random.Random(3)
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(40, 200)))

    def bad():  # each with its own share of symbols and its own word length
        share, longest = rng.random() ** 2 + 0.05, rng.randrange(2, 30)
        return " ".join("#$%&"[: rng.randrange(1, 5)] * (rng.random() < share) + "a" * rng.randrange(1, longest) + str(i) for i in range(rng.randrange(40, 200)))

    rows = [(i, bad() if i % 20 == 0 else good()) for i in range(2000)]
    measured = documents(spark, rows).select("doc_id", quality.rule_statistics("text").alias("statistics"))
    labels = spark.createDataFrame([(i, int(i % 20 != 0)) for i in range(1000)] + [(7, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality_model(measured, labels)
    kept = {r.doc_id: r.k for r in measured.where("doc_id >= 1000").select("doc_id", model.keeps(F.col("statistics")).alias("k")).collect()}
    assert sum(kept[i] for i in kept if i % 20) >= 0.97 * 950
    assert sum(not kept[i] for i in kept if i % 20 == 0) >= 40


def test_without_rows_or_labels_only_fixed_rules_reject(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    for rows in ([], [(1, None), (2, " ".join(map(str, range(30))))]):
        measured = documents(spark, rows).select("doc_id", quality.rule_statistics("text").alias("statistics"))
        model = quality.fit_quality_model(measured, none)
        assert [r.doc_id for r in measured.where(model.keeps(F.col("statistics"))).collect()] == [2][: len(rows)]
