import random
import re
from collections import Counter

from routelens.llm import spelling
from tests.llm.plain import documents


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(n, ratio=10):
    near = {w: [x for x in n if is_near(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def check(spark, n, ratio=10):
    words = spark.createDataFrame([(w, c, 1, 2) for w, c in n.items()], "word string, n long, node int, root int").repartition(3)
    got = [tuple(r) for r in spelling.variants(words, ratio).collect()]
    assert len(got) == len(n) and set(got) == brute(n, ratio)


def test_equals_brute_force(spark):
    rng = random.Random(6)
    n = {"".join(rng.choices("abcé", k=rng.randrange(1, 8))): rng.choice([1, 3, 10, 40, 100, 1000, 10_000]) for _ in range(500)}
    check(spark, n)
    check(spark, n, ratio=2)


def test_full_nodes_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "STORED", 7)
    monkeypatch.setattr(spelling, "VISITORS", 11)
    monkeypatch.setattr(spelling, "PAIRS", 50)
    monkeypatch.setattr(spelling, "CHARACTERS", 60)
    rng = random.Random(7)
    check(spark, {"".join(rng.choices("adgj", k=7)): rng.randrange(1, 300) for _ in range(150)})


def test_chains_lead_to_the_last_form(spark):
    n = {"aaaaaaa"[:i] + "bbbbbbb"[i:]: 3 * 10**i for i in range(8)}
    check(spark, n)
    assert {r.root for r in spelling.variants(spark.createDataFrame(n.items(), "word string, n long")).collect()} == {"aaaaaaa"}


def test_very_long_words_and_empty_tables(spark):
    check(spark, {"a" * 300_000: 2, "a" * 300_001: 50, "b" + "a" * 299_999: 1, "ab": 1, "a": 20, "b": 20})
    check(spark, {})
    check(spark, {"single": 4})


def test_words_are_counted_over_all_texts(spark):
    rows = [(1, "Straße STRAßE straße-É É éà÷x"), (1, "Straße"), (2, None), (3, ""), (4, "a1bb\nbb Ωbb " * 1000), (None, "bb")]
    n = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    for length, least in ((1, 1), (2, 2), (6, 1)):
        got = {r.word: r.n for r in spelling.count_words(documents(spark, rows), length, least).collect()}
        assert got == {w: c for w, c in n.items() if len(w) >= length and c >= least}
    assert spelling.count_words(documents(spark, [])).count() == 0
