import random

from pyspark.sql import functions as F

from routelens.llm import repeats
from tests.llm.plain import documents, words


def brute(rows):
    """Words left and number removed per document, from all windows in order."""
    earliest, out = {}, {}
    for i, text in sorted(rows):
        w = words(text)
        gone = [False] * len(w)
        for at in range(len(w) - 19):
            if earliest.setdefault(tuple(w[at : at + 20]), (i, at)) != (i, at):
                gone[at : at + 20] = [True] * 20
        out[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    return out


def check(spark, rows):
    got = repeats.remove_repeats(documents(spark, rows), "cut").collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.cut.n_words, r.cut.n_removed, r.cut.kept_text or "") for r in got} == brute(rows)


def test_equals_all_windows(spark):
    rng = random.Random(3)
    shared = [[f"s{k}-{rng.randrange(50)}" for _ in range(rng.choice([19, 20, 21, 45, 130]))] for k in range(12)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randrange(6)):
            text += [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(25))]
            passage = rng.choice(shared)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            text += passage[start : start + rng.choice([15, 20, 33, 200])]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    check(spark, rows)


def test_periodic_and_few_word_texts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("ab", [9, 1], k=rng.randrange(90)))) for i in range(60)]
    rows += [(100, "a " * 300), (101, "a b " * 100), (102, "a b c " * 40), (103, "a " * 20), (104, "b a " * 60)]
    check(spark, rows)


def test_odd_rows(spark):
    text = " ".join(f"é{i}" for i in range(30))
    check(spark, [(1, None), (2, ""), (3, "\t\n"), (4, "word"), (5, text), (6, text), (7, "x " + text + " y")])
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
    same = repeats.remove_repeats(documents(spark, [(1, text), (1, text), (None, text)])).collect()
    assert [r.cut.n_removed for r in same] == [0, 0, 0]


def test_repeats_of_over_a_million_windows(spark):
    line = " ".join(f"w{i}" for i in range(30))
    rows = [(1, "a " * 1_200_000), (2, (line + "\n") * 40_000)]
    got = {r.doc_id: r.cut for r in repeats.remove_repeats(documents(spark, rows)).collect()}
    assert (got[1].n_words, got[1].n_removed, got[1].kept_text) == (1_200_000, 1_199_999, "a")
    assert (got[2].n_words, got[2].n_removed, got[2].kept_text) == (1_200_000, 1_199_970, line)


def test_different_texts_of_one_id(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    texts = ["a b " + passage, "c " * 3 + passage + " d", "short"]
    for rows in ([(7, t) for t in texts], [(7, t) for t in texts] + [(8, passage)] + [(7, texts[0])]):
        got = [(r.text, r.cut.n_removed) for r in repeats.remove_repeats(documents(spark, rows)).collect()]
        removed = dict(got)
        assert len(got) == len(rows) and len(set(got)) == len({t for _, t in rows})
        # The passage stays in one of the two texts and goes from all others.
        assert sorted([removed[texts[0]], removed[texts[1]]]) == [0, 25] and removed["short"] == 0
        assert removed.get(passage, 25) == 25


def test_columns_with_odd_names(spark):
    docs = documents(spark, [(1, "x")]).withColumns({"a.b": F.lit(1), "Cut": F.lit(2), "`": F.lit(3)})
    assert repeats.remove_repeats(docs, "cut_").columns == [*docs.columns, "cut_"]
