import math
import random
from collections import Counter

import pytest

from routelens.llm import lm_scoring
from tests.llm.plain import documents, words


def plain_score(text, rows, targets):
    """Mean loss difference from plain dictionaries of words and pairs."""
    total = []
    wanted = [words(t) for i, t in rows if i in targets]
    everything = [words(t) for _, t in rows]
    seen, pairs_seen = Counter(w for t in everything for w in t), Counter()
    vocabulary = {w for w, n in seen.items() if n >= 2}
    known = lambda w: w if w in vocabulary else None
    for t in everything:
        pairs_seen.update(zip(map(known, t), map(known, t[1:])))
    kept = {p for p, n in pairs_seen.items() if n >= 2}
    w = [known(x) for x in words(text)]
    for texts in (wanted, everything):
        one = Counter(known(x) for t in texts for x in t)
        two = Counter(p for t in texts for p in zip(map(known, t), map(known, t[1:])))
        n, loss = sum(one.values()), 0.0
        for i, word in enumerate(w):
            chance = (one[word] + 0.5) / (n + 0.5 * (len(vocabulary) + 1))
            if i:
                pair = (w[i - 1], word)
                chance = ((two[pair] if pair in kept else 0) + lm_scoring.SMOOTHING * chance) / (one[w[i - 1]] + lm_scoring.SMOOTHING)
            loss -= math.log(chance)
        total.append(loss / len(w))
    return total[0] - total[1]


def test_scores_equal_plain_models_and_rank_targets_lower(spark):
    rng = random.Random(11)
    styles = [[f"{s}{i}" for i in range(40)] for s in "xy"]
    rows = [(i, " ".join(rng.choices(styles[i % 2], k=rng.randrange(5, 60)))) for i in range(200)]
    targets = set(range(0, 100, 2))
    docs = documents(spark, rows + [(900, None), (901, "")])
    wanted = spark.createDataFrame([(i,) for i in targets] + [(None,)], "doc_id long")
    got = {r.doc_id: r for r in lm_scoring.scores(docs, wanted).collect()}
    for i, text in rows[:12]:
        assert got[i].score == pytest.approx(plain_score(text, rows, targets), abs=1e-9)
    held = range(100, 200)
    assert max(got[i].score for i in held if i % 2 == 0) < min(got[i].score for i in held if i % 2)
    assert got[900].score is None and got[901].score is None and got[901].n_words == 0


def test_empty_corpus(spark):
    docs = documents(spark, [])
    assert lm_scoring.scores(docs, docs).count() == 0


def test_repeated_words_and_pairs_count_however_large_the_corpus_is(spark, monkeypatch):
    """Two uses among 1.6 million words still tell a target's words from others."""
    monkeypatch.setattr(lm_scoring, "BLOCK_WORDS", 300_000)
    rows = [(i, "common " * 16_000) for i in range(100)]
    rows += [(200, "rare topic"), (201, "rare topic"), (202, "other thing"), (203, "other thing")]
    wanted = spark.createDataFrame([(200,), (201,)], "doc_id long")
    got = {r.doc_id: r.score for r in lm_scoring.scores(documents(spark, rows), wanted).collect()}
    assert len(got) == len(rows)
    for i in (0, 200, 202):
        assert got[i] == pytest.approx(plain_score(dict(rows)[i], rows, {200, 201}), abs=1e-9)
    assert got[200] == got[201] < got[202] == got[203]
