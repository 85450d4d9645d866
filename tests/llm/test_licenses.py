import random
import re

from pyspark.sql import functions as F

from routelens.llm import licenses
from tests.llm.plain import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute(text, phrases, templates, percent):
    """Phrases by place, and templates whose words one of the blocks holds."""
    w = words(text)
    places = sorted((i, name) for p, name in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split())
    sets = {t: frozenset(words(t)) for t in templates}
    steps = {t: 1 << (len(words(t)) - 1).bit_length() for t in templates}
    steps = {t: max(steps[u] for u in templates if sets[t] <= sets[u]) for t in templates}
    blocks = set()
    for step in set(steps.values()):
        for first in range(0, len(w), step):
            block = set(w[first : first + 2 * step])
            held = [t for t in templates if steps[t] == step and 100 * len(sets[t] & block) >= percent * len(sets[t])]
            for t in held:
                if not any(sets[t] < sets[u] for u in held):
                    blocks.add((first, templates[t], min(2 * step, len(w) - first), len(sets[t] & block) / len(sets[t])))
    return len(w), places, blocks


def check(spark, rows, phrases=licenses.PHRASES, templates=licenses.TEMPLATES, percent=90):
    docs = documents(spark, rows)
    finder = licenses.LicenceFinder(licenses.word_counts(docs, templates), phrases, templates, percent)
    got = docs.select("doc_id", licenses.licences(F.col("text"), finder).alias("found")).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        found = (r.found.n_words, [(p.first, p.licence) for p in r.found.phrases], {(b.first, b.licence, b.words, b.contained) for b in r.found.blocks})
        assert found == brute(texts[r.doc_id], phrases, templates, percent)
    return {r.doc_id: r.found for r in got}


def test_random_blocks_equal_brute_force(spark):
    rng = random.Random(5)
    letters = "abcdefghijkl"
    templates = {" ".join(rng.sample(letters, rng.randrange(2, 10))): f"t{i}" for i in range(12)}
    phrases = {"a b": "ab", "c": "c", "d e d": "ded"}
    rows = [(i, " ".join(rng.choices(letters + "xyzuvw", k=rng.randrange(120)))) for i in range(150)]
    for percent in (60, 90, 100):
        check(spark, rows, phrases, templates, percent)


def test_notices_are_found_and_plain_texts_left_alone(spark):
    grant = next(t for t, name in licenses.TEMPLATES.items() if name == "mit")
    found = check(
        spark,
        [
            (1, "words before\nLicensed under CC BY-NC 4.0.\nand after"),
            (2, "x " * 1000 + grant.upper().replace("free of charge", "free") + " y" * 1000),
            (3, "The public may use this software for any purpose; a licence is not needed."),
            (4, "Apache\x00License, GNU General\nPublic License"),
            (5, "GNU"),
        ],
    )
    assert [b.licence for b in found[1].blocks] == ["cc-by-nc-4.0"]
    assert {b.licence for b in found[2].blocks} == {"mit"}
    assert not found[3].phrases and not found[3].blocks
    assert [p.licence for p in found[4].phrases] == ["apache", "gpl"]


def test_odd_rows(spark):
    check(spark, [(1, None), (2, ""), (3, " \n"), (4, "é" * 10), (5, "mit license " * 50_000), (6, "mit license")])
    docs = documents(spark, [(1, "MIT License"), (1, "MIT License"), (None, None)])
    finder = licenses.LicenceFinder(licenses.word_counts(docs))
    got = docs.select(licenses.licences(F.col("text"), finder).alias("found")).collect()
    assert sorted(len(r.found.phrases) for r in got) == [0, 1, 1]
    empty = documents(spark, [])
    finder = licenses.LicenceFinder(licenses.word_counts(empty))
    assert empty.select(licenses.licences(F.col("text"), finder)).count() == 0
