import random

import numpy as np
import pyarrow as pa

from routelens.llm import near_duplicates
from tests.llm.plain import documents, words


def shingle_set(text, n):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(text)]
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}


def brute_components(rows, n, percent):
    """Smallest reachable id of every document, by comparing all pairs."""
    sets = [(i, shingle_set(t, n)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[k + 1 :]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def check(spark, rows, n):
    got = near_duplicates.groups(documents(spark, rows), n, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_components(rows, n, 80)
    assert len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert n != 2 or all(r.n_shingles == len(shingle_set(dict(rows)[r.doc_id], 2)) for r in got)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]

    def edited(text, changes):
        text = list(text)
        for _ in range(changes):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        return text

    texts = []
    for _ in range(6):  # copies at every distance around the limit
        original = rng.choices(vocabulary, k=120)
        texts += [edited(original, rng.randrange(22)) for _ in range(25)]
    texts += [rng.choices(vocabulary, k=60) for _ in range(40)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    check(spark, rows, 2)


def test_links_far_from_the_bucket_centre_are_found(spark):
    """Many pairs of close copies, each pair too far from the common original and from
    the other pairs: only a complete comparison within large buckets links them."""
    rng = random.Random(6)
    original = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(original))]
    for i in range(1, 300, 2):
        changed = list(original)
        for at in rng.sample(range(200), 26):
            changed[at] = f"x{i}-{at}"
        rows.append((i, " ".join(changed)))
        for at in rng.sample(range(200), 8):
            changed[at] = f"y{i}-{at}"
        rows.append((i + 1, " ".join(changed)))
    check(spark, rows, 2)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "oNE"), (6, "one two"), (7, "One\ttwo"), (8, "É x"), (9, "é x"), (10, "a b c d")]
    for n in (2, 5):
        check(spark, rows, n)
    assert near_duplicates.groups(documents(spark, [])).count() == 0
    repeated = near_duplicates.groups(documents(spark, [(1, "a b c"), (1, "a b c"), (None, "a b c")]), 2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in repeated)[1:] == [(1, 1, True)] * 2


def test_bitmaps_never_exceed_the_difference():
    rng = np.random.default_rng(1)
    texts = [" ".join(f"t{i}" for i in rng.integers(0, 400, n)) for n in (0, 1, 5, 80, 300, 3000)]
    h, first = near_duplicates.distinct_shingles(pa.array(texts), 2)
    bits = near_duplicates.bitmaps(h, first)
    for i in range(len(texts)):
        for j in range(len(texts)):
            differ = sum(int(x).bit_count() for x in (bits[i] ^ bits[j]).view(np.uint64))
            assert differ <= len(np.setxor1d(h[first[i] : first[i + 1]], h[first[j] : first[j + 1]]))


def test_every_place_of_a_sketch_is_filled():
    h, first = near_duplicates.distinct_shingles(pa.array(["a", "a b", " ".join(map(str, range(500)))]), 2)
    assert (near_duplicates.sketch(h, first) != np.iinfo(np.uint64).max).all()
