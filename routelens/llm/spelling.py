"""Spelling variants: words one edit away from a much more frequent word.

Words are counted over all texts. Two words are near if one inserted, deleted or
replaced character turns one into the other. Such an edit raises the count of at
most one letter and lowers that of at most one other. So words are arranged in a
trie by how often they hold each group of letters, and a depth-first walk of pairs
of nodes may spend one surplus and one deficit; the words at the leaves it reaches
are compared themselves.

Spark spreads the trie by its first levels: every word is stored below one node,
and visits the nodes that one edit can reach. Nodes with many words are cut into
parts of a fixed size, so no task holds more than one part and its visitors.

Null and empty texts have no words. Rows that repeat a document count again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from routelens.llm.tables import written

#: Letters are grouped by code point: into 3 groups for the upper levels of the
#: trie, which Spark spreads, and into 32 for those within a task.
UPPER_GROUPS, GROUPS = 3, 32

#: Words stored in a part of a node, and words that visit it at a time.
STORED, VISITORS = 20_000, 100_000

#: Pairs handled at a time, and characters of words compared at a time.
PAIRS, CHARACTERS = 1 << 18, 1 << 19

_BITS = 21


def count_words(documents: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """The words of all texts with their number of occurrences: word, n.

    A word is a run of the letters a-z (capitals count as these) and U+00C0 to U+00FF.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{max(least_length, 1)},}}").findall

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                held.update(runs((text.as_py() or b"").lower().decode()))  # of bytes, only A-Z change
                if len(held) > 200_000:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    def rows(held: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    found = documents.select("text").mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: pa.Array, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each word holds each group of letters; all characters, and where words start in them."""
    characters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(words)), lengths)
    counts = np.bincount(row * groups + characters % groups, minlength=len(words) * groups)
    return counts.reshape(-1, groups), characters, np.append(0, np.cumsum(lengths))


@F.arrow_udf(LongType())
def _upper_node(words: pa.Array) -> pa.Array:
    """The word's node after the upper levels: its counts, side by side in one number."""
    counts = np.minimum(letter_counts(words, UPPER_GROUPS)[0], (1 << _BITS) - 1)
    return pa.array(counts @ (1 << _BITS * np.arange(UPPER_GROUPS)[::-1]))


def _reachable(node: Column) -> Column:
    """The node and those that one edit can lead to, of each two only the greater."""
    one = [1 << _BITS * i for i in range(UPPER_GROUPS)]
    steps = {0, *one} | {a - b for a in one for b in one if a > b}
    return F.array(*(node + F.lit(s) for s in sorted(steps)))


class _Trie:
    """Rows of counts as a trie; a node of depth d stands for one beginning of d counts."""

    def __init__(self, counts: np.ndarray) -> None:
        packed = np.ascontiguousarray(np.minimum(counts, 255).astype(np.uint8)).view(f"V{counts.shape[1]}").ravel()
        self.order = np.argsort(packed, kind="stable") if len(packed) else np.zeros(0, np.int64)
        rows = packed[self.order].view(np.uint8).reshape(-1, counts.shape[1])
        differs = np.ones((len(rows), counts.shape[1] + 1), bool)
        differs[1:, :-1] = rows[1:] != rows[:-1]
        at = differs.argmax(1)
        at[:1] = 0
        leaf = at < counts.shape[1]
        self.first = np.append(np.flatnonzero(leaf), len(rows))
        self.rows, at = rows[leaf].astype(np.int16), at[leaf]
        at[:1] = -1
        self.starts = [np.flatnonzero(at < d) for d in range(counts.shape[1] + 1)]
        self.children = [np.append(np.searchsorted(below, here), len(below)) for here, below in zip(self.starts, self.starts[1:])]


def _crossed(first_a: np.ndarray, n_a: np.ndarray, first_b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row, every pair of one of its n_a and one of its n_b: row, a, b."""
    total = n_a * n_b
    row = np.repeat(np.arange(len(total)), total)
    at = np.arange(len(row)) - np.repeat(np.cumsum(total) - total, total)
    return row, first_a[row] + at // n_b[row], first_b[row] + at % n_b[row]


def _pieces(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about `most`."""
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, "right")))
        yield slice(first, last)
        first = last


def near_leaves(a: _Trie, b: _Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves whose counts differ by one surplus and one deficit at most."""
    zero = np.zeros(min(len(a.rows), len(b.rows), 1), np.int64)
    todo = [(0, zero, zero, zero, zero)]
    while todo:
        depth, u, v, over, under = todo.pop()
        if depth == len(a.children):
            yield u, v
            continue
        below_a, below_b = a.children[depth], b.children[depth]
        n_a, n_b = below_a[u + 1] - below_a[u], below_b[v + 1] - below_b[v]
        for piece in _pieces(n_a * n_b, PAIRS):
            row, i, j = _crossed(below_a[u[piece]], n_a[piece], below_b[v[piece]], n_b[piece])
            change = b.rows[b.starts[depth + 1][j], depth] - a.rows[a.starts[depth + 1][i], depth]
            more, less = over[piece][row] + np.maximum(change, 0), under[piece][row] + np.maximum(-change, 0)
            able = (more <= 1) & (less <= 1)
            if able.any():
                todo.append((depth + 1, i[able], j[able], more[able], less[able]))


class _Words:
    """Some words as one array of characters, with their trie."""

    def __init__(self, words: pa.Array) -> None:
        counts, self.characters, ends = letter_counts(words, GROUPS)
        self.start, self.length = ends[:-1], np.diff(ends)
        self.trie = _Trie(counts)
        padded = np.concatenate([self.characters, np.zeros(3, np.uint32)]).astype(np.uint64)
        triple = padded[:-2] | padded[1:-1] << np.uint64(_BITS) | padded[2:] << np.uint64(2 * _BITS)
        # The first and last three letters; one edit leaves one of the two as it was.
        self.head, self.tail = triple[self.start], triple[np.maximum(ends[1:] - 3, 0)]


def _one_edit(a: _Words, i: np.ndarray, b: _Words, j: np.ndarray) -> np.ndarray:
    """Whether the words i of a and j of b differ by exactly one edit."""
    near = np.zeros(len(i), bool)
    close = np.abs(a.length[i] - b.length[j]) <= 1
    close &= (a.head[i] == b.head[j]) | (a.tail[i] == b.tail[j]) | (np.minimum(a.length[i], b.length[j]) < 6)
    left = np.flatnonzero(close)
    left = left[np.argsort(a.length[i[left]], kind="stable")]
    for piece in _pieces(a.length[i[left]] + 1, CHARACTERS):
        pair = left[piece]
        x, y, n, m = a.start[i[pair]], b.start[j[pair]], a.length[i[pair]], b.length[j[pair]]
        both = np.minimum(n, m)
        step = np.arange(both.max() + 1)
        inside = step < both[:, None]

        def agreeing(p: np.ndarray, q: np.ndarray) -> np.ndarray:
            same = inside & (a.characters[np.where(inside, p, 0)] == b.characters[np.where(inside, q, 0)])
            return same.argmin(1)

        ahead = agreeing(x[:, None] + step, y[:, None] + step)
        behind = agreeing((x + n - 1)[:, None] - step, (y + m - 1)[:, None] - step)
        near[pair] = (ahead + behind >= np.maximum(n, m) - 1) & ((n != m) | (ahead < n))
    return near


def near_words(a: _Words, b: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of a word of a and a word of b that are one edit apart."""
    for u, v in near_leaves(a.trie, b.trie):
        n_u, n_v = np.diff(a.trie.first)[u], np.diff(b.trie.first)[v]
        for piece in _pieces(n_u * n_v, PAIRS):
            _, i, j = _crossed(a.trie.first[u[piece]], n_u[piece], b.trie.first[v[piece]], n_v[piece])
            i, j = a.trie.order[i], b.trie.order[j]
            near = _one_edit(a, i, b, j)
            if near.any():
                yield i[near], j[near]


def _best_near(stored: pa.Table, visitors: pa.Table) -> pa.Table:
    """For each word with near words among the others: how many, and the most frequent."""
    a, b = stored["word"].combine_chunks(), visitors["word"].combine_chunks()
    words = pa.concat_arrays([a, b])
    place = pc.rank(words, tiebreaker="dense").to_numpy().astype(np.int64)
    n = np.concatenate([stored["n"].to_numpy(), visitors["n"].to_numpy()])
    at_home = visitors["at_home"].to_numpy(zero_copy_only=False)
    mine, other = [], []
    for i, j in near_words(_Words(a), _Words(b)) if len(a) and len(b) else ():
        once = ~at_home[j] | (place[i] < place[j + len(a)])  # below one node, each of two words visits the other
        i, j = i[once], j[once] + len(a)
        mine += [i, j]
        other += [j, i]
    mine, other = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (mine, other))
    order = np.lexsort((place[other], -n[other], mine))
    found, first, near = np.unique(mine[order], return_index=True, return_counts=True)
    best = other[order][first]
    return pa.table({"word": words.take(pa.array(found)), "near": near, "form": words.take(pa.array(best)), "form_n": n[best]})


def near_summary(words: DataFrame) -> DataFrame:
    """Each word that has near words: n_near, how many; form and form_n, the most frequent
    of them, of equal ones the first in code-point order. `words` has distinct words and n."""
    homes = written(words.select("word", "n", _upper_node("word").alias("node")), "spelling-words")
    sizes = homes.groupBy("node").agg(F.count("*").alias("words"))
    visits = sizes.select(F.explode(_reachable(F.col("node"))).alias("node"), F.col("words").alias("visitors"))
    cuts = sizes.join(visits.groupBy("node").agg(F.sum("visitors").alias("visitors")), "node").select(
        "node", F.ceil(F.col("words") / STORED).alias("parts"), F.ceil(F.col("visitors") / VISITORS).alias("turns")
    )
    cuts = written(cuts, "spelling-nodes")  # few rows, which Spark can then see

    def one_of(count: str) -> Column:
        return F.pmod(F.xxhash64("word"), F.col(count))

    def each_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    stored = homes.join(cuts, "node").select("word", "n", "node", one_of("parts").alias("part"), each_of("turns").alias("turn"))
    visitors = homes.withColumn("home", F.col("node")).withColumn("node", F.explode(_reachable(F.col("node")))).join(cuts, "node")
    visitors = visitors.select("word", "n", (F.col("home") == F.col("node")).alias("at_home"), "node", one_of("turns").alias("turn"), each_of("parts").alias("part"))
    keys = ["node", "part", "turn"]
    stored = stored.toDF(*stored.columns)  # columns of its own, as both sides come from one table
    found = stored.groupBy(*keys).cogroup(visitors.groupBy(*keys)).applyInArrow(_best_near, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with its usual form: word, form, root, n, n_near and form_n.

    `form` is the word's most frequent near word, if that is at least `ratio` times as
    frequent, else null; `root` follows the forms to the last. `words` has distinct words
    and their n, as `count_words` returns them."""
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = written(words.select("word", "n"), "spelling-counts")
    formed = F.col("form_n") >= ratio * F.col("n")
    judged = words.join(near_summary(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(formed, F.col(c)).alias(c) for c in ("form", "form_n"))
    )
    judged = written(judged, "spelling-forms")
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    # Every step multiplies n, so chains are short; each turn doubles the steps taken.
    most, steps = words.agg(F.max("n")).first()[0] or 0, 1
    while ratio**steps < most:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
        steps *= 2
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
