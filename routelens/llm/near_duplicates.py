"""Near-duplicate documents by MinHash, with fast similarity sketching.

A document is its set of distinct word shingles, A-Z in lower case. Sketching runs
in rounds: each hashes every shingle to one place of the sketch and keeps the least
value there, and a document leaves once all its places are filled. From the round
numbered like the sketch's length on, each round fills one place from all shingles,
so none stays empty. Documents that share a band of the sketch are candidates; full
sets then confirm or refute each link.

Documents with equal sets are one class, represented by its smallest id. In a
bucket, each class meets the bucket's centre: the class that shares most bands with
others, as an original does with its edited copies. Where this leaves a bucket in
several groups, all classes of different groups meet. A bitmap of each set bounds how
much two sets differ at least, and pairs beyond the limit never leave the join; no
pair that could be a link is passed over, however large its bucket is.

With fewer words than a shingle has, the whole text is one shingle. Documents
without words, or without id, are alone. Rows that repeat an id are one document,
which has the links of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelens.llm.tables import written
from routelens.llm.words import mix, row_slices, runs_of, split_words

#: Sketch length and places in a band: a pair of similarity 0.8 shares no band with
#: a chance of 5e-8.
PLACES, BAND = 128, 4

#: 64-bit parts of a set's bitmap. Sets of up to some 1,300 shingles are told apart
#: well by 16; larger ones are compared in full more often.
BITMAP = 16

_EMPTY = np.iinfo(np.uint64).max


def distinct_shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles by hash, sorted, and where each one's begin."""
    words = split_words(column, lower=True)
    at, h = runs_of(words, n)
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = np.zeros(len(short), np.uint64)
    for i in range(n - 1):
        more = counts[short] > i
        whole[more] = mix(whole[more] + words.hash[words.first[short[more]] + i] + np.uint64(i + 1))
    owner = np.concatenate([words.document[at], short])
    order = np.argsort(owner, kind="stable")
    h, owner = np.concatenate([h, whole])[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(column) + 1))
    for a, b in zip(first[:-1], first[1:]):
        h[a:b].sort()
    fresh = np.ones(len(h), bool)
    fresh[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return h[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]


def sketch(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of PLACES values for each document; two documents agree in a place with
    the chance of their similarity."""
    out = np.full((len(first) - 1, PLACES), _EMPTY, np.uint64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for i in range(2 * PLACES):
        if not len(shingles):
            break
        value = mix(shingles + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = value % np.uint64(PLACES) if i < PLACES else np.uint64(i - PLACES)
        least = np.full(out.size, _EMPTY, np.uint64)
        np.minimum.at(least, owner * PLACES + np.asarray(place, np.int64), value)
        out = np.where(out == _EMPTY, least.reshape(out.shape), out)
        open_ = (out == _EMPTY).any(1)[owner]
        shingles, owner = shingles[open_], owner[open_]
    return out


def bitmaps(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of BITMAP numbers for each document: a bit is set if an odd number of
    shingles fall on it. Two sets differ in at least as many shingles as bits."""
    cells = 64 * BITMAP
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = owner * cells + (mix(shingles) % np.uint64(cells)).astype(np.int64)
    odd = np.bincount(at, minlength=(len(first) - 1) * cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, BITMAP)


def _sketched(docs: DataFrame, n: int) -> DataFrame:
    """Per document: its number of shingles, two hashes of the set, its bands and bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch.column(1), rows=4096):
                h, first = distinct_shingles(batch.column(1).slice(start, end - start), n)
                sums = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(h ^ np.uint64(k)))])[first]) for k in (1, 2)]
                places = sketch(h, first)
                bands = np.repeat(np.arange(PLACES // BAND, dtype=np.uint64)[None], len(places), 0)
                for i in range(BAND):
                    bands = mix(bands * np.uint64(31) + places[:, i::BAND])
                columns = [batch.column(0).slice(start, end - start), pa.array(np.diff(first))]
                columns += [pa.array(x.view(np.int64)) for x in sums]
                for numbers in (bands, bitmaps(h, first)):
                    offsets = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers.ravel().view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>")


def linked(n: int, percent: int) -> Column:
    """Whether the sets of `text_a` and `text_b` have that similarity, in percent."""

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for start, end in row_slices(a):
            (h, p), (g, q) = (distinct_shingles(c.slice(start, end - start), n) for c in (a, b))
            for i in range(end - start):
                x, y = h[p[i] : p[i + 1]], g[q[i] : q[i + 1]]
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compare, "boolean")("text_a", "text_b")


def _confirmed(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    texts = [docs.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab"]
    return pairs.join(texts[0], "a").join(texts[1], "b").where(linked(n, percent)).select(*pairs.columns)


def connected(links: DataFrame) -> DataFrame:
    """The smallest reachable id (`root`) of every linked id (`node`), by star
    contraction: nodes hand their larger neighbours, then all, to the smallest one
    they know, until every node knows its root alone."""

    def way(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))

    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        ways = links.select(F.inline(F.array(way("a", "b"), way("b", "a"))))
        known = ways.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        if not known.agg(F.count_if(F.expr("least < a and n > 1"))).first()[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        least = known.select("a", F.least("least", "a").alias("least"))
        links = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        moved = links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")
        moved = moved.select(F.inline(F.array(way("a", "least"), way("b", "least")))).where("a != b")
        links = written(moved.distinct(), "links")


def groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Every document's n_shingles, component_id (the smallest id reachable over
    links, its own included) and kept (whether that is its own)."""
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    known = docs.where("doc_id is not null")
    sketches = written(_sketched(docs, shingle), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    filled = sketches.where("doc_id is not null and n_shingles > 0")
    classes = written(filled.groupBy(*sets).agg(F.min(F.struct("doc_id", "bands", "bits")).alias("first")), "classes")
    buckets = classes.select(F.explode("first.bands").alias("band"), F.col("first.doc_id").alias("id"), "n_shingles")
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = written(buckets.join(shared, "band"), "buckets")
    central = buckets.groupBy("id").agg(F.sum("n").alias("met"))
    centre = buckets.join(central, "id").groupBy("band").agg(F.max(F.struct("met", F.col("id").alias("a"), F.col("n_shingles").alias("size_a"))).alias("top"))

    alike = f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
    pairs = buckets.join(centre, "band").select("top.*", F.col("id").alias("b"), F.col("n_shingles").alias("size_b"))
    pairs = pairs.where("a != b").where(alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    roots = connected(_confirmed(pairs, known, shingle, percent))

    placed = buckets.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id"))
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("size"))
    apart = sizes.groupBy("band").agg(F.max(F.struct("size", "root")).root.alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    bits = classes.select(F.col("first.doc_id").alias("id"), *(F.col("first.bits")[i].alias(f"bits{i}") for i in range(BITMAP)))
    placed = written(placed.join(apart, "band").select("band", "id", "n_shingles", "root", "largest").join(bits, "id"), "apart")

    # One side leaves out each bucket's largest group, whose classes needn't meet.
    def side(name: str, placed: DataFrame) -> DataFrame:
        renamed = [F.col(f"bits{i}").alias(f"bits{i}_{name}") for i in range(BITMAP)]
        renamed += [F.col(c).alias(f"{new}_{name}") for c, new in (("n_shingles", "size"), ("root", "root"), ("largest", "largest"))]
        return placed.select("band", F.col("id").alias(name), *renamed)

    differ = " + ".join(f"bit_count(bits{i}_a ^ bits{i}_b)" for i in range(BITMAP))
    rest = side("a", placed.where("root != largest")).join(side("b", placed), "band")
    rest = rest.where("root_a != root_b and (a < b or root_b = largest_b)").where(alike)
    # Sets of similarity s differ in (1 - s) / (1 + s) of their sizes' sum.
    rest = rest.where(f"{100 + percent} * ({differ}) <= {100 - percent} * (size_a + size_b)")
    in_order = [f(f"{of}a", f"{of}b").alias(f"{of}{to}") for of in ("", "root_") for f, to in ((F.least, "a"), (F.greatest, "b"))]
    rest = rest.select(*in_order).distinct()
    # These links join whole groups, so only the groups' roots are connected anew.
    more = _confirmed(rest, known, shingle, percent).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    joined = connected(more).select(F.col("node").alias("root"), F.col("root").alias("joined"))

    same = classes.select(*sets, F.col("first.doc_id").alias("id")).join(roots, F.col("id") == F.col("node"), "left")
    same = same.select(*sets, F.coalesce("root", "id").alias("root")).join(joined, "root", "left")
    same = same.select(*sets, F.coalesce("joined", "root").alias("root"))
    own = sketches.select("doc_id", *sets).join(same, sets, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("root"))
    out = own.select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
