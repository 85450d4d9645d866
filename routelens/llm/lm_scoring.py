"""Cross-entropy difference: how much better a text fits a target than the corpus.

Two bigram models share one vocabulary, one set of word pairs and one smoothing:
one counts target documents, the other all documents. Words and pairs that occur
once share the count of all others. Each word's loss under the background model is
taken from its loss under the target model, and the mean over a document's words is
its score: below 0, the text is closer to the target.

No task holds a whole model. Documents are gathered into blocks, which ask for the
counts of their own words and pairs: a block sends each of its keys once, so even the
commonest word is asked for once a block. Ranges of keys are added up over all blocks,
and each block gets back the counts of just what it asked for.

Documents without words score null. Null ids are scored, but are never targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelens.llm.tables import written
from routelens.llm.words import mix, row_slices, split_words

#: Words from which a block is full; a longer document is a block of its own.
BLOCK_WORDS = 1_000_000

#: Keys that meet in one range at most, on average, and the bits of the fewest ranges.
RANGE_KEYS, RANGE_BITS = 4_000_000, 9

#: Weight of the word's own frequency against the pairs seen.
SMOOTHING = 20.0

#: The documents' ids and numbers of words. `at` has each word's place in `names`, the
#: block's different words in ascending order.
_BLOCK = "block long, size long, doc_id array<long>, n array<long>, at binary, names binary"
_ASKED = "range long, block long, keys binary, seen binary, wanted binary"
#: What a block is told: its target documents (`part` is the id), then the counts of its
#: words and of its pairs (`part` is the range).
_TOLD = "block long, about string, part long, seen binary, wanted binary"
_SUMS = ("kept", "kept_seen", "kept_wanted", "all_seen", "all_wanted")
_ANSWER = ", ".join([_TOLD, *(f"{c} long" for c in _SUMS)])
_SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"

_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _table(columns: dict, schema: str) -> pa.Table:
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.table({name: pa.array(columns[name], _TYPES[kind]) for name, kind in fields})


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, the lowest byte of all of them first."""
    planes = np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], n * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).reshape(-1).view(np.int64)


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents gathered into blocks."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = made = 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal size, made
            ids, n, hashes = zip(*held)
            names, at = np.unique(np.concatenate(hashes), return_inverse=True)
            key = (TaskContext.get().partitionId() << 32) | made
            row = {"block": key, "size": size, "doc_id": sum(ids, []), "n": np.concatenate(n), "at": _pack(at), "names": names.tobytes()}
            held.clear()
            size, made = 0, made + 1
            return _table({k: [v] for k, v in row.items()}, _BLOCK).to_batches()

        for batch in batches:
            for first, last in row_slices(batch.column(1)):
                part = batch.slice(first, last - first)
                words = split_words(part.column(1))
                if held and size + len(words.hash) > BLOCK_WORDS:
                    yield from block()
                held.append((part.column(0).to_pylist(), words.counts, words.hash))
                size += len(words.hash)
        if held:
            yield from block()

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(gather, _BLOCK)


class _Block:
    """A block with what it has been told so far."""

    def __init__(self, rows: pa.Table, told: pa.Table) -> None:
        row = rows.to_pylist()[0]
        self.key, self.ids, self.n = row["block"], row["doc_id"], np.array(row["n"], np.int64)
        self.at, self.names = _unpack(row["at"]), np.frombuffer(row["names"], np.uint64)
        self.document = np.repeat(np.arange(len(self.n)), self.n)
        self.told = told.sort_by("part")
        targets = set(self._about("target")["part"].to_pylist())
        self.wanted = np.array([i in targets for i in self.ids], bool)[self.document]

    def _about(self, what: str) -> pa.Table:
        return self.told.filter(pc.equal(self.told["about"], what))

    def counts(self, what: str) -> np.ndarray:
        """Of each key in order: its count in target and in all documents."""
        told = self._about(what)
        return np.stack([np.concatenate([np.zeros(0, np.int64), *map(_unpack, told[c].to_pylist())]) for c in ("wanted", "seen")])

    def second(self) -> np.ndarray:
        """Positions of the words that follow another one in their document."""
        return np.flatnonzero(self.document[1:] == self.document[:-1]) + 1

    def keys(self, what: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block's different words, or pairs of neighbours in which all rare words
        are one; the place of each occurrence among them, and whether a target has it."""
        if what == "word":
            return self.names, self.at, self.wanted
        known = np.where(self.counts("word")[1] > 0, self.names, np.uint64(0))
        second = self.second()
        pairs = mix(mix(known)[self.at[second - 1]] * np.uint64(31) + known[self.at[second]])
        return *np.unique(pairs, return_inverse=True), self.wanted[second]


def _told(blocks: DataFrame, told: DataFrame, what: str, n_words: int) -> DataFrame:
    """For each block and range of keys, how often the block's words or pairs occur in
    all and in target documents, in the keys' order; 0 for those that occur once. The
    first answer of a range also has the sums of all its keys and of the repeated ones."""
    shift = np.uint64(64 - max(RANGE_BITS, (n_words // RANGE_KEYS).bit_length()))

    def ask(rows: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(rows, told)
        keys, at, wanted = block.keys(what)
        ranges = (keys >> shift).astype(np.int64)
        first = np.flatnonzero(np.diff(ranges, prepend=-1))
        columns = {"keys": np.diff(keys, prepend=np.uint64(0)), "seen": np.bincount(at, minlength=len(keys)), "wanted": np.bincount(at[wanted], minlength=len(keys))}
        columns["keys"][first] = keys[first]
        cut = {name: [_pack(c[a:b]) for a, b in zip(first, [*first[1:], len(keys)])] for name, c in columns.items()}
        return _table({"range": ranges[first], "block": [block.key] * len(first), **cut}, _ASKED)

    def add_up(rows: pa.Table) -> pa.Table:
        asked = [np.cumsum(_unpack(k).view(np.uint64)) for k in rows["keys"].to_pylist()]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        # Sums of whole numbers below 2^53 are exact as doubles.
        seen, wanted = (np.bincount(at, np.concatenate([*map(_unpack, rows[c].to_pylist())]), len(keys)).astype(np.int64) for c in ("seen", "wanted"))
        kept = seen > 1
        sums = dict(zip(_SUMS, map(int, (kept.sum(), seen[kept].sum(), wanted[kept].sum(), seen.sum(), wanted.sum()))))
        parts = np.split(at, np.cumsum([len(k) for k in asked])[:-1])
        columns = {"block": rows["block"].to_pylist(), "about": [what] * len(parts), "part": rows["range"].to_pylist()}
        columns |= {name: [_pack((c * kept)[p]) for p in parts] for name, c in (("seen", seen), ("wanted", wanted))}
        return _table(columns | {c: [n] + [0] * (len(parts) - 1) for c, n in sums.items()}, _ANSWER)

    asked = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(ask, _ASKED)
    return written(asked.groupBy("range").applyInArrow(add_up, _ANSWER), f"{what}-counts")


def scores(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Every document's doc_id, n_words, target_loss and background_loss (means per
    word) and their difference, `score`. The background model counts all of `docs`, the
    target model those whose doc_id `targets` has."""
    blocks = written(_blocks(docs), "word-blocks")
    ids = targets.select(F.col("doc_id").cast("long").alias("part"))
    found = blocks.select("block", F.explode("doc_id").alias("part")).join(ids, "part", "left_semi")
    none = F.lit(None).cast("binary")
    told = written(found.select("block", F.lit("target").alias("about"), "part", none.alias("seen"), none.alias("wanted")), "targets")
    n_words = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    words = _told(blocks, told, "word", n_words)
    size, seen, wanted, all_seen, all_wanted = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in _SUMS)).first()
    totals = np.array([[all_wanted], [all_seen]], np.float64)
    others = totals - [[wanted], [seen]]
    told = told.unionByName(words.select(told.columns))
    told = told.unionByName(_told(blocks, told, "pair", n_words).select(told.columns))

    def score(rows: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(rows, told)
        count = block.counts("word")
        count = np.where(count[1] > 0, count, others)
        chance = ((count + 0.5) / (totals + 0.5 * (size + 1)))[:, block.at]
        second = block.second()
        pair = block.counts("pair")[:, block.keys("pair")[1]]
        chance[:, second] = (pair + SMOOTHING * chance[:, second]) / (count[:, block.at[second - 1]] + SMOOTHING)
        target, background = (np.bincount(block.document, x, len(block.n)) / np.maximum(block.n, 1) for x in -np.log(chance))
        means = {"target_loss": target, "background_loss": background, "score": target - background}
        means = {name: pa.array(x, pa.float64(), mask=block.n == 0) for name, x in means.items()}
        return _table({"doc_id": block.ids, "n_words": block.n, **means}, _SCORES)

    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, _SCORES)
