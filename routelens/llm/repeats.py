"""Removal of repeated passages, found by recompression.

A window is 20 consecutive words of one document. Words go that lie in a window
whose words also start earlier: in a document with a smaller id, or before in the
same one. What counts is the input, not what is left.

Recompression shortens the word sequences in rounds. The first names runs of one
word, the others name pairs, whose members a hash of both sides tells apart. A name
is a hash of what it stands for, so all tasks name equal passages alike without
talking, and differ only near a passage's ends. Each window is filed under the
highest-level symbol that depends on nothing outside of it. Only windows under one
symbol can be equal, and neighbouring windows share it, so Spark compares stretches
of windows instead of single ones: equal stretches repeat as a whole, and only where
stretches under one symbol differ are their windows compared one by one.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``. A null or empty
text has none. Documents without an id stay whole and repeat nothing. Rows that
repeat an id and a text are one document: they don't repeat each other. Different texts
of one id are documents of their own, in an order that depends on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelens.llm.tables import written
from routelens.llm.words import Words, mix, row_slices, runs_of, split_words

WINDOW = 20

#: Rounds after which symbols file windows, the highest first.
LEVELS = (5, 3, 1, 0)

#: In one number: a mark of the text, a stretch's first window and its length.
_LENGTH_BITS, _MARK_AT = 20, 48

_NONE = np.iinfo(np.uint64).max
_STRETCHES = "key long, content long, doc_id long, at long"


class _Symbols:
    """A level's symbols: names, documents, and the words each one depends on."""

    def __init__(self, words: Words) -> None:
        # Words outside of a document stand for its ends: nothing may depend on them.
        self.name, self.document = words.hash, words.document
        self.low = np.arange(len(self.name))
        self.high = self.low + 1
        if len(self.name):
            self._name_runs()

    def _beside(self) -> np.ndarray:
        """Whether each symbol and the next are in one document."""
        return self.document[1:] == self.document[:-1]

    def _seen_left(self) -> np.ndarray:
        return np.concatenate([[-WINDOW], np.where(self._beside(), self.low[:-1], -WINDOW)])

    def _seen_right(self) -> np.ndarray:
        far = np.iinfo(np.int64).max // 2
        return np.concatenate([np.where(self._beside(), self.high[1:], far), [far]])

    def _name_runs(self) -> None:
        """Runs of a word become one symbol; a run ends where both neighbours differ."""
        begins = np.concatenate([[True], (self.name[1:] != self.name[:-1]) | ~self._beside()])
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(begins)) - 1
        low, high = self._seen_left()[first], self._seen_right()[last]
        n = (last - first + 1).astype(np.uint64)
        self.name = np.where(n > 1, mix(self.name[first] + n), self.name[first])
        self.document, self.low, self.high = self.document[first], low, high

    def name_pairs(self, level: int) -> None:
        """One round: a left symbol followed by a right one becomes one symbol. A left
        symbol stays alone if the next is left too, a right one if the last is right."""
        if len(self.name) < 2:
            return
        right = (mix(self.name + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:] & self._beside())
        low = np.where(right, np.minimum(self.low, self._seen_left()), self.low)
        high = np.where(right, self.high, np.maximum(self.high, self._seen_right()))
        low[pair], high[pair] = self.low[pair], np.maximum(self.high[pair], self.high[pair + 1])
        low[pair] = np.minimum(low[pair], self.low[pair + 1])
        self.name = self.name.copy()
        self.name[pair] = mix(self.name[pair] * np.uint64(0x9E3779B97F4A7C15) + self.name[pair + 1])
        stays = np.ones(len(self.name), bool)
        stays[pair + 1] = False
        self.name, self.document, self.low, self.high = self.name[stays], self.document[stays], low[stays], high[stays]


def _file_windows(words: Words, starts: np.ndarray, content: np.ndarray) -> np.ndarray:
    """The symbol that each window is filed under: of the highest level with symbols
    that depend on the window alone, the one of least name; else its own content."""
    key = np.full(len(words.hash), _NONE, np.uint64)
    symbols, found = _Symbols(words), {}
    for level in range(max(LEVELS) + 1):
        if level:
            symbols.name_pairs(level)
        if level in LEVELS:
            inside = (symbols.high - symbols.low <= WINDOW) & (symbols.low >= 0)
            found[level] = mix(symbols.name[inside] + np.uint64(level)), symbols.low[inside], symbols.high[inside]
    for level in LEVELS:
        name, low, high = found[level]
        first = np.maximum(high - WINDOW, 0)
        n = low - first + 1
        spread = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        least = np.full(len(key), _NONE, np.uint64)
        np.minimum.at(least, spread, np.repeat(name, n))
        key = np.where(key == _NONE, least, key)
        if (key[starts] != _NONE).all():
            break
    return np.where(key[starts] == _NONE, content, key[starts])


def _text_marks(words: Words) -> np.ndarray:
    """A number of 15 bits for each document's words, placed above a stretch's position."""
    place = np.arange(len(words.hash)) - words.first[words.document]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hash + place.astype(np.uint64)))])
    return (mix(total[words.first[1:]] - total[words.first[:-1]]) >> np.uint64(49)).astype(np.int64) << _MARK_AT


def _unpacked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text marks, first windows and lengths of stretches."""
    return at >> _MARK_AT << _MARK_AT, (at & ((1 << _MARK_AT) - 1)) >> _LENGTH_BITS, at & ((1 << _LENGTH_BITS) - 1)


def _stretches(ids: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(key, content, doc_id, at) of stretches of windows; the documents ascend by id.
    Content 0 marks stretches that are known to repeat an earlier one here."""
    words = split_words(texts)
    starts, content = runs_of(words, WINDOW)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    owner = words.document[starts]
    within = starts - words.first[owner]
    order = np.argsort(content, kind="stable")
    first = np.concatenate([[True], content[order][1:] != content[order][:-1]])
    earliest = np.empty(len(order), np.int64)
    earliest[order] = order[np.flatnonzero(first)][np.cumsum(first) - 1]
    marks = _text_marks(words)[owner]
    repeats = (ids[owner[earliest]] != ids[owner]) | (marks[earliest] == marks) & (within[earliest] < within)
    key = np.where(repeats, np.uint64(0), _file_windows(words, starts, content))
    breaks = (key[1:] != key[:-1]) | (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(np.concatenate([[True], breaks]))
    # Two windows cover a stretch of up to 20, and so tell its content. Known repeats
    # needn't be told, only fit in the bits of a length.
    length = np.diff(np.append(begin, len(key)))
    most = np.where(repeats[begin], (1 << _LENGTH_BITS) - 1, WINDOW)
    parts = -(-length // most)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin, length, known, most = (np.repeat(x, parts) for x in (begin, length, repeats[begin], most))
    begin, length = begin + nth * most, np.minimum(length - nth * most, most)
    whole = mix(content[begin] * np.uint64(31) + content[begin + length - 1] + length.astype(np.uint64)) | np.uint64(1)
    at = marks[begin] | (within[begin] << _LENGTH_BITS) | length
    own = mix(content[begin] + ids[owner[begin]].astype(np.uint64) + at.astype(np.uint64))
    keys = np.where(known, own, key[begin])
    return keys.view(np.int64), np.where(known, 0, whole).view(np.int64), ids[owner[begin]], at


def _file(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))
            for start, end in row_slices(batch.column(1)):
                part = batch.slice(start, end - start)
                columns = _stretches(np.asarray(part.column(0)), part.column(1))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "content", "doc_id", "at"])

    return docs.mapInArrow(run, _STRETCHES)


def _single_windows(docs: DataFrame) -> DataFrame:
    """The windows of each document's listed stretches, one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch.column(1)):
                part = batch.slice(start, end - start)
                words = split_words(part.column(1))
                starts, content = runs_of(words, WINDOW)
                listed = part.column(2)
                owner = np.repeat(np.arange(len(part)), np.asarray(pc.fill_null(pc.list_value_length(listed), 0)))
                keys, at = (np.asarray(listed.flatten().field(i)) for i in (0, 1))
                mark, first, n = _unpacked(at)
                n = np.where(_text_marks(words)[owner] == mark, n, 0)  # others are of another text of this id
                within = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                owner, keys, mark = np.repeat(owner, n), np.repeat(keys, n), np.repeat(mark, n)
                place = np.searchsorted(starts, words.first[owner] + within)
                columns = [keys, content[place].view(np.int64), np.asarray(part.column(0))[owner], mark | (within << _LENGTH_BITS) | 1]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "content", "doc_id", "at"])

    return docs.mapInArrow(run, _STRETCHES)


def _repeats_earlier() -> Column:
    return F.rank().over(Window.partitionBy("key", "content").orderBy("doc_id", "at")) > 1


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document with repeats, the stretches of windows (`at`) that start earlier."""
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    group = Window.partitionBy("key")
    filed = _file(docs.where("doc_id is not null"))
    compared = filed.withColumn("differ", F.min("content").over(group) != F.max("content").over(group))
    compared = compared.withColumn("repeats", (F.col("content") == 0) | _repeats_earlier())
    marked = written(compared.where("repeats or differ").select("key", "doc_id", "at", "repeats"), "stretches")
    unclear = marked.where("not repeats").groupBy("doc_id").agg(F.collect_list(F.struct("key", "at")).alias("listed"))
    # A left join, as `remove_repeats` has: so Spark shuffles the texts once for both.
    joined = docs.join(unclear.withColumnRenamed("doc_id", "listed_of"), F.col("doc_id") == F.col("listed_of"), "left")
    windows = _single_windows(joined.select("doc_id", "text", "listed"))
    single = windows.withColumn("repeats", _repeats_earlier()).where("repeats").select("doc_id", "at")
    found = marked.where("repeats").select("doc_id", "at").unionByName(single)
    return found.groupBy("doc_id").agg(F.collect_set("at").alias("at"))


def _cut(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """Each text's words outside of the stretches, joined by one space."""
    out, counts = [], []
    for start, end in row_slices(texts):
        words = split_words(texts.slice(start, end - start))
        own = stretches.slice(start, end - start)
        n = np.asarray(pc.fill_null(pc.list_value_length(own), 0))
        owner = np.repeat(np.arange(len(n)), n)
        mark, first, length = (x.astype(np.int64) for x in _unpacked(np.asarray(own.flatten())))
        mine = _text_marks(words)[owner] == mark
        first, length = (words.first[owner] + first)[mine], length[mine]
        edges = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + length + WINDOW - 1, -1)
        gone = np.cumsum(edges)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        for i, row in enumerate(range(start, end)):
            kept = texts[row].as_py()
            if kept is not None:
                split = kept.encode().split()
                if removed[i]:
                    gaps = gone[words.first[i] : words.first[i + 1]]
                    split = [w for w, g in zip(split, gaps.tolist()) if not g]
                kept = b" ".join(split).decode()
            out.append(kept)
        counts.append(np.stack([words.counts, removed]))
    n_words, n_removed = np.concatenate(counts, 1) if counts else np.zeros((2, 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(n_words), pa.array(n_removed)], ["kept_text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, into: str = "cut") -> DataFrame:
    """The rows with a struct column `into`: kept_text (the remaining words joined by
    one space), n_words and n_removed. It replaces a column of the same name."""
    stretches = repeated_stretches(docs).select(F.col("doc_id").alias("stretches_of"), F.col("at").alias("stretches_at"))
    joined = docs.join(stretches, docs["doc_id"] == stretches["stretches_of"], "left")
    cut = F.arrow_udf(_cut, "kept_text string, n_words long, n_removed long")(docs["text"], stretches["stretches_at"])
    own = [docs["`" + c.replace("`", "``") + "`"] for c in docs.columns if c != into]
    return joined.select(*own, cut.alias(into))
