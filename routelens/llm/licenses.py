"""Licence notices in texts: known phrases, and blocks that hold a template's words.

A set-similarity join of text blocks with licence templates. A template is the set of
its words, and a block contains it if it holds at least a given percentage of them.
The words of all templates are ordered by how often the whole corpus uses them, the
rarest first. Three filters spare most comparisons and lose no match:

- prefix: with so few words missing at most, a match holds one of the template's
  rarest words, so only blocks that hold such a word are looked at;
- length: a match has at least as many template words as must be shared;
- position: no more can be shared than what follows the first shared word on both sides.

A template of n words meets blocks of 2m words, m being the next power of two. Blocks
start every m words, so every n consecutive words lie in one block. Where a block holds
two templates and one has all words of the other, only the longer one counts.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; capitals
A-Z count as small letters. Null and empty texts have no words. Each row is judged by
itself, so repeated rows get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelens.llm.words import Words, row_slices, split_words

#: Phrases that name a licence wherever they stand, and the licence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as their licences word them, and the licence.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: The bytes between words.
APART = np.ones(256, bool)
APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Blocks compared at a time.
BLOCKS = 4096

FOUND = (
    "n_words long, phrases array<struct<licence: string, first: long>>, "
    "blocks array<struct<licence: string, first: long, words: long, contained: double>>"
)


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), lower=True, apart=APART).hash


def _word_numbers(words: Words, known: np.ndarray) -> np.ndarray:
    """Each word's place among the known hashes, which ascend; -1 for all other words."""
    at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
    return np.where(known[at] == words.hash, at, -1)


def word_counts(documents: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> dict[int, int]:
    """How often the texts hold each word of the templates, by the word's hash: no more
    numbers than the templates have words."""
    known = np.unique(np.concatenate([_hashes(t) for t in templates]))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for first, last in row_slices(batch.column(0)):
                words = split_words(batch.column(0).slice(first, last - first), lower=True, apart=APART)
                total += np.bincount(_word_numbers(words, known) + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total[1:])], ["word", "n"])

    found = documents.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(h): 0 for h in known} | {int(known[r.word]): r.n for r in found.collect()}


@dataclass
class _Template:
    licence: str
    words: np.ndarray  # places in the order of rarity, ascending
    shared: int  # words that a match must hold
    step: int  # words from one block to the next

    def within(self, other: _Template) -> bool:
        """Whether the other template has all words of this one."""
        return bool(np.isin(self.words, other.words).all())


class LicenceFinder:
    """Templates made ready for the join; `counts` orders their words."""

    def __init__(self, counts: Mapping[int, int], phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES, percent: int = 90) -> None:
        self.phrases = [(_hashes(p), licence) for p, licence in phrases.items()]
        rare = sorted(counts, key=lambda h: (counts[h], h))
        self.known = np.array(sorted(counts), np.uint64)
        self.place = np.argsort(np.searchsorted(self.known, np.array(rare, np.uint64)))
        self.size = len(rare)
        place = {h: i for i, h in enumerate(rare)}
        self.templates = []
        for text, licence in templates.items():
            hashes = _hashes(text)
            words = np.array(sorted({place[int(h)] for h in hashes}))
            self.templates.append(_Template(licence, words, -(-percent * len(words) // 100), 1 << (len(hashes) - 1).bit_length()))
        for t in self.templates:  # so that a template meets the same blocks as those with more words
            t.step = max(u.step for u in self.templates if t.within(u))

    def _phrases(self, words: Words) -> list[tuple[int, str]]:
        """Word positions at which phrases start."""
        found = []
        for hashes, licence in self.phrases:
            at = np.flatnonzero(words.hash[: max(len(words.hash) - len(hashes) + 1, 0)] == hashes[0])
            for i, h in enumerate(hashes):
                at = at[words.hash[at + i] == h]
            inside = words.document[at] == words.document[at + len(hashes) - 1]
            found += [(int(i), licence) for i in at[inside]]
        return sorted(found)

    def _blocks(self, words: Words) -> list[tuple[int, int, str, int, float]]:
        """Blocks that contain a template: document, first word, licence, number of words, share."""
        at = np.flatnonzero((numbers := _word_numbers(words, self.known)) >= 0)
        place, document = self.place[numbers[at]], words.document[at]
        inside = at - words.first[document]
        found = []
        for step in sorted({t.step for t in self.templates}):
            alike = [t for t in self.templates if t.step == step]
            # Blocks are numbered through all documents; each word lies in two of them.
            before = np.append(0, np.cumsum(words.counts // step + 1))
            own = before[document] + inside // step
            both, places = np.concatenate([own, own[inside >= step] - 1]), np.concatenate([place, place[inside >= step]])
            prefix = np.zeros(self.size, bool)
            for t in alike:
                prefix[t.words[: len(t.words) - t.shared + 1]] = True
            candidates = np.unique(both[prefix[places]])
            for start in range(0, len(candidates), BLOCKS):
                some = candidates[start : start + BLOCKS]
                row = np.minimum(np.searchsorted(some, both), len(some) - 1)
                hit = some[row] == both
                holds = np.zeros((len(some), self.size), bool)
                holds[row[hit], places[hit]] = True
                matches: dict[int, list[tuple[_Template, float]]] = {}
                for t in alike:
                    for i, share in self._contained(holds, t):
                        matches.setdefault(i, []).append((t, share))
                for i, those in matches.items():
                    d = int(np.searchsorted(before, some[i], "right")) - 1
                    first = int(some[i] - before[d]) * step
                    for t, share in those:
                        if not any(t.within(u) and len(t.words) < len(u.words) for u, _ in those):
                            found.append((d, first, t.licence, min(2 * step, int(words.counts[d]) - first), share))
        return sorted(found)

    @staticmethod
    def _contained(holds: np.ndarray, t: _Template) -> Iterator[tuple[int, float]]:
        """Rows of `holds` with enough of the template's words, and the share they have."""
        rows = np.flatnonzero(holds[:, t.words[: len(t.words) - t.shared + 1]].any(1))
        so_far = np.cumsum(holds[rows], axis=1)
        long_enough = so_far[:, -1] >= t.shared
        rows, so_far = rows[long_enough], so_far[long_enough]
        first = holds[rows][:, t.words].argmax(1)
        after = so_far[:, -1] - so_far[np.arange(len(rows)), t.words[first]] if len(rows) else np.zeros(0, int)
        rows = rows[1 + np.minimum(len(t.words) - first - 1, after) >= t.shared]
        shared = holds[rows][:, t.words].sum(1)
        for i, n in zip(rows, shared):
            if n >= t.shared:
                yield int(i), n / len(t.words)

    def find(self, texts: pa.Array) -> Iterator[tuple[int, list[dict], list[dict]]]:
        """For each text its number of words, its phrases and its blocks."""
        for start, end in row_slices(texts):
            words = split_words(texts.slice(start, end - start), lower=True, apart=APART)
            document = words.document
            phrases: list[list[dict]] = [[] for _ in range(end - start)]
            blocks: list[list[dict]] = [[] for _ in range(end - start)]
            for i, licence in self._phrases(words):
                phrases[document[i]].append({"licence": licence, "first": i - int(words.first[document[i]])})
            for d, first, licence, n, share in self._blocks(words):
                blocks[d].append({"licence": licence, "first": first, "words": n, "contained": share})
            yield from zip(words.counts.tolist(), phrases, blocks)


def licences(text: Column, finder: LicenceFinder) -> Column:
    """Licence notices of each text: n_words; `phrases`, every place of a known phrase by
    its first word; and `blocks` that contain a template, with the share of its words."""

    def found(texts: pa.Array) -> pa.Array:
        phrase = [("licence", pa.string()), ("first", pa.int64())]
        block = [*phrase, ("words", pa.int64()), ("contained", pa.float64())]
        columns = list(zip(*finder.find(texts))) or [()] * 3
        types = [pa.int64(), pa.list_(pa.struct(phrase)), pa.list_(pa.struct(block))]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_words", "phrases", "blocks"])

    found.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(found, FOUND)(text)
