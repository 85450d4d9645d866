"""Byte-pair tokens of whole texts, with each distinct word encoded once.

`WordCache` splits texts like the tokenizer file says and keeps the ids of the
words it has met. `prefix_trie_encoder` encodes new words: they enter a trie, and
a depth-first walk finds the last token of every prefix from the last tokens of
its shorter prefixes, so words that share a prefix share its encoding.
`library_encoder` asks the tokenizers library instead.

Null and empty texts have no tokens. Special tokens written out in a text get
their own id, as the library does it by default.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import numpy as np
import regex
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text where their file names no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words kept by a task before it forgets them all; bounds its memory.
MOST_WORDS = 400_000


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


def spelled(word: str) -> str:
    """The word as vocabulary files spell it: one character for each UTF-8 byte."""
    return word.encode().decode("latin-1").translate(BYTE_CHARACTERS)


def library_encoder(path: str) -> Callable[[list[str]], Iterable[list[int]]]:
    tokenizer = plain_tokenizer(path)
    return lambda words: (e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False))


def plain_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PrefixTrie:
    """Byte-pair encoding of many words in one depth-first walk.

    A token ends a prefix's encoding exactly if the rest of the prefix ends in a
    token that stays beside it when both are encoded together. So the walk keeps two
    states a depth: the last token, and the longest end of the prefix with which a token
    of the vocabulary begins. That end leads to just the tokens that end there. A word's
    own last character carries the end-of-word mark.
    """

    def __init__(self, model: dict) -> None:
        self.ids = model["vocab"]
        self.mark = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        bodies = {t.removesuffix(self.mark) if self.mark else t for t in self.ids}
        self.begins = {body[:n] for body in bodies for n in range(len(body) + 1)}
        self.beside: dict[tuple[str, str], bool] = {}
        #: For each such end, the tokens that end there, the longest first, with their length.
        self.inner: dict[str, list[tuple[str, int]]] = {}
        self.final: dict[str, list[tuple[str, int]]] = {}

    def merged(self, parts: list[str]) -> list[str]:
        """The parts after all merges, the lowest rank first, then from the left."""
        parts = list(parts)
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _characters(self, token: str) -> list[str]:
        if self.mark and token.endswith(self.mark):
            body = token[: -len(self.mark)]
            return [*body[:-1], body[-1] + self.mark]
        return list(token)

    def stays(self, left: str, right: str) -> bool:
        """Whether encoding the two tokens' text together gives them back."""
        known = self.beside.get((left, right))
        if known is None:
            if len(self.beside) >= MOST_WORDS:
                self.beside.clear()
            parts = self._characters(right)
            known = self.merged(self._characters(left) + parts) == ([left, right] if left else [right])
            self.beside[left, right] = known
        return known

    def _ending(self, end: str, mark: str) -> list[tuple[str, int]]:
        """The tokens that end a prefix, of which `end` is the longest part that begins one."""
        return [(end[i:] + mark, len(end) - i) for i in range(len(end)) if end[i:] + mark in self.ids]

    def _step(self, end: str, character: str) -> str:
        end += character
        while end not in self.begins:
            end = end[1:]
        return end

    def _last(self, end: str, depth: int, last: list[str], marked: bool) -> str:
        """The last token of the prefix of this depth."""
        known = self.final if marked else self.inner
        tokens = known.get(end)
        if tokens is None:
            tokens = known[end] = self._ending(end, self.mark if marked else "")
        beside = self.beside
        for token, n in tokens:
            left = last[depth - n]
            stays = beside.get((left, token))
            if stays or stays is None and self.stays(left, token):
                return token
        raise ValueError(f"no token ends with {end!r}")

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word. Words in order are the leaves of their trie, from the first
        to the last; of the trie itself only the path to the current word is kept."""
        out: list[list[int]] = [[] for _ in words]
        last, ends, before = [""], [""], ""
        for i in sorted(range(len(words)), key=words.__getitem__):
            word = words[i]
            whole = len(word) - 1
            shared, most = 0, min(whole, len(last) - 1)
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], ends[shared + 1 :]
            end = ends[shared]
            for depth in range(shared + 1, whole + 1):
                end = self._step(end, word[depth - 1])
                ends.append(end)
                last.append(self._last(end, depth, last, False))
            token = self._last(self._step(end, word[-1]), whole + 1, last, True)
            ids, at = [self.ids[token]], whole + 1 - (len(token) - len(self.mark))
            while at:
                token = last[at]
                ids.append(self.ids[token])
                at -= len(token)
            out[i] = ids[::-1]
            before = word
        return out


def prefix_trie_encoder(path: str) -> Callable[[list[str]], Iterable[list[int]]]:
    with open(path, encoding="utf-8") as file:
        trie = PrefixTrie(json.load(file)["model"])
    return lambda words: trie.encode([spelled(w) for w in words])


class WordCache:
    """Encodes texts word by word; `encoder` gives the ids of words not met yet."""

    def __init__(self, path: str, encoder: Callable[[str], Callable[[list[str]], Iterable[list[int]]]]) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        steps = described["pre_tokenizer"].get("pretokenizers", [])
        pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self.split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.normalizer = plain_tokenizer(path).normalizer if described["normalizer"] else None
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.encode_new = encoder(path)
        self.known: dict[str, bytes] = {}
        self.decoded = {i: t for t, i in (described["model"]["vocab"] | self.special).items()}

    def _normal(self, text: str) -> str:
        if self.normalizer is None:
            return text
        # Latin-1 text is composed already, and its lower case is one character each.
        return text.lower() if text.isascii() or max(text) < "Ā" else self.normalizer.normalize_str(text)

    def _words(self, text: str | None) -> list[str]:
        if not text:
            return []
        if "<|" not in text:
            return self.split(self._normal(text))
        parts = self.at_special(text)
        return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else self.split(self._normal(p)) if p else [])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self._words(t) for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        if not self.known:
            self.known.update((t, np.uint32(i).tobytes()) for t, i in self.special.items())
        new = list(set().union(*split).difference(self.known)) if split else []
        if new:
            self.known.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in self.encode_new(new))))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The ids' vocabulary entries, joined by spaces: what the library makes of
        ids where the tokenizer file names no decoder."""
        return " ".join(map(self.decoded.__getitem__, ids.tolist()))
