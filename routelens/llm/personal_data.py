"""Personal data: fixed patterns, and a skip-chain conditional random field.

Patterns find e-mail and IP addresses, card and phone numbers in whole texts. The
field labels every word with a digit or an ``@``: such words are its variables, all
others are outside by definition. Neighbouring words and equal or similar words
anywhere in the document share potentials, and messages passed around these loops
make their labels agree. So a phone number that a text first gives in full is also
found where it is repeated without its ``+``.

The patterns teach the field, but it is to find what they miss. So it also learns from
copies in which their matches are disguised (no ``+``, other separators, ``[.]`` for a
dot), and from copies that have a date, a sum or another ordinary number instead.

Null and empty texts have no spans. Spans count code points, their end exclusive.
"""

from __future__ import annotations

import random
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"

# Possessive and anchored forms find the same matches in linear time.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_DIGIT = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every pattern match, by kind, then start."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((0, start, m.end()))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(map(_is_octet, m[0].split("."))):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((3, m.start(), m.end()))
    return found


def _soundness(word: str) -> int:
    """Whether a long number has a card's check digit (1 no, 2 yes), and four numbers
    with dots are an address (3 no, 4 yes); 0 for other words."""
    numbers = re.findall("[0-9]+", word)
    dotted = word.count(".") >= 3 and len(numbers) == 4
    if dotted and all(map(_is_octet, numbers)):
        return 4
    joined = "".join(numbers)
    return 1 + _luhn(joined) if 16 <= len(joined) <= 19 else 3 * dotted


def _features(word: str) -> tuple[int, ...]:
    """Numbers of the word's traits, one from each group of 16."""
    digits = sum(map(str.isdigit, word))
    letters = sum(map(str.isalpha, word))
    runs = [len(r) for r in re.findall("[0-9]+", word)] or [1]
    traits = (
        digits if digits < 4 else min(4 + digits // 2, 15),
        min(letters, 15),
        min(word.count("."), 7) + 8 * ("@" in word),
        min(word.count("-"), 7) + 8 * ("(" in word),
        min(max(runs), 15),
        _soundness(word) + 8 * ("+" in word),
        4 * min(runs[0] - 1, 3) + min(runs[-1] - 1, 3),
        ("[" in word) + 2 * (":" in word) + 4 * ("/" in word or "_" in word) + 8 * ("," in word[:-1]),
    )
    return tuple(16 * i + t for i, t in enumerate(traits))


GROUPS = 8
TRAITS = 16 * GROUPS
STATES = len(KINDS) + 1


@dataclass
class Marked:
    """A text's variables: their spans, traits, and the pairs that share potentials."""

    spans: list[tuple[int, int]]
    traits: np.ndarray
    next_to: np.ndarray
    alike: np.ndarray


def marked_words(text: str) -> Marked:
    """Words with a digit or an @. Neighbours have one space between them. Words are
    alike if their letters agree, lower-cased, or else their last seven digits; each
    is tied to the one before, so a word repeated n times has n - 1 ties."""
    matches = list(_MARKED.finditer(text)) if _DIGIT.search(text) else []
    spans = [m.span() for m in matches]
    next_to = [(i, i + 1) for i in range(len(spans) - 1) if spans[i + 1][0] - spans[i][1] == 1]
    alike, before = [], {}
    for i, m in enumerate(matches):
        word = m[0].strip(".,;:!?()\"'").lower()
        digits = re.sub("[^0-9]", "", word)
        key = digits[-7:] if len(digits) >= 7 and not any(map(str.isalpha, word)) else word
        if key in before:
            alike.append((before[key], i))
        before[key] = i
    return Marked(
        spans,
        np.array([_features(m[0]) for m in matches], np.int64).reshape(-1, GROUPS),
        np.array(next_to, np.int64).reshape(-1, 2),
        np.array(alike, np.int64).reshape(-1, 2),
    )


class _Ties:
    """Messages between the variables of one or more texts: how their neighbours' and
    their likes' labels change the chance of each label, as logs."""

    def __init__(self, next_to: np.ndarray, alike: np.ndarray) -> None:
        pairs = np.concatenate([next_to, alike])
        # Messages run both ways along each pair.
        self.source, self.target = np.concatenate([pairs, pairs[:, ::-1]]).T
        self.next_to, self.pairs = len(next_to), len(pairs)
        self.messages = np.zeros((2 * len(pairs), STATES))

    def belief(self, own: np.ndarray) -> np.ndarray:
        return own + np.stack([np.bincount(self.target, m, len(own)) for m in self.messages.T], 1)

    def without_answer(self, belief: np.ndarray) -> np.ndarray:
        """What each sender believes, but for what the receiver told it."""
        left = belief[self.source] - np.roll(self.messages, self.pairs, 0)
        return np.exp(left - left.max(1, keepdims=True))

    def send(self, own: np.ndarray, next_to: np.ndarray, alike: np.ndarray, rounds: int) -> np.ndarray:
        """The belief of each variable after some more rounds of messages."""
        for _ in range(rounds if self.pairs else 0):
            told = self.without_answer(self.belief(own))
            n, p = self.next_to, self.pairs
            parts = ((told[:n], next_to), (told[n:p], alike), (told[p : p + n], next_to.T), (told[p + n :], alike.T))
            sent = np.concatenate([t @ np.exp(table) for t, table in parts])
            self.messages = 0.5 * self.messages + 0.5 * np.log(sent / sent.sum(1, keepdims=True))
        return self.belief(own)


def _chances(belief: np.ndarray) -> np.ndarray:
    return np.exp(belief - np.logaddexp.reduce(belief, 1)[:, None])


@dataclass
class SkipChainField:
    """Log-potentials: of each trait with each label, and of the labels of
    neighbouring and of alike words."""

    trait: np.ndarray
    next_to: np.ndarray
    alike: np.ndarray

    def marginals(self, words: Marked, rounds: int = 12) -> np.ndarray:
        """Label probabilities of each word after `rounds` of message passing."""
        own = self.trait[words.traits].sum(1)
        return _chances(_Ties(words.next_to, words.alike).send(own, self.next_to, self.alike, rounds))


def _labels(words: Marked, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Each word's label by the patterns: 0 outside, else 1 + kind."""
    labels = np.zeros(len(words.spans), np.int64)
    starts = np.array([s for s, _ in words.spans], np.int64)
    ends = np.array([e for _, e in words.spans], np.int64)
    for kind, start, end in spans:
        labels[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")] = 1 + kind
    return labels


def _disguised(kind: int, match: str, rng: random.Random) -> str:
    """The match written as the patterns don't know it."""
    numbers = re.findall("[0-9]+", match)
    if KINDS[kind] == "email":
        name, _, host = match.partition("@")
        return rng.choice((f"{name}[@]{host}", f"{name}@{host.replace('.', '[.]')}"))
    if KINDS[kind] == "ip":
        return rng.choice(("[.]", "(.)")).join(numbers)
    if KINDS[kind] == "card":
        return rng.choice("./_").join(re.findall("[0-9]{1,4}", "".join(numbers)))
    local = numbers[1:] if len(numbers) > 2 else numbers
    code = str(rng.randrange(1, 10 ** rng.randrange(1, 4)))  # one country's numbers tell about the others'
    whole = [code, *local]
    return rng.choice((code + match[1 + len(numbers[0]) :], " ".join(whole), "-".join(whole), "-".join(local), ".".join(local), "/".join(local)))


def _ordinary(rng: random.Random) -> str:
    """A number that is nobody's: a time, date, sum, size, version, book or order number."""
    n = rng.randrange
    month, day, year = n(1, 13), n(1, 32), n(1800, 2100)
    wrong = str(n(10**15, 10**16))
    return rng.choice((
        str(n(10 ** n(1, 7))), str(n(10**6, 10**10)), str(year), f"{year}-{year + n(1, 30)}", f"{year}-{month:02}-{day:02}",
        f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{n(24)}:{n(60):02}", f"{n(1000)},{n(1000):03}.{n(100):02}", f"{n(1, 99)},{n(1000):03},{n(1000):03}",
        f"{n(100)}.{n(100)}", f"{n(20)}.{n(20)}.{n(400)}", f"{n(10000)}x{n(10000)}", f"978-{n(10)}-{n(10, 100)}-{n(10**5, 10**6)}-{n(10)}",
        f"{n(100)}%", f"({n(1000)})", f"A{n(10**6)}", f"@team{n(100)}", wrong if not _luhn(wrong) else wrong[:-1] + str((int(wrong[-1]) + 1) % 10),
    ))


def _lessons(text: str, most_words: int, most_matches: int = 4) -> list[tuple[Marked, np.ndarray]]:
    """What the field learns from a text, as variables with their labels.

    First the text itself; of longer ones a stretch of `most_words` variables. Then, for up
    to `most_matches` matches of the patterns, their surroundings three times over: with the
    match disguised and perhaps named again in short, and with ordinary numbers instead."""
    rng = random.Random(zlib.crc32(text.encode()))
    spans = marked_words(text).spans
    if len(spans) > most_words:
        first = rng.randrange(len(spans) - most_words + 1)
        text = text[spans[first][0] : spans[first + most_words - 1][1]]
    matches = pattern_spans(text)
    made = [(text, matches)]
    for kind, start, end in 3 * rng.sample(matches, min(most_matches, len(matches))):
        before = text[max(0, start - 60) : start].partition(" ")[2]
        after = text[end : end + 60].rpartition(" ")[0]
        match = text[start:end]
        form = _disguised(kind, match, rng)
        short = form
        if KINDS[kind] == "phone":  # the last numbers with seven digits or more
            short = re.search(r"([0-9]{7,}|[0-9]{1,6}[^0-9]+[0-9]{1,6})$", match)[0].replace(" ", "-")
            form = rng.choice((form, match))
        lesson = before + form + after
        known = [(kind, len(before), len(before) + len(form))]
        if rng.randrange(2):
            known.append((kind, len(lesson) + 5, len(lesson) + 5 + len(short)))
            lesson += f" and {short} too"
        made.append((lesson, pattern_spans(lesson) + known))
        number = _ordinary(rng)
        lesson = f"{before}{number}{after} and {rng.choice((number, _ordinary(rng), short if KINDS[kind] == 'phone' else number))} too"
        made.append((lesson, pattern_spans(lesson)))
    return [(words, _labels(words, known)) for words, known in ((marked_words(t), k) for t, k in made)]


def _learnt(traits: np.ndarray, labels: np.ndarray, next_to: np.ndarray, alike: np.ndarray, steps: int) -> SkipChainField:
    """All potentials together, by the likelihood of the labels.

    Its slope is what the labels show less what the field expects. Potentials change
    little in a step, so the messages of the step before need only two more rounds."""
    field = SkipChainField(np.zeros((TRAITS, STATES)), np.zeros((STATES, STATES)), np.zeros((STATES, STATES)))
    learnt = (field.trait, field.next_to, field.alike)
    means, squares = ([np.zeros_like(w) for w in learnt] for _ in range(2))
    wanted, ties = np.eye(STATES)[labels], _Ties(next_to, alike)
    for step in range(1, steps + 1 if len(labels) else 0):
        belief = ties.send(field.trait[traits].sum(1), field.next_to, field.alike, 2)
        miss = wanted - _chances(belief)
        slopes = [sum(np.stack([np.bincount(group, m, TRAITS) for m in miss.T], 1) for group in traits.T)]
        told = ties.without_answer(belief)
        for table, part in ((field.next_to, slice(0, ties.next_to)), (field.alike, slice(ties.next_to, ties.pairs))):
            left, right = told[: ties.pairs][part], told[ties.pairs :][part]
            both = ((left @ np.exp(table)) * right).sum(1, keepdims=True)
            shown = wanted[ties.source[: ties.pairs][part]].T @ wanted[ties.target[: ties.pairs][part]]
            slopes.append(shown - np.exp(table) * ((left / both).T @ right))
        slopes[2] = slopes[2] + slopes[2].T  # alike words have no order
        # Adam: steps of like size for common and for rare traits, shorter towards the end.
        rate = 0.1 * (1 - step / (steps + 1))
        for weights, mean, square, slope in zip(learnt, means, squares, slopes):
            slope = slope - 0.05 * weights
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return field


def fit_field(docs: DataFrame, most_documents: int = 1000, most_words: int = 100, steps: int = 200) -> SkipChainField:
    """Train on at most `most_documents` different texts with a digit or an @, chosen by a
    hash, and on at most `most_words` such words in a row of each."""

    def observe(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            row = {"traits": [], "labels": [], "next_to": [], "alike": []}
            for words, labels in _lessons(text.as_py(), most_words):
                before = len(row["labels"])
                row["traits"] += words.traits.ravel().tolist()
                row["next_to"] += (words.next_to + before).ravel().tolist()
                row["alike"] += (words.alike + before).ravel().tolist()
                row["labels"] += labels.tolist()
            rows.append(row)
        return pa.array(rows, pa.struct([(n, pa.list_(pa.int32())) for n in ("traits", "labels", "next_to", "alike")]))

    observed = F.arrow_udf(observe, "traits array<int>, labels array<int>, next_to array<int>, alike array<int>")
    marked = docs.where(docs["text"].rlike("[0-9@]")).select(F.xxhash64(docs["text"]).alias("order"), docs["text"].alias("text"))
    last = marked.select("order").distinct().orderBy("order").limit(most_documents).agg(F.max("order")).first()[0]
    chosen = marked.where(F.col("order") <= F.lit(last).cast("long")).dropDuplicates(["order"])
    rows = chosen.select("order", observed("text").alias("seen")).orderBy("order").select("seen.*").toArrow()
    traits, labels, next_to, alike = (np.asarray(c.combine_chunks().flatten(), np.int64) for c in rows.columns)
    words = rows["labels"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.cumsum(words) - words

    def pairs(column: str, ends: np.ndarray) -> np.ndarray:
        of_text = rows[column].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        return (ends + np.repeat(before, of_text)).reshape(-1, 2)

    return _learnt(traits.reshape(-1, GROUPS), labels, pairs("next_to", next_to), pairs("alike", alike), steps)


def find_spans(text: str | None, field: SkipChainField, sure: float = 0.5) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, base) of all spans: the patterns' (base) and the field's,
    which never overlap those. Only phone numbers run over several words."""
    if not text or not _DIGIT.search(text):
        return []
    base = pattern_spans(text)
    words = marked_words(text)
    found = [(*s, True) for s in base]
    taken = _labels(words, base) > 0
    if not taken.all():
        chance = field.marginals(words)
        label = np.where((chance[:, 1:].max(1) >= sure) & ~taken, chance[:, 1:].argmax(1) + 1, 0)
        following = {int(i) for i, _ in words.next_to}
        i = 0
        while i < len(label):
            j = i
            while label[i] == 1 + KINDS.index("phone") and j in following and label[j + 1] == label[i]:
                j += 1
            if label[i]:
                start, end = words.spans[i][0], words.spans[j][1]
                part = text[start:end]
                start += len(part) - len(part.lstrip("\"'<[{,;:"))
                end -= len(part) - len(part.rstrip("\"'>]},;:.!?"))
                if start < end:
                    found.append((int(label[i]) - 1, start, end, False))
            i = j + 1
    return sorted(found)


def personal_spans(text: Column | str, field: SkipChainField) -> Column:
    """All spans of a text by kind as in KINDS, then start."""

    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[k], "start": s, "end": e, "base": b} for k, s, e, b in find_spans(t.as_py(), field)] for t in texts]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    return F.arrow_udf(find, SPANS)(text)


def redacted(text: Column | str, field: SkipChainField) -> Column:
    """The text with each span replaced by its kind, like ``<EMAIL>``; null stays null."""

    def redact(value: str | None) -> str | None:
        if not value:
            return value
        parts, free = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e, _ in find_spans(value, field)):
            if start >= free:
                parts += [value[free:start], f"<{KINDS[kind].upper()}>"]
            free = max(free, end)
        return "".join([*parts, value[free:]])

    return F.arrow_udf(lambda texts: pa.array([redact(t.as_py()) for t in texts], pa.string()), "string")(text)
