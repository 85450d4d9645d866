"""Packing documents into training sequences of balanced attention cost.

Each document is tokenized and ends with a separator id. Whole sequences are cut
from long documents first. What is left is packed by estimated cost, linear plus
quadratic in a piece's length: the most costly piece goes to the cheapest
sequence that has room for it, and is cut only where none has. Sequences hold
`length` ids; a batch's rest fills shorter ones whose lengths are powers of two,
so nothing is padded.

A null or empty text is its separator alone. Repeated rows are packed each for
itself. Tasks pack their own rows, so nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from routelens.llm.tokens import BYTE_CHARACTERS, BYTE_LEVEL_PATTERN, plain_tokenizer

#: Ids packed together; bounds a task's memory.
BATCH_IDS = 1 << 20

#: Cost of n ids attending to each other: LINEAR * n + QUADRATIC * n * n.
LINEAR, QUADRATIC = 1.0, 1.0 / 512

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class ByteTokenizer:
    """A byte-level tokenizer file without normalizer, run by tiktoken."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        byte = {character: b for b, character in BYTE_CHARACTERS.items()}
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.path = path

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern search gives up on some very long runs of white space
            return np.array(plain_tokenizer(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of the given lengths, none over `capacity`.

    Returns (piece, first id within it, ids, sequence, offset) for each part.
    """
    total = int(lengths.sum())
    rest = total % capacity
    room = np.array([capacity] * (total // capacity) + [1 << k for k in range(rest.bit_length()) if rest >> k & 1])
    size, cost = room.copy(), np.zeros(len(room))
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        at, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            sequence = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            n = min(left, int(room[sequence]))
            placed.append((int(piece), at, n, sequence, int(size[sequence] - room[sequence])))
            room[sequence] -= n
            cost[sequence] += LINEAR * n + QUADRATIC * n * n
            at, left = at + n, left - n
    return placed


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, separator: int = 0) -> DataFrame:
    """The pieces of all documents: where each lies in its document (`start`) and
    in its sequence (`offset`), and its ids as little-endian 32-bit numbers."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteTokenizer(tokenizer).encode
        next_sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        rests: list[tuple[int | None, int, np.ndarray, int]] = []
        waiting = ready = 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 7
            types = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            rows_out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in PIECES.split(", ")])
            rows.clear()
            return rows_out

        def place() -> None:
            nonlocal next_sequence
            used = -1
            for piece, at, n, sequence, offset in assign(np.array([len(r[2]) for r in rests], np.int64), length):
                doc_id, start, ids, tokens = rests[piece]
                rows.append((doc_id, start + at, n, ids[at : at + n].tobytes(), tokens, next_sequence + sequence, offset))
                used = max(used, sequence)
            next_sequence += used + 1
            rests.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(separator)).astype("<u4")
                whole = len(ids) - len(ids) % length
                for start in range(0, whole, length):
                    rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids), next_sequence, 0))
                    next_sequence += 1
                ready += whole
                if whole < len(ids):
                    rests.append((doc_id, whole, ids[whole:].copy(), len(ids)))
                    waiting += len(ids) - whole
                if waiting >= BATCH_IDS:
                    place()
                if waiting >= BATCH_IDS or ready >= BATCH_IDS:
                    waiting, ready = len(rests) and waiting, 0
                    yield flush()
        place()
        yield flush()

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(packed, PIECES)
