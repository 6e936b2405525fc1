"""Packing of tokenized documents into fixed-length sequences by harmonic classes.

A document is cut into pieces whose lengths are the capacity divided by a power
of two: whole sequences first, then at most one piece of each smaller size.
Pieces of capacity / k belong to class k, and a sequence of that class takes
exactly k of them, so every task fills its sequences alone and without gaps.  The
few tokens that are shorter than the smallest size are put end to end and cut at
the capacity.  What a task has left over goes into shorter sequences whose
lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.shared import in_batches

CAPACITY = 2048
SMALLEST_PIECE = 64
END_OF_DOCUMENT = 1
_CACHED_WORDS = 1 << 20

Piece = tuple[tuple, int, np.ndarray]  # the document's own values, start, token ids


class WordIds(dict):
    """Packed token ids of words, each encoded when it is first met.

    Words of letters with at most one punctuation mark behind them skip the
    encoder's normalizing and splitting, which would leave them as they are.
    """

    _PLAIN = re.compile("([a-zA-ZÀ-ÖØ-öø-ÿ]+)([,.!?;:]?)")
    # Byte-level vocabularies write the bytes that don't print as letters from 256 on.
    _HIDDEN = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self._encoder = Tokenizer.from_file(path)
        self._model = self._encoder.model

    def __missing__(self, word: str) -> bytes:
        plain = self._PLAIN.fullmatch(word)
        if plain is None:
            ids = self._encoder.encode(word, add_special_tokens=False).ids
        elif plain[2]:
            return self._keep(word, self[plain[1]] + self._ids(plain[2]))
        elif (lower := word.lower()) != word:
            return self._keep(word, self[lower])
        else:
            return self._keep(word, self._ids(word.encode().decode("latin-1").translate(self._HIDDEN)))
        return self._keep(word, np.array(ids, dtype="<u4").tobytes())

    def _ids(self, token: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(token)])

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


@functools.cache
def word_tokenizer(path: str) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its token ids, for byte-level vocabularies of single words.

    Their tokens never span white space, so the ids of a text are those of its
    words, and each different word is encoded once per worker.
    """
    ids_of = WordIds(path).__getitem__
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def encode(text: str | None) -> np.ndarray:
        words = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(ids_of, words)) + end, dtype="<u4")

    return encode


def cut(length: int, capacity: int = CAPACITY, smallest: int = SMALLEST_PIECE) -> list[int]:
    """Piece lengths of a document, largest first; they add up to ``length``."""
    pieces = [capacity] * (length // capacity)
    rest, size = length % capacity, capacity // 2
    while size >= smallest:
        if rest >= size:
            pieces.append(size)
            rest -= size
        size //= 2
    return pieces + [rest] if rest else pieces


def fill(documents: Iterable[tuple[tuple, np.ndarray]], capacity: int = CAPACITY,
         smallest: int = SMALLEST_PIECE) -> Iterator[tuple[Piece, int, int]]:
    """Place the documents of one task: pieces with their sequence number and offset."""
    waiting: dict[int, list[Piece]] = {}
    tail: list[Piece] = []
    tail_tokens = sequence = 0

    def close(pieces: list[Piece]) -> Iterator[tuple[Piece, int, int]]:
        nonlocal sequence
        offset = 0
        for piece in pieces:
            yield piece, sequence, offset
            offset += len(piece[2])
        sequence += 1

    def split(pieces: list[Piece], tokens: int) -> tuple[list[Piece], list[Piece]]:
        """The first ``tokens`` tokens and the others; a piece on the border is cut."""
        head: list[Piece] = []
        for i, (row, start, ids) in enumerate(pieces):
            if tokens < len(ids):
                rest = [(row, start + tokens, ids[tokens:]), *pieces[i + 1:]]
                return (head + [(row, start, ids[:tokens])] if tokens else head), rest
            head.append(pieces[i])
            tokens -= len(ids)
        return head, []

    for row, ids in documents:
        start = 0
        for length in cut(len(ids), capacity, smallest):
            piece = (row, start, ids[start:start + length])
            start += length
            if length < smallest:
                tail.append(piece)
                tail_tokens += length
                if tail_tokens >= capacity:
                    full, tail = split(tail, capacity)
                    tail_tokens -= capacity
                    yield from close(full)
                continue
            held = waiting.setdefault(length, [])
            held.append(piece)
            if len(held) * length == capacity:
                yield from close(held)
                waiting[length] = []
    left = [piece for length in sorted(waiting, reverse=True) for piece in waiting[length]] + tail
    while left:
        tokens = sum(len(p[2]) for p in left)
        part, left = split(left, min(capacity, 1 << tokens.bit_length() - 1))
        yield from close(part)


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, smallest: int = SMALLEST_PIECE) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a vocabulary file whose tokens never span white
    space.  Each row is a document, repeated rows and null keys included; a null or
    empty text is the end-of-document token alone.  Columns: the key, ``start``
    (tokens of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    if capacity & (capacity - 1) or smallest & (smallest - 1) or smallest > capacity:
        raise ValueError("capacity and smallest must be powers of two, smallest the lesser")
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    long = F.lit(0).cast("long")
    spark_schema = narrow.select(F.col("key").alias(key), long.alias("start"), long.alias("length"),
                                 F.lit(b"").alias("ids"), long.alias("doc_tokens"),
                                 long.alias("sequence_id"), long.alias("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = word_tokenizer(tokenizer)
        first = TaskContext.get().partitionId() << 40
        key_type = None

        def encoded() -> Iterator[tuple[tuple, np.ndarray]]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.column("key").type
                for name, value in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                    ids = encode(value)
                    yield (name, len(ids)), ids

        rows = ((row[0], start, len(ids), ids.tobytes(), row[1], first + sequence, offset)
                for (row, start, ids), sequence, offset in fill(encoded(), capacity, smallest))
        held = next(rows, None)
        if held is None:
            return
        schema = pa.schema([(key, key_type), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                            ("sequence_id", pa.int64()), ("offset", pa.int64())])
        yield from in_batches(_with_first(held, rows), schema, width=lambda r: 4 * r[2])

    return narrow.mapInArrow(run, spark_schema)


def _with_first(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest
