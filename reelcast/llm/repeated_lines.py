"""Removal of lines that many documents share.

Two Bloom filters find the suspects: one holds the line hashes seen once, the
other those seen again.  Their size follows from the number of lines, so that
they never fill up.  The filters are cut into segments that Spark builds
independently from eight bytes per distinct line and task.  Up to a fixed size
the second filter goes to the executors; a larger one stays where it was
built, and the hashes that it holds are joined to the lines instead.  Lines that it
has never seen twice are no suspects.  The suspects are shuffled as 16-byte
digests, to count their documents exactly and to choose the document that keeps
the line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.shared import in_batches, raw_bytes, written

#: Size of a filter by lines; results do not depend on it.
BYTES_PER_LINE = 2
#: The largest filter that executors hold.
SENT_BYTES = 1 << 26
MIN_CHARS = 20
MIN_DOCUMENTS = 3
_SEGMENT_WORDS = 1 << 14
_FLUSH = 1 << 19


def line_key(line: bytes) -> bytes:
    """A line without outer ASCII white space, with A-Z in lower case."""
    return line.strip().lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def _keys(text: bytes | None, min_chars: int) -> set[bytes]:
    return {k for k in map(line_key, (text or b"").split(b"\n")) if _long_enough(k, min_chars)}


def _slots(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each hash and the three bits it sets there."""
    one = np.uint64(1)
    mask = np.zeros(len(hashes), dtype=np.uint64)
    for shift in (0, 6, 12):
        mask |= one << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return ((hashes >> np.uint64(20)) % np.uint64(words)).astype(np.int64), mask


def filter_words(docs: DataFrame, text: str = "text") -> int:
    """Size of a filter for all lines, in 64-bit words; a whole number of segments."""
    breaks = F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    return max(1, -(-lines * BYTES_PER_LINE // 8 // _SEGMENT_WORDS)) * _SEGMENT_WORDS


def seen_twice(docs: DataFrame, words: int, text: str = "text", min_chars: int = MIN_CHARS,
               as_hashes: bool = False) -> DataFrame:
    """The filter of line hashes that at least two rows hold: its ``segment`` numbers and ``again``, their words.

    With ``as_hashes``, ``again`` has the hashes that are in the filter instead, eight bytes each.
    """
    schema = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("again", pa.binary())])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[int] = []
        for batch in batches:
            for value in raw_bytes(batch, "text"):
                held.extend(map(xxhash.xxh3_64_intdigest, _keys(value, min_chars)))
                if len(held) >= _FLUSH:
                    yield from in_batches(by_segment(held), schema)
                    held = []
        if held:
            yield from in_batches(by_segment(held), schema)

    def by_segment(held: list[int]) -> Iterator[tuple]:
        # A line that a task meets many times leaves it as one hash marked "again".
        values, counts = np.unique(np.array(held, dtype=np.uint64), return_counts=True)
        segment = _slots(values, words)[0] // _SEGMENT_WORDS
        order = np.argsort(segment, kind="stable")
        values, counts, segment = values[order], counts[order], segment[order]
        starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        for a, b in zip(starts, [*starts[1:], len(segment)]):
            part, more = values[a:b], counts[a:b] > 1
            yield int(segment[a]), part[~more].tobytes(), part[more].tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for segment, first, again in zip(*(c.to_pylist() for c in batch.columns)):
                if segment not in once:
                    once[segment] = np.zeros(_SEGMENT_WORDS, dtype=np.uint64)
                    twice[segment] = np.zeros(_SEGMENT_WORDS, dtype=np.uint64)
                if as_hashes:
                    held.setdefault(segment, []).append(np.frombuffer(first + again, dtype=np.uint64))
                a, b = once[segment], twice[segment]
                word, mask = _slots(np.frombuffer(again, dtype=np.uint64), words)
                np.bitwise_or.at(b, word % _SEGMENT_WORDS, mask)
                np.bitwise_or.at(a, word % _SEGMENT_WORDS, mask)
                word, mask = _slots(np.frombuffer(first, dtype=np.uint64), words)
                word %= _SEGMENT_WORDS
                known = a[word] & mask == mask
                np.bitwise_or.at(b, word[known], mask[known])
                np.bitwise_or.at(a, word, mask)
        for segment, seen in twice.items():
            if as_hashes:
                hashes = np.unique(np.concatenate(held[segment]))
                word, mask = _slots(hashes, words)
                seen = hashes[seen[word % _SEGMENT_WORDS] & mask == mask]
            if seen.any():
                yield from in_batches([(segment, b"", seen.tobytes())], schema)

    kind = "segment int, once binary, again binary"
    return (docs.select(F.col(text).alias("text")).mapInArrow(hashes, kind)
            .repartition("segment").mapInArrow(build, kind).select("segment", "again"))


def _suspects(docs: DataFrame, words: int, min_chars: int, sent_bytes: int) -> DataFrame:
    """``key`` and ``line``, a digest, of the lines that may be repeated, from ``key`` and ``text``."""
    spark = docs.sparkSession
    schema = docs.select("key", F.lit(b"").alias("line"), F.lit(0).cast("long").alias("hash")).schema
    shipped = None
    if 8 * words <= sent_bytes:
        filled = np.zeros(words, dtype=np.uint64)
        for row in seen_twice(docs, words, min_chars=min_chars).toLocalIterator():
            at = row["segment"] * _SEGMENT_WORDS
            filled[at:at + _SEGMENT_WORDS] = np.frombuffer(row["again"], dtype=np.uint64)
        shipped = spark.sparkContext.broadcast(filled)

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [list(_keys(value, min_chars)) for value in raw_bytes(batch, "text")]
            flat = [line for own in lines for line in own]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, flat), dtype=np.uint64, count=len(flat))
            row = np.repeat(np.arange(len(lines)), [len(own) for own in lines])
            hit = np.arange(len(flat))
            if shipped is not None:
                word, mask = _slots(hashes, words)
                hit = np.flatnonzero(shipped.value[word] & mask == mask)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row[hit])), pa.array([_digest(flat[i]) for i in hit], pa.binary()),
                 pa.array(hashes[hit].view(np.int64))], names=["key", "line", "hash"])

    lines = docs.mapInArrow(lines_of, schema)
    if shipped is None:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed in batch.column("again").to_pylist():
                    yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(packed, dtype=np.int64))], names=["hash"])

        known = seen_twice(docs, words, min_chars=min_chars, as_hashes=True).mapInArrow(unpack, "hash long")
        lines = lines.join(written(known, "suspect-hashes"), "hash", "left_semi")
    found = written(lines.select("key", "line"), "suspect-lines")
    if shipped is not None:
        shipped.destroy()  # the suspects are written, so no task asks for it again
    return found


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                        sent_bytes: int = SENT_BYTES,
                        into: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """``docs`` with cleaned texts, and the numbers of lines before and dropped added.

    A line is compared without outer ASCII white space and without regard to
    the case of A-Z.  Lines of at least ``min_chars`` characters that at least
    ``min_documents`` rows hold stay only in the row with the largest key (in
    all rows that share it).  A null text counts as one empty line and becomes
    an empty text; a row with a null key counts but loses nothing.  Columns that
    already have the names of ``into`` are replaced.
    """
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = _suspects(narrow, filter_words(narrow), min_chars, sent_bytes)
    shared = (found.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("key").alias("keeper"))
              .where(F.col("n") >= min_documents).select("line", "keeper"))
    shared = written(shared, "shared-lines")  # so that Spark can split a very common line in the join
    drops = (found.join(shared, "line").where("key != keeper")
             .groupBy("key").agg(F.collect_set("line").alias("lines"))
             .select(F.col("key").alias("drop_key"), "lines"))

    columns = [c for c in docs.columns if c not in into]
    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                         F.struct(*[F.col(c) for c in columns if c != text]).alias("row"))
    joined = (packed.join(drops.hint("shuffle_hash"), F.col("key") == F.col("drop_key"), "left")
              .select("text", "lines", "row"))
    schema = joined.select("row", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_lines"),
                           F.lit(0).cast("long").alias("n_dropped")).schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_without(value, gone and set(gone), min_chars) for value, gone
                    in zip(raw_bytes(batch, "text"), batch.column("lines").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([d[0] for d in done], pa.binary()).cast(pa.string()),
                 pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.int64())],
                names=["row", "text", "n_lines", "n_dropped"])

    cleaned = joined.mapInArrow(clean, schema)
    return cleaned.select(*[F.col("text").alias(text) if c == text else F.col(f"row.`{c}`").alias(c)
                            for c in columns],
                          F.col("n_lines").alias(into[0]), F.col("n_dropped").alias(into[1]))


def _digest(line: bytes) -> bytes:
    return hashlib.blake2b(line, digest_size=16).digest()


def _without(text: bytes | None, gone: set[bytes] | None, min_chars: int) -> tuple[bytes, int, int]:
    """The text without the lines whose digests are in ``gone``; lines before; lines dropped."""
    lines = (text or b"").split(b"\n")
    if not gone:
        return text or b"", len(lines), 0
    kept = [line for line in lines
            if not (_long_enough(k := line_key(line), min_chars) and _digest(k) in gone)]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)
