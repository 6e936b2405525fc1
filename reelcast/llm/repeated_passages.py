"""Removal of passages that stand in an earlier text, found by suffix automata.

A window is a number of consecutive words.  Windows with equal words hold the same
anchor: of their eight-word sequences the one with the smallest hash.  So consecutive
windows with one anchor form a piece, and only pieces whose anchor recurs anywhere can
repeat something.  Different pieces are dealt to reference shards by anchor, and each
shard has a suffix automaton of bounded size.  The pieces of a shard stream through it in
the order of the documents: the automaton gives the longest run of earlier words that ends
at each word, and long enough runs are removed.  Then the piece joins the reference.  What
copies a whole earlier piece is matched once, however many copies there are.

The shards' automata are as large as the text that repeats, so they are not sent to every
executor; each stays in the task to which its pieces go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelcast.llm.shared import Scratch, in_batches, raw_bytes, written
from reelcast.llm.suffix_automaton import SuffixAutomaton

#: Words of the shortest passage that is removed.
LEAST_WORDS = 20
_ANCHOR_WORDS = 8
#: Pieces of a reference shard, on average; a piece has up to 32 words.
_SHARD_PIECES = 8_192
#: An anchor with more different pieces than this has its windows dealt one by one.
_CROWD = 2_048
_CHUNK = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def find_pieces(texts: list[list[bytes]], least: int) -> tuple[np.ndarray, ...]:
    """Text number, first word, number of windows and anchor hash of every piece of the texts."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    total = int(sizes.sum())
    if total < least:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)), dtype=np.uint64, count=total)
    anchor_words = min(_ANCHOR_WORDS, least)
    grams = np.zeros(total - anchor_words + 1, dtype=np.uint64)
    for i in range(anchor_words):
        grams = grams * _FACTOR + hashes[i:i + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * _FACTOR
    windows = total - least + 1
    smallest, at = grams[:windows].copy(), np.arange(windows)
    for i in range(1, least - anchor_words + 1):
        gram = grams[i:i + windows]
        at[gram < smallest] = np.flatnonzero(gram < smallest) + i
        np.minimum(smallest, gram, out=smallest)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    inside = np.flatnonzero(text_of[:windows] == text_of[least - 1:])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    opens = np.concatenate(([True], (np.diff(inside) != 1) | (np.diff(at[inside]) != 0)))
    first = np.flatnonzero(opens)
    start = inside[first]
    owner = text_of[start]
    before = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    return owner, start - before[owner], np.diff(np.append(first, len(inside))), smallest[start]


def _anchors(docs: DataFrame, least: int) -> DataFrame:
    """``key``, ``tag``, ``start``, ``windows`` and ``anchor`` of every piece of the documents."""
    schema = docs.select("key", "tag", F.lit(0).alias("start"), F.lit(0).alias("windows"),
                         F.lit(0).cast("long").alias("anchor")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = raw_bytes(batch, "text")
            first, held, size = 0, [], 0
            for row in range(len(batch) + 1):
                if row == len(batch) or size >= _CHUNK:
                    owner, start, windows, anchor = find_pieces(held, least)
                    rows = pa.array(owner + first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(rows), batch.column("tag").take(rows), pa.array(start, pa.int32()),
                         pa.array(windows, pa.int32()), pa.array(anchor.view(np.int64))], names=schema.names)
                    first, held, size = row, [], 0
                if row < len(batch):
                    held.append((texts[row] or b"").split())
                    size += len(held[-1])

    return docs.select("key", "tag", "text").mapInArrow(run, schema)


def _pieces(docs: DataFrame, suspects: DataFrame, least: int) -> DataFrame:
    """The suspected pieces with their words and a digest of these."""
    joined = docs.join(suspects, ["key", "tag"]).select("key", "tag", "text", "found")
    schema = joined.select("key", "tag", F.lit(0).alias("start"), F.lit(0).alias("windows"),
                           F.lit(0).cast("long").alias("anchor"), F.lit(b"").alias("digest"), F.lit(b"").alias("words")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = part.column("found")
                values = found.flatten()
                owner = np.repeat(np.arange(len(part)), found.value_lengths().to_numpy(zero_copy_only=False))
                start, windows = (values.field(c).to_numpy(zero_copy_only=False) for c in ("start", "windows"))
                texts = [text.split() for text in raw_bytes(part, "text")]
                words = [b" ".join(texts[o][s:s + n + least - 1])
                         for o, s, n in zip(owner.tolist(), start.tolist(), windows.tolist())]
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(rows), part.column("tag").take(rows), values.field("start"),
                     values.field("windows"), values.field("anchor"),
                     pa.array([hashlib.blake2b(w, digest_size=16).digest() for w in words], pa.binary()),
                     pa.array(words, pa.binary())], names=schema.names)

    return joined.mapInArrow(run, schema)


def _dealt(firsts: DataFrame, shards: int, least: int) -> DataFrame:
    """``shard``, ``key``, ``tag``, ``start`` and ``words`` of each different piece."""
    crowded = written(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > _CROWD)
                      .select("anchor"), "crowded-anchors")
    whole = firsts.join(crowded, "anchor", "left_anti").select(
        F.pmod(F.xxhash64("anchor"), F.lit(shards)).cast("int").alias("shard"), "first.*", "words")
    names = whole.columns

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shard, starts, words = [], [], [], []
            for row, (start, text) in enumerate(zip(batch.column("start").to_pylist(), batch.column("words").to_pylist())):
                own = text.split()
                for i in range(len(own) - least + 1):
                    window = b" ".join(own[i:i + least])
                    rows.append(row)
                    shard.append(xxhash.xxh3_64_intdigest(window) % shards)
                    starts.append(start + i)
                    words.append(window)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), batch.column("key").take(at), batch.column("tag").take(at),
                 pa.array(starts, pa.int32()), pa.array(words, pa.binary())], names=names)

    single = firsts.join(crowded, "anchor", "left_semi").select(F.lit(0).alias("shard"), "first.*", "words")
    return whole.unionByName(single.mapInArrow(split, whole.schema))


def _automata_spans(dealt: DataFrame, tasks: int, least: int) -> DataFrame:
    """``key``, ``tag``, ``start`` and ``end`` of what earlier pieces hold, by each shard's automaton."""
    ordered = dealt.repartition(tasks, "shard").sortWithinPartitions("shard", "key", "tag", "start")
    schema = dealt.select("key", "tag", "start", F.lit(0).alias("end")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in zip(*(c.to_pylist() for c in batch.columns)))
        yield from in_batches(spans(pieces), arrow_schema)

    def spans(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for _, own in groupby(pieces, lambda piece: piece[0]):
            automaton = SuffixAutomaton()
            for _, key, tag, start, text in own:
                words = text.split()
                for a, b in automaton.known_spans(words, least):
                    yield key, tag, start + a, start + b
                automaton.add(words)

    arrow_schema = to_arrow_schema(schema)
    return ordered.mapInArrow(run, schema)


def repeated_spans(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``key``, ``tag`` and ``spans`` (start, end) of words that an earlier place holds.

    ``docs`` has ``key``, ``text`` and ``tag``, a hash of the text.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    anchors = scratch.written(_anchors(docs, least), "anchors")
    recurring = scratch.written(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                        "recurring-anchors")  # written, so that Spark can split a very common one in the join
    suspects = (anchors.join(recurring, "anchor").groupBy("key", "tag")
                .agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("found")))
    suspects = scratch.written(suspects, "suspected-pieces")
    scratch.delete("anchors", "recurring-anchors")
    pieces = scratch.written(_pieces(docs, suspects, least), "pieces")
    scratch.delete("suspected-pieces")
    firsts = pieces.groupBy("anchor", "digest").agg(
        F.min(F.struct("key", "tag", "start")).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("words").alias("words"))
    firsts = scratch.written(firsts, "different-pieces")

    count = firsts.count()
    shards = max(1, -(-count // _SHARD_PIECES))
    tasks = min(shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards // 8))
    matched = _automata_spans(_dealt(firsts, shards, least), tasks, least)
    # Every copy of a piece but the first repeats all of it.
    originals = firsts.where("copies > 1").select("anchor", "digest", "first")
    copied = (pieces.select("anchor", "digest", "key", "tag", "start", "windows").join(originals, ["anchor", "digest"])
              .where(F.struct("key", "tag", "start") != F.col("first"))
              .select("key", "tag", "start", (F.col("start") + F.col("windows") + (least - 1)).alias("end")))
    spans = matched.unionByName(copied).groupBy("key", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = written(spans, "repeated-spans")
    scratch.delete("pieces", "different-pieces")
    return spans


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS,
                             into: tuple[str, str] = ("n_words", "n_removed")) -> DataFrame:
    """``docs`` without passages of at least ``least`` words that start earlier in the table.

    Earlier is a smaller key, or the same text further up.  Words are separated by ASCII
    white space and compared as they are; those that stay are joined by single spaces.
    ``into`` names the columns for the number of words and of removed words, and replaces
    columns of these names.  A null or empty text becomes an empty text.  Rows with equal key and
    text count as one document; rows with a null key stay whole and are nobody's original.
    """
    tag = F.xxhash64(F.col(text))
    spans = repeated_spans(docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), tag.alias("tag"), F.col(text).alias("text")), least)
    spans = spans.select(F.col("key").alias("at"), F.col("tag").alias("at_tag"), "spans")

    columns = [c for c in docs.columns if c not in into]
    packed = docs.select(F.col(key).alias("key"), tag.alias("tag"), F.col(text).alias("text"),
                         F.struct(*[F.col(c) for c in columns if c != text]).alias("row"))
    joined = packed.join(spans, (F.col("key") == F.col("at")) & (F.col("tag") == F.col("at_tag")), "left").select("row", "text", "spans")
    schema = joined.select("row", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_removed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_without(*row) for row in zip(raw_bytes(batch, "text"), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([d[0] for d in done], pa.binary()).cast(pa.string()),
                 pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.int64())], names=schema.names)

    cleaned = joined.mapInArrow(run, schema)
    return cleaned.select(*[F.col("text").alias(text) if c == text else F.col(f"row.`{c}`").alias(c) for c in columns],
                          F.col("n_words").alias(into[0]), F.col("n_removed").alias(into[1]))


def _without(text: bytes | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The words outside the spans, the number of all words, and of those removed."""
    words = (text or b"").split()
    kept: list[bytes] = []
    done = 0
    for span in sorted(spans or (), key=lambda s: s["start"]):
        kept += words[done:max(done, span["start"])]
        done = max(done, span["end"])
    kept += words[done:]
    return b" ".join(kept), len(words), len(words) - len(kept)
