"""SimHash near-duplicates by segment bit counts.

A fingerprint is cut into 32 segments of two bits, and the number of set bits
of each segment gives a point on a 32-dimensional grid.  Flipping one bit moves
the point by one step, so the Manhattan distance of two points never exceeds
the number of differing bits.  Points at most two steps apart have a grid point
at most one step from both; joining on those finds every candidate.  Candidates
are verified exactly in the same way on the fingerprints themselves: two differ
in at most two bits when some 64-bit value is at most one bit from both.  Both
steps make a fixed number of rows per distinct fingerprint and never list the
pairs of a group, however many copies it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.components import connected_components
from reelcast.llm.shared import bind, raw_bytes, written

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Longer segments would let chance candidates outgrow a corpus of many millions.
_SEGMENTS = 32
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; 0 for a null text or one without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Repeated shingles count as often as they occur; a text shorter than one
    shingle is hashed whole.  A bit is set when more than half of the hashes set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start:start + _CHUNK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``print``, the fingerprint as a signed 64-bit number, for every row."""
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, shingle_words) for t in raw_bytes(batch, "text")],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints)],
                                             names=["key", "print"])

    return narrow.mapInArrow(run, narrow.select("key", F.lit(0).cast("long").alias("print")).schema)


def _grid_points(value: Column) -> Column:
    """The point of a fingerprint, one base-3 digit per segment, and all points one step away."""
    counts = [F.bit_count(F.shiftrightunsigned(value, 2 * i).bitwiseAND(F.lit(3))).cast("long")
              for i in range(_SEGMENTS)]
    point = sum((c * F.lit(3 ** i) for i, c in enumerate(counts[1:], 1)), counts[0])
    steps = [F.lit(0).cast("long")]
    for i, count in enumerate(counts):
        step = F.lit(3 ** i).cast("long")
        steps += [F.when(count < 2, step), F.when(count > 0, -step)]
    return bind(point, lambda own: F.transform(F.filter(F.array(*steps), lambda s: s.isNotNull()), lambda s: s + own))


def _one_bit_away(value: Column) -> Column:
    """A fingerprint and the 64 values that differ from it in one bit."""
    flips = [0, *[1 << i for i in range(63)], -(1 << 63)]
    return F.transform(F.array(*[F.lit(f).cast("long") for f in flips]),
                       lambda f: f.bitwiseXOR(value))


def _shared(points: DataFrame) -> DataFrame:
    """Points that at least two different fingerprints reach, with the smallest of these."""
    return (points.groupBy("point").agg(F.min("print").alias("low"), F.max("print").alias("high"))
            .where("low != high").select("point", "low"))


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart.

    ``prints`` holds distinct values of ``print``.  Every link is a true one;
    fingerprints that share a neighbour are linked through its smallest member.
    """
    # Each print makes about fifty rows, so even a small table is spread over many tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = prints.repartition(tasks).select("print", F.explode(_grid_points(F.col("print"))).alias("point"))
    # Written first, so that Spark can split a crowded point in the join.
    crowded = written(_shared(cells).select("point"), "crowded-points")
    near = cells.join(crowded, "point", "left_semi").select("print").distinct()
    near = written(near, "near-fingerprints")
    balls = near.select("print", F.explode(_one_bit_away(F.col("print"))).alias("point"))
    return (balls.join(_shared(balls), "point").where("print != low")
            .select(F.col("print").alias("a"), F.col("low").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: ``key``, ``print`` and ``group``.

    Rows belong to one group when a chain of fingerprints that differ in at most
    two bits connects them; the group is named by its smallest key.  Null and
    empty texts share the fingerprint 0.  Rows with a null key get the group of
    their fingerprint, which is null only if no member has a key.
    """
    prints = written(fingerprints(docs, key, text, shingle_words), "fingerprints")
    first = prints.groupBy("print").agg(F.min("key").alias("first"))
    parts = connected_components(links(first.select("print")))
    labelled = first.join(parts.withColumnRenamed("node", "print"), "print", "left")
    label = F.coalesce("component", "print")
    smallest = (labelled.where("component is not null").groupBy("component")
                .agg(F.min("first").alias("group")))
    named = (labelled.select("print", "first", label.alias("component"))
             .join(smallest, "component", "left")
             .select("print", F.coalesce("group", "first").alias("group")))
    named = written(named, "fingerprint-groups")  # one print may have a third of all rows
    return prints.join(named, "print").select("key", "print", "group")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that are first in their near-duplicate group.

    Repeated rows share a key, so all of them stay; so do rows with a null key.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words)
    extra = groups.where("key != group").select(F.col("key").alias("copy_key")).distinct()
    return docs.join(extra, docs[key] == extra["copy_key"], "left_anti")
