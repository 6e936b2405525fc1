"""Language identification: naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a single space, and all
runs of one to three characters are hashed into a fixed number of buckets.
Spark counts the buckets per language over the training rows; the matrix of log
probabilities (languages x buckets, a size that does not grow with the data)
goes to the executors, which score whole texts in numpy.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: Training rows taken per language; more rows do not change the tables noticeably.
TRAINING_ROWS = 5_000
UNKNOWN = "und"
_PIECE = 1 << 18
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages in order, and log probabilities of shape (buckets, languages)."""

    languages: list[str]
    log_probability: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_buckets(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of all n-grams, for some texts at a time so that memory is bounded."""
    overlap = max(ORDERS) - 1
    pieces, numbers, size = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text), _PIECE):
            pieces.append(f" {text[max(0, start - overlap):start + _PIECE].lower()} ")
            numbers.append(number)
            size += len(pieces[-1])
            if size >= _PIECE:
                yield from _hashed(pieces, numbers)
                pieces, numbers, size = [], [], 0
    if pieces:
        yield from _hashed(pieces, numbers)


def _hashed(pieces: list[str], numbers: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    doubled = (codes[1:] == 32) & (codes[:-1] == 32) & (piece[1:] == piece[:-1])
    kept = np.concatenate(([True], ~doubled))
    codes, piece = codes[kept], piece[kept]
    number_of = np.array(numbers)
    for order in ORDERS:
        width = max(0, len(codes) - order + 1)
        mixed = np.full(width, order, dtype=np.uint32)
        for i in range(order):
            mixed = (mixed ^ codes[i:i + width]) * _FACTORS[i]
            mixed ^= mixed >> np.uint32(15)
        inside = piece[:width] == piece[order - 1:]
        yield number_of[piece[:width][inside]], (mixed[inside] % np.uint32(BUCKETS)).astype(np.int64)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from at most about ``rows`` rows per language, picked by a hash of ``key``.

    Rows with a null text or language are skipped.  With no usable row the model
    knows no language and every prediction is ``und``.
    """
    data = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                           F.col(lang).alias("lang")).where("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in data.groupBy("lang").count()
        .collect()}
    if not totals:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for name, n in totals.items()
                           for x in (name, min(1.0, rows / n))])
    unit = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = data.where(unit < F.coalesce(share[F.col("lang")], F.lit(0.0))).select("text", "lang")
    counts = (sample.mapInArrow(_count_buckets, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(totals)
    table = np.full((BUCKETS, len(languages)), 0.5)
    column = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    table[counts["bucket"].to_numpy(dtype=np.int64), column] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)))


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, row_lang = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
        counts = np.zeros(len(langs) * BUCKETS, dtype=np.int64)
        for row, buckets in gram_buckets(batch.column("text").to_pylist()):
            counts += np.bincount(row_lang[row] * BUCKETS + buckets, minlength=len(counts))
        for lang, own in zip(langs, counts.reshape(len(langs), BUCKETS)):
            totals[lang] = totals.get(lang, 0) + own
    for lang, total in totals.items():
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(filled), pa.string()), pa.array(filled, pa.int32()),
             pa.array(total[filled], pa.int64())], names=["lang", "bucket", "n"])


def predict(docs: DataFrame, model: LanguageModel, text: str = "text",
            into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """All rows and columns of ``docs`` plus the predicted language and its probability.

    A null text, or one without any letter, gets ``und`` and 0.  Columns that
    already have the names of ``into`` are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in into]
    schema = docs.select(*kept, F.lit("").alias(into[0]), F.lit(0.0).alias(into[1])).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, chances = _predicted([t or "" for t in batch.column(text).to_pylist()], shipped.value)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()),
                                              pa.array(chances)], names=[*kept, *into])

    return docs.mapInArrow(score, schema)


def _predicted(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and probability of each text, from the sums of its n-grams' log probabilities."""
    known = np.array([bool(model.languages) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    total = np.zeros((len(texts), max(1, len(model.languages))))
    if known.any():
        for row, buckets in gram_buckets(texts):
            for i in range(len(model.languages)):
                total[:, i] += np.bincount(row, model.log_probability[buckets, i], minlength=len(texts))
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    best = chance.argmax(axis=1)
    share = np.where(known, chance.max(axis=1) / chance.sum(axis=1), 0.0)
    return [model.languages[i] if k else UNKNOWN for i, k in zip(best, known)], share


def held_out(key: str = "doc_id"):
    """Whether a row belongs to the quarter that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def train_on_documents(docs: DataFrame) -> LanguageModel:
    """Learn from the documents outside the held-out quarter."""
    return train(docs.where(~F.coalesce(held_out(), F.lit(False))))
