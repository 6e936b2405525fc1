"""Stretches of text that repeat themselves, found on a grammar of the words.

A run is a stretch of words with a period: every word equals the one that many words
further on.  Re-Pair compresses the word ids of a text: it replaces the most frequent pair
of neighbours by a new symbol until no pair recurs.  A run that crosses the middle of a
symbol's expansion is looked for there once and then holds wherever the text derives from
that symbol.  Symbols left at the end are joined two by two, so that every run crosses the
middle of some symbol that holds all of it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelcast.llm.shared import in_batches, raw_bytes

#: Words of the shortest run.
LEAST_WORDS = 12
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, length, period
Rule = tuple[int, int]  # the two symbols that a new one stands for


def re_pair(ids: Sequence[int]) -> tuple[list[Rule], list[int]]:
    """Grammar of a sequence: the rules of the symbols -1, -2, ... and the remaining symbols.

    Among equally frequent pairs the one with the shortest expansion goes first, which
    keeps the derivation shallow.
    """
    symbols, size = list(ids), {}
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[Rule, list[int]] = defaultdict(list)
    for i in range(n - 1):
        places[symbols[i], symbols[i + 1]].append(i)
    waiting = [(-len(at), 2, pair) for pair, at in places.items() if len(at) > 1]
    heapify(waiting)
    rules: list[Rule] = []
    while waiting:
        count, width, pair = heappop(waiting)
        a, b = pair
        at = [i for i in places.get(pair, ()) if symbols[i] == a and after[i] < n and symbols[after[i]] == b]
        if len(at) < -count:  # others took some of its places
            places[pair] = at
            if len(at) > 1:
                heappush(waiting, (-len(at), width, pair))
            continue
        del places[pair]
        rules.append(pair)
        new = -len(rules)
        size[new] = width
        touched = set()
        for i in sorted(at):
            right = after[i]
            if symbols[i] != a or right >= n or symbols[right] != b:
                continue  # overlaps the place before
            symbols[i], symbols[right] = new, None
            after[i] = after[right]
            if after[i] < n:
                before[after[i]] = i
                places[new, symbols[after[i]]].append(i)
                touched.add((new, symbols[after[i]]))
            if before[i] >= 0:
                places[symbols[before[i]], new].append(before[i])
                touched.add((symbols[before[i]], new))
        for other in touched:
            if len(places[other]) > 1:
                heappush(waiting, (-len(places[other]), size.get(other[0], 1) + size.get(other[1], 1), other))
            else:
                del places[other]
    return rules, [s for s in symbols if s is not None]


def _whole_tree(rules: list[Rule], rest: list[int]) -> tuple[list[Rule], int]:
    """The rules with further ones that join the remaining symbols two by two, and the root."""
    rules = list(rules)
    while len(rest) > 1:
        joined = []
        for i in range(0, len(rest) - 1, 2):
            rules.append((rest[i], rest[i + 1]))
            joined.append(-len(rules))
        rest = joined + rest[len(rest) - len(rest) % 2:]
    return rules, rest[0]


def find_runs(ids: np.ndarray, least: int = LEAST_WORDS) -> list[Run]:
    """All runs of a sequence of numbers, by start and period.

    A run has at least ``least`` members and twice its period, the smallest that it has, and
    cannot be extended at either end.
    """
    if len(ids) < max(2, least):
        return []
    rules, root = _whole_tree(*re_pair(ids.tolist()))
    sizes = [1] * (len(rules) + 1)  # by the negated symbol; 0 stands for all words
    for i, (a, b) in enumerate(rules, 1):
        sizes[i] = sizes[max(-a, 0)] + sizes[max(-b, 0)]
    starts: list[list[int]] = [[] for _ in sizes]
    starts[-root].append(0)
    reach = (_repeated(least) + 1) // 2
    grams = _grams(ids, reach)
    found: dict[tuple[int, int], int] = {}
    for i in range(len(rules), 0, -1):  # a symbol is used in later rules only
        if sizes[i] < least:
            continue
        a, b = rules[i - 1]
        left = sizes[max(-a, 0)]
        for symbol, shift in ((a, 0), (b, left)):
            if symbol < 0 and sizes[-symbol] >= least:
                starts[-symbol] += [s + shift for s in starts[i]]
        low = starts[i][0]
        for start, end, period in _crossing(ids, grams, reach, low, low + left, low + sizes[i], least):
            for s in starts[i]:
                span = (start - low + s, end - low + s)
                found[span] = min(period, found.get(span, period))
    return _merged(found)


def _repeated(least: int) -> int:
    """At least so many neighbours of every run equal those one period on."""
    return -(-least // 2)


def _grams(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` neighbours."""
    grams = np.zeros(len(ids) - width + 1, dtype=np.uint64)
    for i in range(width):
        grams = grams * _FACTOR + ids[i:i + len(grams)].astype(np.uint64) + np.uint64(1)
    return grams


def _crossing(ids: np.ndarray, grams: np.ndarray, reach: int, low: int, middle: int, high: int,
              least: int) -> list[Run]:
    """Runs (start, end, period) within ids[low:high] that lie on both sides of the middle.

    Such a run has a whole period on one side.  On one side of the middle or of the place
    one period away, ``reach`` neighbours recur at that distance, which leaves few periods to try.
    """
    periods: set[int] = set()
    for place in (middle, middle - reach):
        if low <= place and place + reach <= high:
            periods.update((place - low - np.flatnonzero(grams[low:place] == grams[place])).tolist())
            periods.update((np.flatnonzero(grams[place + 1:high - reach + 1] == grams[place]) + 1).tolist())
    runs: list[Run] = []
    for period in sorted(periods):
        for anchor in {middle - period, middle}:
            # Multiples of a period that holds around the anchor give the same stretch again.
            if anchor < low or anchor + period > high or any(
                    period % p == 0 and a <= anchor and anchor + period <= b for a, b, p in runs):
                continue
            end = anchor + _agree(ids[anchor:high - period], ids[anchor + period:high])
            start = anchor - _agree(ids[low:anchor][::-1], ids[low + period:anchor + period][::-1])
            if end - start >= max(period, least - period) and start < middle < end + period:
                runs.append((start, end + period, period))
    return runs


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many members from the front on are equal."""
    done, width = 0, 16
    while done < len(a):
        differ = np.flatnonzero(a[done:done + width] != b[done:done + width])
        if len(differ):
            return done + int(differ[0])
        done += width
        width *= 4
    return len(a)


def _merged(found: dict[tuple[int, int], int]) -> list[Run]:
    """Maximal intervals: what one run left in several symbols overlaps by its period or more."""
    by_period: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for span, period in found.items():
        by_period[period].append(span)
    whole: dict[tuple[int, int], int] = {}
    for period, spans in by_period.items():
        spans.sort()
        start, end = spans[0]
        for a, b in [*spans[1:], (float("inf"), 0)]:
            if a + period <= end:
                end = max(end, b)
            else:
                whole[start, end] = min(period, whole.get((start, end), period))
                start, end = a, b
    return sorted((start, end - start, period) for (start, end), period in whole.items())


def text_runs(words: Sequence[bytes], least: int = LEAST_WORDS) -> list[Run]:
    """All runs of a text.

    Every word of a run belongs to a short sequence that recurs in the text, so the
    grammar is built of the stretches of such sequences; most texts have none.
    """
    short = _repeated(least)
    if len(words) < least:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    grams = _grams(ids, short)
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    if not same.any():
        return []
    recurring = np.zeros(len(grams), dtype=bool)
    recurring[order[1:][same]] = recurring[order[:-1][same]] = True
    at = np.flatnonzero(recurring)
    cuts = np.flatnonzero(np.diff(at) > short)
    found: list[Run] = []
    for a, b in zip(at[np.concatenate(([0], cuts + 1))], at[np.concatenate((cuts, [len(at) - 1]))] + short):
        found += [(int(a) + start, length, period) for start, length, period in find_runs(ids[a:b], least)]
    return found


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS,
                  into: tuple[str, str] = ("text", "runs")) -> DataFrame:
    """``key``, each text with its runs cut to one period, and the runs themselves.

    Words are separated by ASCII white space; those that stay are joined by single spaces.
    ``runs`` lists (start, length, period) in words, by start and period.  A null or empty
    text has no run and becomes an empty text; repeated rows and null keys are documents of
    their own.
    """
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    runs = "array<struct<start:long,length:long,period:long>>"
    schema = own.select("key", F.lit("").alias("text"), F.lit(None).cast(runs).alias("runs")).schema
    list_type = to_arrow_schema(schema).field("runs").type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for value in raw_bytes(batch, "text"):
                words = (value or b"").split()
                spans = text_runs(words, least)
                dropped: set[int] = set()
                for start, length, period in spans:
                    dropped.update(range(start + period, start + length))
                texts.append(b" ".join([w for i, w in enumerate(words) if i not in dropped] if dropped else words))
                found.append([dict(zip(("start", "length", "period"), span)) for span in spans])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(texts, pa.binary()).cast(pa.string()),
                                              pa.array(found, list_type)], names=schema.names)

    collapsed = own.mapInArrow(run, schema)
    return collapsed.select(F.col("key").alias(key), F.col("text").alias(into[0]), F.col("runs").alias(into[1]))
