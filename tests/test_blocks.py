"""The blocked pair scorer against a brute-force pandas computation."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest

from reelcast.operators import blocks
from reelcast.operators.blocks import PairSpec, pair_blocks


def _brute(left, right, spec, exclude=()):
    rows = []
    for (lk, lid, lv), (rk, rid, rv) in itertools.product(left, right):
        if lk != rk or (spec.exclude_self and lid == rid) or (lid, rid) in exclude:
            continue
        a, b = np.array(lv, float), np.array(rv, float)
        if spec.measure == "dot":
            s = sum(a[i] * b[i] for i in range(len(a)))
        elif spec.measure == "sq_dist":
            s = sum((a[i] - b[i]) ** 2 for i in range(len(a)))
        else:
            s = sum(a[i] * b[i] for i in range(len(a))) / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))
        rows.append((lk, lid, rid, s))
    if spec.select == "threshold":
        return sorted((k, l, r, round(s, 9)) for k, l, r, s in rows if s >= spec.threshold)
    out = []
    sign = -1 if spec.descending else 1
    for (k, lid), group in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1])), key=lambda r: (r[0], r[1])):
        best = sorted(group, key=lambda r: (sign * r[3], r[2]))[: spec.k]
        out += [(k, lid, r, round(s, 9), rank + 1) for rank, (_, _, r, s) in enumerate(best)]
    return sorted(out)


def _frames(spark, left, right):
    ldf = spark.createDataFrame(left, "key string, left_id bigint, left_vec array<double>")
    rdf = spark.createDataFrame(right, "key string, right_id bigint, right_vec array<double>")
    return ldf, rdf


def _made_up(n_left=40, n_right=30, seed=1):
    # Made-up vectors with exact ties (repeated vectors) and a key that holds most rows.
    rng = np.random.default_rng(seed)
    base = rng.integers(-3, 4, size=(8, 3)).astype(float).tolist()
    left = [("hot" if i % 5 else "cold", i, base[i % 8]) for i in range(n_left)]
    right = [("hot" if i % 7 else "cold", 100 + i, base[(i * 3) % 8]) for i in range(n_right)]
    return left, right


@pytest.mark.parametrize("measure", ["dot", "sq_dist"])
@pytest.mark.parametrize("block_size", [3, 1000])
def test_top_k_matches_brute_force(spark, measure, block_size):
    left, right = _made_up()
    spec = PairSpec(measure=measure, select="top_k", k=4)
    ldf, rdf = _frames(spark, left, right)
    got = pair_blocks(ldf, rdf, ["key"], spec, block_size=block_size, right_block_size=2 * block_size,
                      tile=max(2, block_size // 2), left_block_max=4 * block_size, tile_rows=2).collect()
    got = sorted((r.key, r.left_id, r.right_id, round(r.score, 9), r.rank) for r in got)
    assert got == _brute(left, right, spec)


def test_threshold_self_pairs_and_exclusions(spark):
    left, _ = _made_up()
    left = [(k, i, v) for k, i, v in left if any(v)]
    right = [(k, i, v) for k, i, v in left]
    spec = PairSpec(measure="cosine", select="threshold", threshold=0.5, exclude_self=True)
    ldf, rdf = _frames(spark, left, right)
    got = pair_blocks(ldf, rdf, ["key"], spec, block_size=4, right_block_size=6, tile=4).collect()
    got = sorted((r.key, r.left_id, r.right_id, round(r.score, 9)) for r in got)
    assert got == _brute(left, right, spec)


def test_excluded_pairs_are_not_candidates(spark):
    left, right = _made_up(10, 12)
    exclude = {(i, 100 + j) for i in range(10) for j in range(12) if (i + j) % 3 == 0}
    spec = PairSpec(measure="dot", select="top_k", k=3)
    ldf, rdf = _frames(spark, left, right)
    ex_rows = [(k, i, r) for (k, i, _v) in left for (rk, r, _w) in right if rk == k and (i, r) in exclude]
    ex = spark.createDataFrame(ex_rows, "key string, left_id bigint, right_id bigint")
    got = pair_blocks(ldf, rdf, ["key"], spec, block_size=2, exclude=ex, right_block_size=3,
                      tile=2).collect()
    got = sorted((r.key, r.left_id, r.right_id, round(r.score, 9), r.rank) for r in got)
    assert got == _brute(left, right, spec, exclude)


def test_all_pairs(spark):
    left, right = _made_up(7, 7)
    right = [(k, i - 100, v) for k, i, v in right]
    spec = PairSpec(select="all", exclude_self=True)
    ldf, rdf = _frames(spark, left, right)
    got = sorted((r.key, r.left_id, r.right_id) for r in pair_blocks(ldf, rdf, ["key"], spec, 2,
                                                                              right_block_size=3, tile=2).collect())
    want = sorted((lk, li, ri) for lk, li, _ in left for rk, ri, _ in right if lk == rk and li != ri)
    assert got == want


@pytest.mark.parametrize("measure", ["dot", "cosine"])
def test_search_by_cells_finds_the_same_as_scoring_every_pair(measure, monkeypatch):
    rng = np.random.default_rng(3)
    right = np.round(rng.normal(size=(3000, 4)), 1) + 0.05  # rounded, so that scores tie
    left = np.concatenate([right[:150], rng.normal(size=(50, 4))])
    left_ids, right_ids = np.arange(200), rng.permutation(3000)
    barred = rng.integers(200, size=4000), rng.integers(3000, size=4000)
    spec = blocks.PairSpec(measure=measure, k=7, exclude_self=True)
    plain = blocks.select_pairs(left, right, left_ids, right_ids, spec, barred)
    scored, exact = [], blocks._cells
    monkeypatch.setattr(blocks, "CELLS_FROM", 100)
    monkeypatch.setattr(blocks, "_cells", lambda vectors, size: scored.append(size) or exact(vectors, 40))
    by_cells = blocks.select_pairs(left, right, left_ids, right_ids, spec, barred, tile_rows=64)
    assert scored
    for a, b in zip(plain, by_cells):
        np.testing.assert_array_equal(a, b)


def test_many_excluded_pairs_reach_a_task_in_linear_time(spark):
    left, right = _frames(spark, [("a", 0, [1.0])], [("a", i, [float(i)]) for i in range(4)])
    barred = spark.range(3, 150_003, 1, 4).selectExpr("'a' AS key", "0L AS left_id", "id AS right_id")
    pair_blocks(left, right, ["key"], PairSpec(k=1), exclude=barred.limit(10)).collect()  # starts the workers
    start = time.monotonic()
    found = pair_blocks(left, right, ["key"], PairSpec(k=1), exclude=barred).collect()
    assert [(r.right_id, r.score) for r in found] == [(2, 2.0)]
    assert time.monotonic() - start < 20  # a few seconds; over a minute when time grows with the square
