"""Blocked pair scoring: all-pairs work without emitting all pairs.

Top-n recommendation, nearest neighbours and similarity search must look at
every (left, right) pair that shares a key.  Emitting those pairs as rows
would be quadratic in shuffle volume, so both sides are cut into blocks of a
bounded number of vectors per key.  Each left block is sent to every right
block of the same key (and the other way round), the two blocks meet in one
``cogroup`` task, and NumPy scores the block pair tile by tile.  Only the
selected pairs leave the task: each left row's best ``k`` or the pairs that
pass a threshold.  A final window keeps the best ``k`` across right blocks.

Costs: each left row is copied once per right block of its key and each right
row once per left block, so the shuffle is n_left * n_right / right_block +
n_right * n_left / left_block rows -- a small multiple of the inputs, never
the number of pairs -- and no task holds more than two blocks.  A key that
holds a third of all rows simply yields more blocks and more tasks.

Inside a task one BLAS product scores each tile; every pair whose score
could reach the cut (within a proven rounding bound) is then rescored
term by term in index order -- the order of :mod:`reelcast.functions.vectors`
-- so identical vectors give identical scores and ties fall to the lower id
exactly as the column expressions would.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The block scorer runs in Python workers.  Shipping this module's functions
# by value means workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block shapes.  Right blocks hold up to RIGHT_BLOCK_SIZE vectors, so each left
# row is copied to few tasks and yields few per-block top-k rows for the final
# window.  Left blocks hold between DEFAULT_BLOCK_SIZE and LEFT_BLOCK_MAX
# vectors: as few blocks as keep every core busy, since each right row is
# copied once per left block.  Inside a task, blocks are scored in tiles of
# TILE_ROWS x TILE doubles (64 MB) whatever the block sizes.
DEFAULT_BLOCK_SIZE = 1024
LEFT_BLOCK_MAX = 16384
RIGHT_BLOCK_SIZE = 65536
TILE_ROWS = 1024
TILE = 8192

# Right blocks of more vectors than CELLS_FROM are searched for the best k by cells of at most CELL.
CELL = 256
CELLS_FROM = 4096

# Cells from which each left row first takes a score that its best k must reach.
SEED_CELLS = 8


@dataclass(frozen=True)
class PairSpec:
    """What to compute for each block pair.

    measure:   'dot', 'cosine', 'sq_dist', or 'cosine_squared' for vectors of whole
               numbers from 0 on, whose equal similarities then compare equal.
    select:    'top_k' (best k per left id), 'varied' (the same by dot product, without
               those too similar to a better one), 'threshold' (score >= threshold)
               or 'all' (every pair; no vectors needed).
    k:         number kept per left id for 'top_k' and 'varied'.
    threshold: lower bound (inclusive) for 'threshold'; for 'varied' the cosine from
               which on two right vectors are too similar.  Left vectors may go on with
               right vectors chosen before, which count as better ones.
    exclude_self: drop pairs whose ids are equal.
    band_codes: when > 0, the last ``band_codes`` entries of every vector are
               locality-sensitive band codes rather than coordinates, the key
               column ``band`` names the band of the block, and a pair is kept
               only in the first band where the two vectors' codes agree.
    max_gap:   when set, the last entry of every vector is an attribute (such
               as an age) rather than a coordinate, and a pair is kept only
               when the two attributes differ by at most ``max_gap``.
    """

    measure: str = "dot"
    select: str = "top_k"
    k: int = 5
    threshold: float = 0.0
    exclude_self: bool = False
    band_codes: int = 0
    max_gap: float | None = None

    @property
    def descending(self) -> bool:
        return self.measure != "sq_dist"


def _matrix(series: pd.Series, width: int | None = None) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, width or 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def _sequential_norms(mat: np.ndarray) -> np.ndarray:
    out = np.zeros(mat.shape[0])
    for j in range(mat.shape[1]):
        out += mat[:, j] * mat[:, j]
    return np.sqrt(out)


def exact_scores(left: np.ndarray, right: np.ndarray, rows: np.ndarray, cols: np.ndarray,
                 measure: str, lnorm=None, rnorm=None) -> np.ndarray:
    """Scores of chosen pairs, summed term by term in index order."""
    a, b = left[rows], right[cols]
    out = np.zeros(len(rows))
    if measure == "sq_dist":
        for j in range(a.shape[1]):
            diff = a[:, j] - b[:, j]
            out += diff * diff
        return out
    for j in range(a.shape[1]):
        out += a[:, j] * b[:, j]
    if measure == "cosine_squared":
        # Sums of whole numbers are exact, so the first quotient is the same for equal ratios.
        return out * out / (b * b).sum(axis=1) / (a * a).sum(axis=1)
    if measure == "cosine":
        out = out / (lnorm[rows] * rnorm[cols])
    return out


def fast_scores(left: np.ndarray, right: np.ndarray, measure: str, lnorm, rnorm
                ) -> tuple[np.ndarray, np.ndarray]:
    """All pairwise scores by one BLAS product, and a per-row bound on their error.

    The bound covers the reordering of the sums, so every pair whose exact
    score could reach a cut lies within it; those candidates are then scored
    exactly by :func:`exact_scores`.
    """
    if left.shape[1] != right.shape[1]:
        raise ValueError("vectors of different lengths cannot be paired")
    prod = left @ right.T
    scale = 1e-9 * max(1, left.shape[1])
    rmax = float(rnorm.max()) if len(rnorm) else 0.0
    if measure == "dot":
        return prod, scale * (1.0 + lnorm * rmax)
    if measure == "cosine_squared":
        cosine = prod / (lnorm[:, None] * rnorm[None, :])
        return cosine * cosine, np.full(len(lnorm), 4 * scale)
    if measure == "cosine":
        return prod / (lnorm[:, None] * rnorm[None, :]), np.full(len(lnorm), scale)
    lsq, rsq = lnorm * lnorm, rnorm * rnorm
    return lsq[:, None] + rsq[None, :] - 2.0 * prod, scale * (1.0 + lsq + rmax * rmax)


def _select_tile(left: np.ndarray, right: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray,
                 spec: PairSpec, excluded: np.ndarray | None
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row positions, column positions and exact scores kept from one tile."""
    valid = np.ones((len(left_ids), len(right_ids)), dtype=bool)
    if spec.exclude_self:
        valid &= left_ids[:, None] != right_ids[None, :]
    if excluded is not None:
        valid &= ~excluded
    if spec.select == "all":
        rows, cols = np.nonzero(valid)
        return rows, cols, np.zeros(len(rows))
    lnorm, rnorm = _sequential_norms(left), _sequential_norms(right)
    approx, margin = fast_scores(left, right, spec.measure, lnorm, rnorm)
    if spec.select == "threshold":
        rows, cols = np.nonzero(valid & (approx >= spec.threshold - margin[:, None]))
        exact = exact_scores(left, right, rows, cols, spec.measure, lnorm, rnorm)
        keep = exact >= spec.threshold
        return rows[keep], cols[keep], exact[keep]
    # top_k: cut each row at its k-th best approximate score less twice the
    # error bound and score the survivors exactly.
    key = approx if spec.descending else -approx
    key = np.where(valid, key, -np.inf)
    n_right = key.shape[1]
    if n_right > spec.k:
        kth = np.partition(key, n_right - spec.k, axis=1)[:, n_right - spec.k]
        keep = valid & (key >= (kth - 2.0 * margin)[:, None])
    else:
        keep = valid
    rows, cols = np.nonzero(keep)
    return rows, cols, exact_scores(left, right, rows, cols, spec.measure, lnorm, rnorm)


def _best_k(rows: np.ndarray, cols: np.ndarray, exact: np.ndarray, right_ids: np.ndarray,
            spec: PairSpec) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep each row's k best candidates by exact score, ties to the lower right id."""
    if len(rows) == 0:
        return rows, cols, exact
    exact_key = exact if spec.descending else -exact
    order = np.lexsort((right_ids[cols], -exact_key, rows))
    rows, cols, exact = rows[order], cols[order], exact[order]
    starts = np.r_[0, np.flatnonzero(np.diff(rows)) + 1]
    run_id = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(rows)]))
    take = (np.arange(len(rows)) - starts[run_id]) < spec.k
    return rows[take], cols[take], exact[take]


def _cells(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Positions of the vectors in cells of at most ``size``, halved along their widest column."""
    cells, wide = [], [np.arange(len(vectors))]
    while wide:
        own = wide.pop()
        if len(own) <= size:
            cells.append(own)
            continue
        column = vectors[own, vectors[own].var(axis=0).argmax()]
        order = np.argpartition(column, len(own) // 2)
        wide += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
    return cells


def _top_in_cells(left: np.ndarray, right: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray,
                  spec: PairSpec, excluded_pairs: tuple[np.ndarray, np.ndarray] | None,
                  tile_rows: int, cell_size: int = CELL) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best k by dot product or cosine, scoring only cells that can hold one of them.

    No vector of a cell scores more than the cell's centre and the left vector's length times the
    cell's radius together.  Each row's most promising cells give a k-th best score,
    and cells whose bound lies below it are left out for that row.
    """
    lnorm, rnorm = _sequential_norms(left), _sequential_norms(right)
    a, b = (left, right) if spec.measure == "dot" else (left / lnorm[:, None], right / rnorm[:, None])
    length = lnorm if spec.measure == "dot" else np.ones(len(left))
    margin = 1e-9 * max(1, left.shape[1]) * (1.0 + length * (rnorm.max() if spec.measure == "dot" else 1.0))
    cells = _cells(b, cell_size)
    order, ends = np.concatenate(cells), np.cumsum([len(c) for c in cells])
    starts, b = ends - [len(c) for c in cells], b[order]
    centres = np.stack([b[s:e].mean(axis=0) for s, e in zip(starts, ends)])
    radius = np.array([np.sqrt(((b[s:e] - c) ** 2).sum(axis=1).max()) for s, e, c in zip(starts, ends, centres)])
    barred_rows, barred_columns = excluded_pairs or (np.zeros(0, np.int64), np.zeros(0, np.int64))
    if spec.exclude_self:
        own = pd.Index(right_ids).get_indexer(left_ids)
        barred_rows = np.concatenate([barred_rows, np.flatnonzero(own >= 0)])
        barred_columns = np.concatenate([barred_columns, own[own >= 0]])
    barred_columns = np.argsort(order)[barred_columns]

    found = []
    for r0 in range(0, len(left), tile_rows):
        rows, near = a[r0:r0 + tile_rows], margin[r0:r0 + tile_rows]
        inside = (barred_rows >= r0) & (barred_rows < r0 + len(rows))
        barred = np.zeros((len(rows), len(b)), dtype=bool) if inside.any() else None
        if barred is not None:
            barred[barred_rows[inside] - r0, barred_columns[inside]] = True

        def scores(who: np.ndarray, cell: int) -> np.ndarray:
            out = rows[who] @ b[starts[cell]:ends[cell]].T
            if barred is not None:
                out[barred[who, starts[cell]:ends[cell]]] = -np.inf
            return out

        bound = rows @ centres.T + length[r0:r0 + len(rows), None] * radius + near[:, None]
        best = np.full((len(rows), spec.k), -np.inf)
        promising = np.argpartition(-bound, min(SEED_CELLS, len(cells)) - 1, axis=1)[:, :SEED_CELLS]
        for place in range(promising.shape[1]):
            for cell in np.unique(promising[:, place]):
                who = np.flatnonzero(promising[:, place] == cell)
                both = np.hstack([best[who], scores(who, cell)])
                best[who] = np.partition(both, both.shape[1] - spec.k, axis=1)[:, -spec.k:]
        floor = np.maximum(best.min(axis=1) - 2.0 * near, np.finfo(np.float64).min)  # barred pairs stay below
        reached = bound >= floor[:, None]
        part = []
        for cell in np.flatnonzero(reached.any(axis=0)):
            who = np.flatnonzero(reached[:, cell])
            value = scores(who, cell)
            at, column = np.divmod(np.flatnonzero(value >= floor[who, None]), value.shape[1])
            part.append((who[at] + r0, order[starts[cell] + column]))
        if part:
            i, j = (np.concatenate([p[side] for p in part]) for side in (0, 1))
            found.append(_best_k(i, j, exact_scores(left, right, i, j, spec.measure, lnorm, rnorm), right_ids, spec))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate([f[i] for f in found]) for i in range(3))


def _select_varied(left: np.ndarray, right: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray,
                   spec: PairSpec, excluded_pairs: tuple[np.ndarray, np.ndarray] | None
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's best columns one after another, each barring those similar to it."""
    by_id = np.argsort(right_ids)  # the first of equal scores has the lowest id
    right = right[by_id]
    norms = _sequential_norms(right)
    unit = right / np.where(norms > 0, norms, 1.0)[:, None]  # a zero vector is similar to none
    rank, out = right.shape[1], []
    step = max(1, TILE_ROWS * TILE // max(1, len(right)))
    column = np.argsort(by_id)
    for r0 in range(0, len(left_ids), step):
        rows = left[r0:r0 + step]
        scores = rows[:, :rank] @ right.T
        if excluded_pairs is not None:
            inside = (excluded_pairs[0] >= r0) & (excluded_pairs[0] < r0 + step)
            scores[excluded_pairs[0][inside] - r0, column[excluded_pairs[1][inside]]] = -np.inf
        for at in range(rank, rows.shape[1], rank):
            chosen = rows[:, at:at + rank]
            length = np.linalg.norm(chosen, axis=1)
            scores[chosen / np.where(length > 0, length, 1.0)[:, None] @ unit.T >= spec.threshold] = -np.inf
        for _ in range(spec.k):
            best = scores.argmax(axis=1)
            found = np.flatnonzero(scores[np.arange(len(rows)), best] > -np.inf)
            if not len(found):
                break
            out.append((found + r0, by_id[best[found]]))
            scores[unit[best] @ unit.T >= spec.threshold] = -np.inf
            scores[np.arange(len(rows)), best] = -np.inf
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    rows, cols = (np.concatenate([o[i] for o in out]) for i in (0, 1))
    return rows, cols, exact_scores(left[:, :rank], right[column], rows, cols, "dot")


def select_pairs(left: np.ndarray, right: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray,
                 spec: PairSpec, excluded_pairs: tuple[np.ndarray, np.ndarray] | None = None,
                 left_attr: np.ndarray | None = None, right_attr: np.ndarray | None = None,
                 tile: int = TILE, tile_rows: int = TILE_ROWS
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row positions, column positions and exact scores of the pairs to keep.

    The block pair is processed in tiles of ``tile_rows`` x ``tile``; for
    'top_k' each row's candidates from all its tiles are merged and cut again.
    """
    if spec.select == "varied":
        return _select_varied(left, right, left_ids, right_ids, spec, excluded_pairs)
    if (spec.select == "top_k" and spec.measure in ("dot", "cosine") and left_attr is None and len(right_ids) > CELLS_FROM
            and left.shape[1] == right.shape[1] and np.isfinite(left).all() and np.isfinite(right).all()):
        return _top_in_cells(left, right, left_ids, right_ids, spec, excluded_pairs, tile_rows)
    out = []
    for r0 in range(0, len(left_ids), tile_rows):
        r1 = min(r0 + tile_rows, len(left_ids))
        parts = []
        for c0 in range(0, len(right_ids), tile):
            c1 = min(c0 + tile, len(right_ids))
            excluded = None
            if left_attr is not None:
                excluded = np.abs(left_attr[r0:r1, None] - right_attr[None, c0:c1]) > spec.max_gap
            if excluded_pairs is not None:
                lpos, rpos = excluded_pairs
                inside = (lpos >= r0) & (lpos < r1) & (rpos >= c0) & (rpos < c1)
                if inside.any():
                    if excluded is None:
                        excluded = np.zeros((r1 - r0, c1 - c0), dtype=bool)
                    excluded[lpos[inside] - r0, rpos[inside] - c0] = True
            rows, cols, vals = _select_tile(left[r0:r1], right[c0:c1], left_ids[r0:r1],
                                            right_ids[c0:c1], spec, excluded)
            parts.append((rows + r0, cols + c0, vals))
        if not parts:
            continue
        rows, cols, vals = (np.concatenate([p[i] for p in parts]) for i in range(3))
        if spec.select == "top_k":
            rows, cols, vals = _best_k(rows, cols, vals, right_ids, spec)
        out.append((rows, cols, vals))
    if not out:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0)
    return tuple(np.concatenate([p[i] for p in out]) for i in range(3))


def _block_counts(left: DataFrame, right: DataFrame, keys: list[str], block_size: int,
                  left_block_max: int, right_block_size: int, cores: int) -> DataFrame:
    """Blocks per key.

    Right blocks follow the size bound.  Left blocks lie between the two size
    bounds: a key gets its share of the cores (in proportion to its left rows)
    as block pairs, and no more, since every extra left block costs one more
    copy of the key's right rows.
    """
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_left"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_right"))
    per_key = lc.join(rc, keys).withColumn("_one", F.lit(1))
    # One aggregated row: the left rows of all keys together.
    total = per_key.agg(F.sum("_n_left").alias("_all_left"), F.lit(1).alias("_one"))
    right_blocks = F.ceil(F.col("_n_right") / right_block_size)
    share = F.ceil(F.lit(cores) * F.col("_n_left") / F.col("_all_left"))
    fewest = F.ceil(F.col("_n_left") / left_block_max)
    most = F.ceil(F.col("_n_left") / block_size)
    left_blocks = F.greatest(fewest, F.least(most, F.ceil(share / F.col("_right_blocks"))), F.lit(1))
    return (per_key.join(F.broadcast(total), "_one")
            .withColumn("_right_blocks", right_blocks.cast("int"))
            .withColumn("_left_blocks", left_blocks.cast("int"))
            .select(*keys, "_left_blocks", "_right_blocks"))


def _attach_counts(df: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(counts, keys)


def pair_blocks(left: DataFrame, right: DataFrame, keys: list[str], spec: PairSpec,
                block_size: int = DEFAULT_BLOCK_SIZE, exclude: DataFrame | None = None,
                keep_all_ranks: bool = False, right_block_size: int = RIGHT_BLOCK_SIZE,
                tile: int = TILE, left_block_max: int = LEFT_BLOCK_MAX,
                tile_rows: int = TILE_ROWS) -> DataFrame:
    """Score pairs of rows that share ``keys``.

    left:    keys, left_id bigint, left_vec array<double>
    right:   keys, right_id bigint, right_vec array<double>
    exclude: optional keys, left_id, right_id of pairs to leave out
    Returns keys, left_id, right_id, score (and rank for 'top_k' and 'varied').
    """
    if not keys:
        tagged = [None if df is None else df.withColumn("_pair_key", F.lit(0))
                  for df in (left, right, exclude)]
        out = pair_blocks(tagged[0], tagged[1], ["_pair_key"], spec, block_size, tagged[2],
                          keep_all_ranks, right_block_size, tile, left_block_max, tile_rows)
        return out.drop("_pair_key")

    if spec.select in ("threshold", "all"):
        # Every pair of two blocks may be returned, so a block pair is one tile at most.
        right_block_size = min(right_block_size, tile)
        left_block_max = block_size = min(block_size, tile_rows)
    spark = left.sparkSession
    # The per-key block counts stay a lazy part of the plan: AQE broadcasts
    # them once their measured size is known (one row per key), and the
    # inputs are read once for the whole job rather than once more for a count.
    # A fixed partition count for the block pairs, two per core: AQE may not
    # fold them into a few tasks when the inputs are small but the pair work is
    # not, and the count follows the cluster rather than a shuffle setting
    # tuned for other stages.
    n_parts = 2 * spark.sparkContext.defaultParallelism
    counts = _block_counts(left, right, keys, block_size, max(block_size, left_block_max),
                           right_block_size, n_parts)

    def hash_block(col: str, n: str):
        return F.pmod(F.xxhash64(F.col(col)), F.col(n)).cast("int")

    group_cols = keys + ["_lb", "_rb"]
    # Fresh key attributes on each side: both sides often derive from one
    # DataFrame, and the co-group must not see one attribute on both sides.
    fresh_keys = [F.col(k).alias(k) for k in keys]
    lhs = (_attach_counts(left, counts, keys)
           .withColumn("_lb", hash_block("left_id", "_left_blocks"))
           .withColumn("_rb", F.explode(F.sequence(F.lit(0), F.col("_right_blocks") - 1)))
           .select(*fresh_keys, "_lb", "_rb", "left_id", "left_vec"))
    rhs = (_attach_counts(right, counts, keys)
           .withColumn("_rb", hash_block("right_id", "_right_blocks"))
           .withColumn("_lb", F.explode(F.sequence(F.lit(0), F.col("_left_blocks") - 1)))
           .select(*fresh_keys, "_lb", "_rb", "right_id", "right_vec",
                   F.lit(None).cast("bigint").alias("excluded_left_id")))
    if exclude is not None:
        # Empty vectors, not null ones: after every row Spark walks over all nulls at the end of an Arrow list column.
        marks = (_attach_counts(exclude, counts, keys)
                 .select(*fresh_keys,
                         hash_block("left_id", "_left_blocks").alias("_lb"),
                         hash_block("right_id", "_right_blocks").alias("_rb"),
                         "right_id",
                         F.array().cast("array<double>").alias("right_vec"),
                         F.col("left_id").alias("excluded_left_id")))
        rhs = rhs.unionByName(marks)
    lhs = lhs.repartition(n_parts, *group_cols)
    rhs = rhs.repartition(n_parts, *group_cols)

    key_fields = [f for f in left.schema.fields if f.name in keys]
    out_schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in key_fields]
                           + ["left_id bigint", "right_id bigint", "score double"])
    columns = [*keys, "left_id", "right_id", "score"]

    def frame(key_values, left_ids, right_ids, scores) -> pd.DataFrame:
        n = len(left_ids)
        out = {k: pd.Series([v] * n, dtype=object) for k, v in zip(keys, key_values)}
        out["left_id"] = pd.Series(left_ids, dtype="int64")
        out["right_id"] = pd.Series(right_ids, dtype="int64")
        out["score"] = pd.Series(scores, dtype="float64")
        return pd.DataFrame(out, columns=columns)

    def score_block(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        empty = frame([None] * len(keys), [], [], [])
        if lpdf.empty or rpdf.empty:
            return empty
        key_values = [lpdf[k].iloc[0] for k in keys]
        marks_mask = rpdf["excluded_left_id"].notna().to_numpy()
        items = rpdf[~marks_mask]
        if items.empty:
            return empty
        left_ids = lpdf["left_id"].to_numpy(dtype=np.int64)
        right_ids = items["right_id"].to_numpy(dtype=np.int64)
        left_codes = right_codes = None
        if spec.select == "all":
            lmat = np.zeros((len(left_ids), 0))
            rmat = np.zeros((len(right_ids), 0))
        else:
            lmat, rmat = _matrix(lpdf["left_vec"]), _matrix(items["right_vec"])
            if spec.band_codes:
                w = spec.band_codes
                lmat, left_codes = lmat[:, :-w], lmat[:, -w:]
                rmat, right_codes = rmat[:, :-w], rmat[:, -w:]
        lattr = rattr = excluded_pairs = None
        if spec.max_gap is not None:
            lattr, rattr = lmat[:, -1], rmat[:, -1]
            lmat, rmat = lmat[:, :-1], rmat[:, :-1]
        if marks_mask.any():
            marked = rpdf[marks_mask]
            lpos = pd.Index(left_ids).get_indexer(marked["excluded_left_id"].to_numpy(dtype=np.int64))
            rpos = pd.Index(right_ids).get_indexer(marked["right_id"].to_numpy(dtype=np.int64))
            ok = (lpos >= 0) & (rpos >= 0)
            excluded_pairs = (lpos[ok], rpos[ok])
        rows, cols, vals = select_pairs(lmat, rmat, left_ids, right_ids, spec, excluded_pairs,
                                        lattr, rattr, tile, tile_rows)
        if left_codes is not None and len(rows):
            first_band = np.argmax(left_codes[rows] == right_codes[cols], axis=1)
            keep = first_band == int(lpdf["band"].iloc[0])
            rows, cols, vals = rows[keep], cols[keep], vals[keep]
        return frame(key_values, left_ids[rows], right_ids[cols], vals.astype(np.float64))

    scored = (lhs.groupBy(*group_cols)
              .cogroup(rhs.groupBy(*group_cols))
              .applyInPandas(score_block, out_schema))
    if spec.select in ("threshold", "all"):
        return scored
    order = F.col("score").desc() if spec.descending else F.col("score").asc()
    window = Window.partitionBy(*keys, "left_id").orderBy(order, F.col("right_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(window))
    return ranked if keep_all_ranks else ranked.where(F.col("rank") <= spec.k)
