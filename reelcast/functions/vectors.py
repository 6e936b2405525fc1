"""Vector maths on ``array<double>`` columns, kept inside the JVM.

With a known length the expressions are unrolled into plain arithmetic, which
whole-stage code generation compiles; without one they fall back to
higher-order array functions.  Sums run in index order starting from the
first product, so every engine that adds in that order gets the same bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(terms: list[Column]) -> Column:
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def dot(a, b, rank: int | None = None) -> Column:
    """Dot product of two vectors."""
    a, b = _col(a), _col(b)
    if rank:
        return _sum([a[i] * b[i] for i in range(rank)])
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(a, rank: int | None = None) -> Column:
    a = _col(a)
    if rank:
        return _sum([a[i] * a[i] for i in range(rank)])
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x)


def norm(a, rank: int | None = None) -> Column:
    return F.sqrt(squared_norm(a, rank))


def squared_distance(a, b, rank: int | None = None) -> Column:
    """Sum of squared differences, with no square root."""
    a, b = _col(a), _col(b)
    if rank:
        return _sum([(a[i] - b[i]) * (a[i] - b[i]) for i in range(rank)])
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, x: acc + x)


def squared_distance_to(a, point: Sequence[float]) -> Column:
    """Squared distance from a vector column to a fixed point given as literals."""
    a = _col(a)
    return _sum([(a[i] - F.lit(float(v))) * (a[i] - F.lit(float(v))) for i, v in enumerate(point)])


def cosine_similarity(a, b, rank: int | None = None) -> Column:
    """a.b / (|a| |b|); null when either vector is all zeros."""
    denom = norm(a, rank) * norm(b, rank)
    return F.when(denom != 0, dot(a, b, rank) / denom)


def nearest_centre(a, centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct (sq_dist, cluster) of the nearest of a few fixed centres.

    Ties go to the lower cluster number because structs compare field by
    field.  The centres are literals, so the expression needs no join.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    options = [F.struct(squared_distance_to(a, vec).alias("sq_dist"),
                        F.lit(int(cluster)).alias("cluster"))
               for cluster, vec in sorted(centres)]
    return options[0] if len(options) == 1 else F.least(*options)


def all_centre_distances(a, centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Array of structs (cluster, sq_dist), one per fixed centre."""
    return F.array(*[F.struct(F.lit(int(cluster)).alias("cluster"),
                              squared_distance_to(a, vec).alias("sq_dist"))
                     for cluster, vec in sorted(centres)])


def is_zero_vector(a) -> Column:
    return F.forall(_col(a), lambda x: x == 0.0)
