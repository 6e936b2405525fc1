"""Connected components of a link table, computed by Spark without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (a, b).

    Each round first hangs the larger neighbours of every node on its smallest
    neighbour, then does the same for the smaller ones, until all links of a
    component point at its smallest node.  The number of rounds grows with the
    logarithm of the component size.  Links with a null end, loops and repeated
    links do no harm.
    """
    edges = written(_tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a is not null and b is not null")), "links")
    state = _state(edges)
    while state[0]:
        edges = written(_tidy(_hang_smaller(_hang_larger(edges))), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    low = written(low, "lowest-neighbours")  # so that Spark can split the links of a hub in the join
    return _tidy(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    low = written(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
    return (edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", "low")))
