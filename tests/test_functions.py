"""Column expressions against plain Python computations."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import functions as F

from reelcast.functions import  vectors
from reelcast.functions.genres import decode_flags, unknown_flag_count


def test_vector_maths_unrolled_and_generic_agree(spark):
    df = spark.createDataFrame([([1.0, 2.0, -3.0], [0.5, -1.0, 2.0]), ([0.0, 0.0, 0.0], [1.0, 1.0, 1.0])],
                               "a array<double>, b array<double>")
    rows = df.select(vectors.dot("a", "b").alias("d1"), vectors.dot("a", "b", 3).alias("d2"),
                     vectors.squared_distance("a", "b").alias("s1"),
                     vectors.squared_distance("a", "b", 3).alias("s2"),
                     vectors.cosine_similarity("a", "b", 3).alias("c"),
                     vectors.is_zero_vector("a").alias("z")).collect()
    assert rows[0].d1 == rows[0].d2 == 0.5 - 2.0 - 6.0
    assert rows[0].s1 == rows[0].s2 == 0.25 + 9.0 + 25.0
    assert rows[1].c is None and rows[1].z and not rows[0].z


def test_nearest_centre_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([([1.0, 0.0],), ([0.0, 0.0],)], "v array<double>")
    centres = [(3, [2.0, 0.0]), (1, [0.0, 0.0]), (2, [1.0, 1.0])]
    got = [tuple(r.n) for r in df.select(vectors.nearest_centre("v", centres).alias("n")).collect()]
    # [1, 0] is at squared distance 1 from clusters 1, 2 and 3: the lowest wins.
    assert got == [(1.0, 1), (0.0, 1)]


def test_genre_flags_decode(spark):
    names = {0: "unknown", 1: "Action", 3: "Drama"}
    df = spark.createDataFrame([([0, 1, 0, 1],), ([1, 0, 1],), ([],)], "f array<int>")
    got = df.select(decode_flags("f", names).alias("g"), unknown_flag_count("f", names).alias("u")).collect()
    assert [(list(r.g), r.u) for r in got] == [(["Action", "Drama"], 0), (["unknown"], 1), ([], 0)]


def test_uint_parsing_bounds(spark):
    from reelcast.sources.raw_text import rating_number, uint64
    df = spark.createDataFrame([("007",), ("9223372036854775807",), ("9223372036854775808",), ("-1",),
                                (" 5",), ("4.5",), ("4.",)], "x string")
    got = df.select(uint64(F.col("x")).alias("u"), rating_number(F.col("x")).alias("r")).collect()
    assert [r.u for r in got] == [7, 2**63 - 1, None, None, None, None, None]
    assert [r.r for r in got] == [7.0, 9.223372036854776e18, 9.223372036854776e18, None, None, 4.5, None]
