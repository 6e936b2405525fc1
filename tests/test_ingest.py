"""Raw line parsing: good rows, quarantined lines, strict mode and file line numbers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from reelcast.plans import ingest
from reelcast.sources import raw_text

# Made-up raw input lines covering good rows and each kind of bad line.
LINES = [
    ("in/u.data", 1, "1\t2\t3\t880000000"),
    ("in/u.data", 2, "1\t2\t3.5\t880000001\r"),
    ("in/u.data", 3, "  7\t8\t4\t880000002  "),
    ("in/u.data", 4, "1\t2\t3"),
    ("in/u.data", 5, "\t2\t3\t880000000"),
    ("in/u.data", 6, "1\t2\tfour\t880000000"),
    ("in/u.data", 7, ""),
    ("in/u.data", 8, "1\t2\t 5\t880000000"),
    ("in/u.data", 9, "1\t2\tNaN\t880000000"),
    ("in/u.data", 10, "1\t2\t3\t999999999999999"),
    ("in/ratings/r-1.csv", 1, "userId,movieId,rating,timestamp"),
    ("in/ratings/r-1.csv", 2, "5,6,3,5,1100000000"),
    ("in/ratings/r-1.csv", 3, "5,6,4.5,1100000000"),
    ("in/ratings/r-2.csv", 1, "userId,movieId,rating,timestamp"),
    ("in/ratings/r-2.csv", 2, "9,9,2.,1100000000"),
    ("in/movies.csv", 1, "movieId,title,genres"),
    ("in/movies.csv", 2, '11,"Long Road, The (1995)",Comedy|Drama'),
    ("in/movies.csv", 3, '12,"Say ""Hi"", Bob (2001)",Drama'),
    ("in/movies.csv", 4, "13,Café (1990),Drama"),
    ("in/movies.csv", 5, "14,Too,many,fields"),
    ("in/movies.csv", 6, "x,Bad id (1990),Drama"),
    ("in/u.item", 1, "1|Café (1995)|01-Jan-1995||http://example.invalid|0|1|1"),
    ("in/u.item", 2, "2|No genre (1995)|01-Jan-1995||http://example.invalid|0|0|0"),
    ("in/u.item", 3, "3|Unknown flag|01-Jan-1995||http://example.invalid|0|0|0|1"),
    ("in/u.item", 4, "4|Bad flag|01-Jan-1995||http://example.invalid|2|0|0"),
    ("in/u.item", 5, "5|Short|x"),
    ("in/u.user", 1, "1|24|F|programmer|08901"),
    ("in/u.user", 2, "2|x|F|programmer|08901"),
    ("in/u.user", 3, "3|30|M|writer"),
    ("in/u.user", 4, "1|25|M|writer|12345-6789"),
    ("in/u.genre", 1, "unknown|0"),
    ("in/u.genre", 2, "Action|1"),
    ("in/u.genre", 3, "Adventure|2 "),
    ("in/u.genre", 4, ""),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "source string, line_no bigint, line string")


def _genres_folder(spark, tmp):
    spark.createDataFrame([(0, "unknown"), (1, "Action"), (2, "Adventure")],
                          "genre_idx int, genre string").write.parquet(f"{tmp}/genres.parquet")
    return tmp


def test_ratings_text(spark, lines):
    got = ingest.ingest_ratings_text(spark, "", lines=lines).collect()
    assert sorted((r.line_no, r.user_id, r.item_id, r.rating) for r in got) == \
        [(1, 1, 2, 3.0), (2, 1, 2, 3.5), (3, 7, 8, 4.0)]
    assert got[0].ts.year in (1997, 1998)


def test_ratings_csv_folder(spark, lines):
    got = ingest.ingest_ratings_csv(spark, "", lines=lines).collect()
    assert sorted((r.source, r.line_no, r.rating) for r in got) == [("in/ratings/r-1.csv", 3, 4.5)]


def test_quarantine_and_strict(spark, lines):
    tmp = tempfile.mkdtemp(prefix="reelcast-test-")
    ingest.ingest_ratings_text(spark, "", lines=lines, out_path=f"{tmp}/good",
                               quarantine_path=f"{tmp}/bad")
    bad = spark.read.parquet(f"{tmp}/bad").collect()
    assert sorted(r.line_no for r in bad) == [4, 5, 6, 8, 9, 10]
    assert all(r.reason for r in bad)
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.ingest_ratings_text(spark, "", lines=lines, strict=True).collect()


def test_items_csv_keeps_whole_titles(spark, lines):
    got = {r.item_id: r.title for r in ingest.ingest_items_csv(spark, "", lines=lines).collect()}
    assert got == {11: "Long Road, The (1995)", 12: 'Say "Hi", Bob (2001)', 13: "Café (1990)"}


def test_items_pipe_decodes_flags(spark, lines):
    folder = _genres_folder(spark, tempfile.mkdtemp(prefix="reelcast-test-"))
    got = {r.item_id: (r.title, list(r.genres)) for r in ingest.ingest_items_pipe(spark, folder, lines=lines).collect()}
    assert got == {1: ("Café (1995)", ["Action", "Adventure"]), 2: ("No genre (1995)", [])}


def test_users_and_genres(spark, lines):
    users = ingest.ingest_users(spark, "", lines=lines).collect()
    assert sorted((r.user_id, r.age, r.zip) for r in users) == [(1, 24, "08901"), (1, 25, "12345-6789")]
    genres = sorted(tuple(r) for r in ingest.ingest_genres(spark, "", lines=lines).collect())
    assert genres == [(0, "unknown"), (1, "Action"), (2, "Adventure")]


def test_genre_clash_fails(spark):
    clash = spark.createDataFrame([("in/u.genre", 1, "A|0"), ("in/u.genre", 2, "B|0")],
                                  "source string, line_no bigint, line string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.ingest_genres(spark, "", lines=clash).collect()


def test_audit_counts(spark, lines):
    got = {r.source: (r.n_lines, r.n_empty, r.n_header, r.n_good, r.n_bad)
           for r in ingest.raw_line_audit(spark, "", lines=lines).collect()}
    assert got["in/u.data"] == (10, 1, 0, 3, 6)
    assert got["in/ratings/r-1.csv"] == (3, 0, 1, 1, 1)
    assert got["in/movies.csv"] == (6, 0, 1, 3, 2)
    assert got["in/u.item"] == (5, 0, 0, 3, 2)


def test_read_lines_numbers_lines_exactly(spark):
    tmp = tempfile.mkdtemp(prefix="reelcast-test-")
    for name, n in (("a.txt", 5), ("b.txt", 3)):
        with open(os.path.join(tmp, name), "w") as fh:
            fh.write("\n".join(f"{name}-{i}" for i in range(1, n + 1)) + "\n")
    got = sorted((os.path.basename(r.source), r.line_no, r.line) for r in raw_text.read_lines(spark, tmp).collect())
    assert got == sorted([("a.txt", i, f"a.txt-{i}") for i in range(1, 6)]
                         + [("b.txt", i, f"b.txt-{i}") for i in range(1, 4)])


def test_file_readers_quarantine_bad_lines(spark):
    from reelcast.sources import files
    tmp = tempfile.mkdtemp(prefix="reelcast-test-")
    # Made-up rating files: a header in each file and one short row.
    for n, body in enumerate(["userId,movieId,rating,timestamp\n1,2,3.5,1100000000\n1,2\n",
                              "userId,movieId,rating,timestamp\n4,5,2,1100000001\n"]):
        with open(os.path.join(tmp, f"ratings-{n}.csv"), "w") as fh:
            fh.write(body)
    good, bad = files.read_ratings_csv(spark, tmp)
    assert sorted((r.user_id, r.item_id, r.rating) for r in good.collect()) == [(1, 2, 3.5), (4, 5, 2.0)]
    assert [(r.line_no, r.line) for r in bad.collect()] == [(3, "1,2")]


def test_latin1_catalogue_file(spark):
    from reelcast.sources import files
    tmp = tempfile.mkdtemp(prefix="reelcast-test-")
    # Made-up catalogue lines in Latin-1, one with a flag past the genre list.
    text = "1|Café Olé (1995)|01-Jan-1995||http://example.invalid|0|1\n2|Bad|x||y|0|0|1\n"
    with open(os.path.join(tmp, "u.item"), "wb") as fh:
        fh.write(text.encode("latin-1"))
    good, bad = files.read_items_pipe(spark, tmp, genre_indexes=[0, 1])
    assert [(r.item_id, r.title, list(r.flag_positions)) for r in good.collect()] == [(1, "Café Olé (1995)", [1])]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(2, "flag without a genre dictionary entry")]


@pytest.mark.parametrize("job", ["ingest_users", "ingest_items_csv"])
def test_strict_mode_fails_on_bad_lines(spark, lines, job):
    with pytest.raises((PySparkException, Py4JJavaError)):
        getattr(ingest, job)(spark, "", lines=lines, strict=True).collect()


def test_strict_items_pipe_fails_on_unknown_flag(spark, lines):
    folder = _genres_folder(spark, tempfile.mkdtemp(prefix="reelcast-test-"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.ingest_items_pipe(spark, folder, lines=lines, strict=True).collect()


def test_read_lines_numbers_lines_across_file_splits(spark):
    tmp = tempfile.mkdtemp(prefix="reelcast-test-")
    lines_in = [f"line-{i:05d}" for i in range(1, 3001)]
    with open(os.path.join(tmp, "big.txt"), "w") as fh:
        fh.write("\n".join(lines_in) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = raw_text.read_lines(spark, tmp)
        assert spark.read.text(tmp).rdd.getNumPartitions() > 1
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, text) for i, text in enumerate(lines_in)]
