"""Edge cases of file layouts, late rows, parsing, exact ties and task sizes."""

import datetime

import pytest
from pyspark.sql import functions as F

from reelcast.operators import blocks
from reelcast.plans import cleaning, ingest, stream_jobs
from reelcast.sources import raw_text, tables
from reelcast.streaming import jobs
from tests.conftest import folder_for, spark_rows


@pytest.fixture(scope="module")
def parted_folder(spark, tmp_path_factory):
    """The small tables with the ratings as a folder of part files."""
    source, target = folder_for("sf0.001"), tmp_path_factory.mktemp("parted")
    spark.read.parquet(f"{source}/ratings.parquet").repartition(4).write.parquet(f"{target}/ratings.parquet")
    for name in ("movies", "user_profiles", "user_factors", "item_factors"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return str(target)


@pytest.mark.parametrize("job", [stream_jobs.stream_item_totals, stream_jobs.stream_daily_counts,
                                 stream_jobs.stream_latest_ratings, stream_jobs.stream_rmse_monitor,
                                 stream_jobs.weekly_trending_items, stream_jobs.stream_ratings_ingest])
def test_streams_read_files_and_folders_alike(spark, parted_folder, job):
    rows = spark_rows(job(spark, parted_folder))
    assert rows and rows == spark_rows(job(spark, folder_for("sf0.001")))


def test_a_very_late_row_counts_in_its_own_day(spark, tmp_path):
    def add(day, name):
        rows = [(1, 2, 4.0, datetime.datetime(2020, *day, 12))]
        spark.createDataFrame(rows, jobs.RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    paths = jobs.StreamPaths(out=f"{tmp_path}/out", checkpoint=f"{tmp_path}/checkpoint")
    for day in ((12, 1), (12, 2), (1, 5)):
        add(day, "in")
        jobs.start_daily_counts(jobs.rating_stream(spark, f"{tmp_path}/in"), paths).awaitTermination()
    days = {str(r["day"]): r["n_rows"] for r in jobs.read_daily_counts(spark, paths).collect()}
    assert days == {"2020-12-01": 1, "2020-12-02": 1, "2020-01-05": 1}


def lines(spark, texts, source="inbox/u.data"):
    return spark.createDataFrame([(source, i + 1, t) for i, t in enumerate(texts)], "source string, line_no long, line string")


def test_a_carriage_return_inside_a_field_is_bad(spark):
    parsed = raw_text.parse_users(lines(spark, ["7\r|24|M|artist|12345", "8|24|M|artist|12345"]))
    assert [r["user_id"] for r in raw_text.select_good(parsed, ["user_id"], strict=False).collect()] == [8]


def test_a_very_long_quoted_title_parses(spark):
    title = 'a ""b"", ' * 4_000
    table = lines(spark, ["movieId,title,genres", f'5,"{title}",Drama', '6,"open title,Drama'], "inbox/movies.csv")
    good = raw_text.select_good(raw_text.parse_items_csv(table), ["item_id", "title"], strict=False).collect()
    assert [(r["item_id"], r["title"]) for r in good] == [(5, title.replace('""', '"'))]


def test_a_genre_clash_fails_even_a_count(spark):
    clash = lines(spark, ["Drama|1", "Drama|1", "Comedy|1"], "inbox/u.genre")
    with pytest.raises(Exception, match="more than one name"):
        ingest.ingest_genres(spark, "", clash).count()


def test_a_block_pair_returns_one_tile_of_pairs_at_most(spark):
    ids = spark.range(9_000).select(F.col("id").alias("left_id"), F.array(F.lit(1.0)).alias("left_vec"))
    right = ids.select(F.col("left_id").alias("right_id"), F.col("left_vec").alias("right_vec"))
    spec = blocks.PairSpec(measure="dot", select="threshold", threshold=2.0)
    counts = []
    original = blocks._block_counts

    def seen(*args):
        counts.append(original(*args).first())
        return original(*args)

    blocks._block_counts = seen
    try:
        assert blocks.pair_blocks(ids, right, [], spec, block_size=65_536).count() == 0
    finally:
        blocks._block_counts = original
    assert 9_000 / counts[0]["_left_blocks"] <= blocks.TILE_ROWS and 9_000 / counts[0]["_right_blocks"] <= blocks.TILE


def test_random_split_keeps_every_row(spark):
    ratings = tables.ratings(spark, folder_for("sf0.01"))
    split = cleaning.train_test_split_random(spark, folder_for("sf0.01")).cache()
    n = ratings.count()
    assert split.drop("is_train").exceptAll(ratings).isEmpty() and split.count() == n
    assert abs(split.where("is_train").count() / n - 0.7) <= 2.5 / n ** 0.5
