"""Upserting latest ratings is idempotent and order-independent."""

from __future__ import annotations

import datetime
import tempfile

from reelcast.operators import quality
from reelcast.plans import cleaning

UTC = datetime.timezone.utc


def _rows(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts timestamp")


def test_upsert_twice_changes_nothing(spark):
    t = datetime.datetime(2021, 3, 1, tzinfo=UTC)
    # Made-up ratings: a re-rating, a late older row, a tie on ts and null values.
    first = [(1, 1, 3.0, t), (1, 1, 4.0, t + datetime.timedelta(days=2)), (2, 1, 2.0, t),
             (2, 1, 5.0, t), (3, 2, None, t), (3, 3, 4.0, None)]
    late = [(1, 1, 1.0, t - datetime.timedelta(days=100)), (4, 4, 2.5, t)]
    table = tempfile.mkdtemp(prefix="reelcast-test-") + "/latest"
    cleaning.upsert_latest_ratings(spark, _rows(spark, first), table)
    once = sorted(map(tuple, cleaning.upsert_latest_ratings(spark, _rows(spark, late), table).collect()))
    again = sorted(map(tuple, cleaning.upsert_latest_ratings(spark, _rows(spark, late + first), table).collect()))
    assert once == again
    direct = sorted(map(tuple, quality.latest_ratings(_rows(spark, late + first)).collect()))
    assert once == direct
    assert [r for r in once if r[0] == 2] == [(2, 1, 5.0, t.replace(tzinfo=None))]
    assert cleaning.current_version(spark, table) == 3


def test_split_tables_partition_all_rows(spark):
    from tests.conftest import folder_for
    folder = folder_for("sf0.001")
    root = tempfile.mkdtemp(prefix="reelcast-test-")
    split = cleaning.train_test_split(spark, folder, f"{root}/train", f"{root}/test")
    n_train = spark.read.parquet(f"{root}/train").count()
    n_test = spark.read.parquet(f"{root}/test").count()
    assert n_train + n_test == split.count()
    assert 0.6 < n_train / (n_train + n_test) < 0.8


def test_copies_of_the_lookups_are_not_broadcast(spark):
    ratings = spark.range(20).selectExpr("id AS user_id", "id AS item_id", "3.0D AS rating", "timestamp_seconds(id) AS ts")
    users, items = spark.range(15).withColumnRenamed("id", "user_id"), spark.range(10).withColumnRenamed("id", "item_id")
    checked = quality.rating_problems(ratings, users, items, salt=4)
    assert "Broadcast" not in checked._jdf.queryExecution().executedPlan().toString()
    assert checked.where("reason is null").count() == 10
