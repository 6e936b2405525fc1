"""Streaming jobs: results equal the batch definition, whatever the batches, and restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelcast.operators import profile, quality
from reelcast.streaming import jobs
from tests.conftest import normalise

UTC = datetime.timezone.utc
SCHEMA = pa.schema([("user_id", pa.int64()), ("item_id", pa.int64()), ("rating", pa.float64()),
                    ("ts", pa.timestamp("us", tz="UTC"))])


def _t(day, hour=0):
    return datetime.datetime(2020, 1, 1, tzinfo=UTC) + datetime.timedelta(days=day, hours=hour)


# Made-up rating batches: repeats, re-ratings, null values and a row 100 days late.
BATCH_1 = [(1, 10, 4.0, _t(200)), (1, 10, 4.0, _t(200)), (2, 10, 3.0, _t(201)), (2, 11, None, _t(201)),
           (3, 12, 5.0, None), (4, 10, 6.0, _t(202))]
BATCH_2 = [(1, 10, 2.0, _t(205)), (5, 12, 1.0, _t(101)), (1, 10, 4.0, _t(200)), (2, 10, 5.0, _t(201))]


def _write(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)], schema=SCHEMA)
    pq.write_table(table, os.path.join(folder, name))


@pytest.fixture()
def source():
    folder = tempfile.mkdtemp(prefix="reelcast-test-src-")
    _write(folder, "part-1.parquet", BATCH_1)
    return folder


def _paths():
    root = tempfile.mkdtemp(prefix="reelcast-test-run-")
    return jobs.StreamPaths(out=f"{root}/out", checkpoint=f"{root}/ckpt")


def _batch_df(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts timestamp")


def test_item_totals_resume_without_double_counting(spark, source):
    paths = _paths()
    jobs.start_item_totals(jobs.rating_stream(spark, source), paths).awaitTermination()
    _write(source, "part-2.parquet", BATCH_2)
    jobs.start_item_totals(jobs.rating_stream(spark, source), paths).awaitTermination()
    # A third run with no new files must change nothing.
    jobs.start_item_totals(jobs.rating_stream(spark, source), paths).awaitTermination()
    got = normalise([tuple(r) for r in jobs.read_item_totals(spark, paths)
                     .select("item_id", "rating_sum", "rating_count", "rating_avg").collect()])
    want = normalise([tuple(r) for r in profile.item_rating_totals(_batch_df(spark, BATCH_1 + BATCH_2)).collect()])
    assert got == want


def test_latest_and_daily_counts_one_file_per_batch(spark, source):
    _write(source, "part-2.parquet", BATCH_2)
    stream = jobs.rating_stream(spark, source, max_files_per_trigger=1)
    latest, daily = _paths(), _paths()
    jobs.start_latest_ratings(stream, latest).awaitTermination()
    jobs.start_daily_counts(jobs.rating_stream(spark, source, max_files_per_trigger=1), daily).awaitTermination()
    all_rows = _batch_df(spark, BATCH_1 + BATCH_2)
    got = normalise([tuple(r) for r in jobs.read_latest_ratings(spark, latest)
                     .select("user_id", "item_id", "rating", "ts").collect()])
    want = normalise([tuple(r) for r in quality.latest_ratings(all_rows).collect()])
    assert got == want
    days = {r.day: (r.n_rows, r.n_users) for r in jobs.read_daily_counts(spark, daily).collect()}
    assert days[datetime.date(2020, 7, 19)] == (3, 1)   # day 200: three rows of user 1, repeats included
    assert days[datetime.date(2020, 4, 11)] == (1, 1)   # the late row counts in its own day


def test_clean_ingest_dedupes_across_batches(spark, source):
    profiles = spark.createDataFrame([(u,) for u in (1, 2, 3, 4, 5)], "user_id bigint")
    catalog = spark.createDataFrame([(i,) for i in (10, 11, 12)], "item_id bigint")
    clean, bad = _paths(), _paths()
    for q in jobs.start_clean_ingest(jobs.rating_stream(spark, source), profiles, catalog, clean, bad):
        q.awaitTermination()
    _write(source, "part-2.parquet", BATCH_2)
    for q in jobs.start_clean_ingest(jobs.rating_stream(spark, source), profiles, catalog, clean, bad):
        q.awaitTermination()
    got = sorted((r.user_id, r.item_id, r.rating) for r in jobs.read_clean(spark, clean).collect())
    assert got == [(1, 10, 2.0), (1, 10, 4.0), (2, 10, 3.0), (2, 10, 5.0), (5, 12, 1.0)]
    reasons = sorted(r.reason for r in spark.read.parquet(bad.out).collect())
    assert reasons == ["null rating", "null ts", "rating off scale"]


def test_empty_stream_gives_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="reelcast-test-src-")
    _write(folder, "part-1.parquet", [(1, 1, 1.0, _t(1))])
    paths = _paths()
    # A filter that keeps nothing: the upsert log is never written.
    stream = jobs.rating_stream(spark, folder).where("user_id < 0")
    jobs.start_item_totals(stream, paths).awaitTermination()
    assert jobs.read_item_totals(spark, paths).count() == 0


def test_snapshot_compaction_keeps_the_table(spark, source):
    paths = _paths()
    jobs.start_item_totals(jobs.rating_stream(spark, source), paths).awaitTermination()
    assert jobs.snapshot_upserts(spark, paths.out, ["item_id"], jobs.ITEM_TOTALS_SCHEMA) is not None
    _write(source, "part-2.parquet", BATCH_2)
    jobs.start_item_totals(jobs.rating_stream(spark, source), paths).awaitTermination()
    got = normalise([tuple(r) for r in jobs.read_item_totals(spark, paths)
                     .select("item_id", "rating_sum", "rating_count", "rating_avg").collect()])
    want = normalise([tuple(r) for r in profile.item_rating_totals(_batch_df(spark, BATCH_1 + BATCH_2)).collect()])
    assert got == want
    jobs.snapshot_upserts(spark, paths.out, ["item_id"], jobs.ITEM_TOTALS_SCHEMA)
    again = normalise([tuple(r) for r in jobs.read_item_totals(spark, paths)
                       .select("item_id", "rating_sum", "rating_count", "rating_avg").collect()])
    assert again == want
