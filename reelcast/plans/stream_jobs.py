"""Named jobs that run a streaming query over the ratings table to completion.

Each job streams ``<folder>/ratings.parquet`` with an available-now trigger
into a fresh run folder below the session's checkpoint folder, waits for the
stream to drain and returns the job's current table.  Long-running
deployments call the ``start_*`` functions of :mod:`reelcast.streaming.jobs`
with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.plans.common import saved_model
from reelcast.session import run_folder
from reelcast.sources import tables
from reelcast.sources.tables import DEFAULT_TAG
from reelcast.streaming import jobs


def _paths(spark: SparkSession, name: str) -> jobs.StreamPaths:
    root = run_folder(spark, name)
    return jobs.StreamPaths(out=f"{root}/out", checkpoint=f"{root}/checkpoint")


def _drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    # As a pattern, the path covers a single file and a folder of part files alike.
    return jobs.rating_stream(spark, f"{folder.rstrip('/')}/ratings.parque[t]")


def stream_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running rating totals per movie."""
    paths = _paths(spark, "item-totals")
    _drain(jobs.start_item_totals(_stream(spark, folder), paths))
    return jobs.read_item_totals(spark, paths)


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day rows, distinct users and mean rating; late rows count in their own day."""
    paths = _paths(spark, "daily-counts")
    _drain(jobs.start_daily_counts(_stream(spark, folder), paths))
    return jobs.read_daily_counts(spark, paths)


def stream_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The current rating per (user, movie), latest by event time."""
    paths = _paths(spark, "latest-ratings")
    _drain(jobs.start_latest_ratings(_stream(spark, folder), paths))
    return jobs.read_latest_ratings(spark, paths)


def stream_rmse_monitor(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """A saved model's error per day of incoming ratings."""
    paths = _paths(spark, "rmse-monitor")
    _drain(jobs.start_rmse_monitor(_stream(spark, folder), saved_model(spark, folder, tag), paths))
    return jobs.read_rmse_monitor(spark, paths)


def weekly_trending_items(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n most-rated movies of each Monday-based UTC week."""
    paths = _paths(spark, "weekly-counts")
    _drain(jobs.start_weekly_counts(_stream(spark, folder), paths))
    return jobs.read_weekly_trending(spark, paths, tables.catalog(spark, folder), n)


def stream_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, distinct ratings appended to a clean table; the rest quarantined."""
    clean, quarantine = _paths(spark, "clean-ratings"), _paths(spark, "quarantine")
    _drain(*jobs.start_clean_ingest(_stream(spark, folder), tables.user_profiles(spark, folder),
                                    tables.movies(spark, folder), clean, quarantine))
    return jobs.read_clean(spark, clean)


# Reference SQL: the final tables equal these batch statements over all rows.
STREAM_ITEM_TOTALS_SQL = """
SELECT item_id, sum(rating) AS rating_sum, count(rating) AS rating_count,
       sum(rating) / count(rating) AS rating_avg
FROM ratings GROUP BY item_id
"""

STREAM_LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1
"""

STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1
"""

STREAM_RMSE_MONITOR_SQL = """
SELECT CAST(r.ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_scored,
       sqrt(avg(power(r.rating - list_dot_product(u.features, i.features), 2))) AS rmse
FROM ratings r
JOIN user_factors u ON u.id = r.user_id AND u.model_tag = '20261201'
JOIN item_factors i ON i.id = r.item_id AND i.model_tag = '20261201'
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL GROUP BY 1
"""

WEEKLY_TRENDING_ITEMS_SQL = """
WITH w AS (SELECT CAST(date_trunc('week', CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
                  item_id, count(*) AS n_rows
           FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_rows DESC, item_id) AS rank FROM w),
     cat AS (SELECT item_id, any_value(title) AS title FROM movies GROUP BY item_id)
SELECT r.week_start, CAST(r.rank AS INTEGER) AS rank, r.item_id, cat.title, r.n_rows
FROM r LEFT JOIN cat USING (item_id) WHERE r.rank <= 10
"""

STREAM_RATINGS_INGEST_SQL = """
SELECT DISTINCT r.user_id, r.item_id, r.rating, r.ts FROM ratings r
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL AND r.rating BETWEEN 0.5 AND 5
  AND floor(r.rating * 2) = r.rating * 2
  AND r.user_id IN (SELECT user_id FROM user_profiles)
  AND r.item_id IN (SELECT item_id FROM movies)
"""
