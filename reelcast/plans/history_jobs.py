"""Named jobs over the course of time: visits, features, paths, active users and model differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import audience, comparison, history
from reelcast.operators.genre_stats import item_genre_pairs
from reelcast.plans.common import genre_names
from reelcast.session import checkpoint_root, run_folder
from reelcast.sources import tables

_FINITE = "isfinite(rating)"


def rating_sessions(spark: SparkSession, folder: str, gap_hours: float = 24) -> DataFrame:
    """Each user's visits, with their size and the time stayed away before."""
    return history.rating_sessions(tables.ratings(spark, folder), gap_hours)


RATING_SESSIONS_SQL = f"""
WITH r AS (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) AS away
           FROM ratings WHERE ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN away <= 86400000000 THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_id ORDER BY ts) AS session FROM r)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       avg(rating) FILTER (WHERE {_FINITE}) AS avg_rating,
       max(away) FILTER (WHERE away > 86400000000) / 3600000000 AS hours_away
FROM s GROUP BY user_id, session
"""


def rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known just before every rating, to train predictors without looking ahead."""
    genres = item_genre_pairs(tables.catalog(spark, folder), genre_names(spark, folder))
    return history.rating_features(tables.ratings(spark, folder), genres)


RATING_FEATURES_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, item_id, ts, rating FROM ratings WHERE {_FINITE} AND ts IS NOT NULL),
g AS (SELECT DISTINCT m.item_id, g.genre_idx FROM movies m, genres g WHERE m.genre_flags[g.genre_idx + 1] = 1),
e AS (SELECT r.*, g.genre_idx FROM r JOIN g USING (item_id)),
eg AS (SELECT user_id, item_id, ts, rating, count(rating) OVER w AS n, sum(rating) OVER w AS s FROM e
       WINDOW w AS (PARTITION BY user_id, genre_idx ORDER BY ts
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
gs AS (SELECT user_id, item_id, ts, rating, sum(n) AS n, sum(s) AS s FROM eg GROUP BY ALL)
SELECT r.user_id, r.item_id, r.ts, r.rating, count(r.rating) OVER u AS user_n, avg(r.rating) OVER u AS user_avg,
       count(r.rating) OVER i AS item_n, avg(r.rating) OVER i AS item_avg,
       coalesce(gs.n, 0)::BIGINT AS genre_n, gs.s / nullif(gs.n, 0) AS genre_avg
FROM r LEFT JOIN gs USING (user_id, item_id, ts, rating)
WINDOW u AS (PARTITION BY r.user_id ORDER BY r.ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       i AS (PARTITION BY r.item_id ORDER BY r.ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def viewing_paths(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """The orders in which many people come to movies."""
    checkpoint_root(spark)
    return history.viewing_paths(tables.ratings(spark, folder), tables.catalog(spark, folder), min_share)


def active_users(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """People who rated per day, week and month, from daily summaries stored in the folder ``summaries``.

    By default that is a new folder below the checkpoint root.
    """
    path = summaries or run_folder(spark, "daily-users")
    audience.add_ratings(tables.ratings(spark, folder), path)
    return audience.active_users(audience.stored_summaries(spark, path))


def model_difference(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the errors of every two saved models are, and whether that may be chance."""
    users, items = tables.user_factors(spark, folder), tables.item_factors(spark, folder)
    tags = users.select("model_tag").distinct().intersect(items.select("model_tag").distinct())
    checkpoint_root(spark)
    errors = comparison.user_errors(tables.ratings(spark, folder), users, items).checkpoint()
    return comparison.model_difference(errors, tags)
