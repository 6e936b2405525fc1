"""Named profiling jobs over the rating table, catalogue and profiles.

Each job takes ``(spark, folder)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in plain SQL over views named after the
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import demographics, friends, profile
from reelcast.sources import tables


def rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct users and distinct movies of the rating table."""
    return profile.rating_profile(tables.ratings(spark, folder))


RATING_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM ratings
"""


def distinct_catalog_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (item_id, title) pairs of the catalogue."""
    return profile.distinct_catalog_items(tables.movies(spark, folder))


DISTINCT_CATALOG_ITEMS_SQL = """
SELECT count(*) AS n_pairs FROM (SELECT DISTINCT item_id, title FROM movies)
"""


def item_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, count and mean of each movie's ratings."""
    return profile.item_rating_totals(tables.ratings(spark, folder))


ITEM_RATING_TOTALS_SQL = """
SELECT item_id, sum(rating) AS rating_sum, count(rating) AS rating_count,
       sum(rating) / count(rating) AS rating_avg
FROM ratings GROUP BY item_id
"""


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per star value and their share."""
    return profile.rating_histogram(tables.ratings(spark, folder))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""


def ratings_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, active users and mean rating per UTC year."""
    return profile.ratings_per_year(tables.ratings(spark, folder))


RATINGS_PER_YEAR_SQL = """
SELECT CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1
"""


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's volume, breadth, time span and mean rating."""
    return profile.user_activity(tables.ratings(spark, folder))


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       min(ts) AS first_ts, max(ts) AS last_ts, avg(rating) AS avg_rating
FROM ratings GROUP BY user_id
"""


def most_rated_items(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n movies with the most ratings, with titles."""
    return profile.most_rated_items(tables.ratings(spark, folder), tables.catalog(spark, folder), n)


MOST_RATED_ITEMS_SQL = """
WITH c AS (SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
           FROM ratings WHERE rating IS NOT NULL GROUP BY item_id),
     r AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, item_id) AS rank FROM c),
     m AS (SELECT item_id, any_value(title) AS title FROM movies GROUP BY item_id)
SELECT CAST(rank AS INTEGER) AS rank, r.item_id, m.title, n_rows, n_users
FROM r LEFT JOIN m USING (item_id) WHERE rank <= 20
"""


def top_rated_items(spark: SparkSession, folder: str, min_ratings: int = 50, n: int = 10) -> DataFrame:
    """The n best-rated movies with at least ``min_ratings`` on-scale ratings."""
    return profile.top_rated_items(tables.ratings(spark, folder), tables.catalog(spark, folder),
                                   min_ratings, n)


TOP_RATED_ITEMS_SQL = """
WITH c AS (SELECT item_id, count(*) AS n_rows, avg(rating) AS avg_rating
           FROM ratings WHERE rating BETWEEN 0.5 AND 5 GROUP BY item_id HAVING count(*) >= 50),
     r AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC, n_rows DESC, item_id) AS rank FROM c),
     m AS (SELECT item_id, any_value(title) AS title FROM movies GROUP BY item_id)
SELECT CAST(rank AS INTEGER) AS rank, r.item_id, m.title, n_rows, avg_rating
FROM r LEFT JOIN m USING (item_id) WHERE rank <= 10
"""


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n ratings rows in key order."""
    return profile.preview_rows(tables.ratings(spark, folder), n)


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, item_id NULLS FIRST, ts NULLS FIRST,
                                        rating NULLS FIRST) AS INTEGER) AS rank,
       user_id, item_id, ts, rating
FROM ratings ORDER BY rank LIMIT 20
"""


def duplicate_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats, re-rated pairs and conflicting pairs."""
    return profile.duplicate_ratings_report(tables.ratings(spark, folder))


DUPLICATE_RATINGS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings),
     p AS (SELECT user_id, item_id, count(*) AS n_distinct, count(DISTINCT rating) AS n_values
           FROM d GROUP BY user_id, item_id)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM d) AS n_distinct_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM d) AS n_repeat_rows,
       (SELECT count(*) FROM p) AS n_pairs,
       (SELECT count(*) FROM p WHERE n_distinct >= 2) AS n_rerated_pairs,
       (SELECT count(*) FROM p WHERE n_values >= 2) AS n_conflicting_pairs
"""


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct users and movies (about 1% standard error)."""
    return profile.approx_distinct_counts(tables.ratings(spark, folder))


def approx_item_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's rating count and a sketch median."""
    return profile.approx_item_rating_median(tables.ratings(spark, folder))


def ratings_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and mean rating per normalised occupation."""
    return demographics.ratings_by_occupation(tables.ratings(spark, folder),
                                              tables.user_profiles(spark, folder))


RATINGS_BY_OCCUPATION_SQL = """
SELECT lower(trim(p.occupation)) AS occupation, count(DISTINCT r.user_id) AS n_users,
       count(*) AS n_rows, avg(r.rating) AS avg_rating
FROM ratings r JOIN user_profiles p USING (user_id)
WHERE r.rating IS NOT NULL GROUP BY 1
"""


def ratings_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and mean rating per age band."""
    return demographics.ratings_by_age_band(tables.ratings(spark, folder),
                                            tables.user_profiles(spark, folder))


RATINGS_BY_AGE_BAND_SQL = """
SELECT CASE WHEN p.age IS NULL OR p.age = 0 THEN 'unknown'
            WHEN p.age BETWEEN 1 AND 17 THEN 'under 18'
            WHEN p.age BETWEEN 18 AND 24 THEN '18-24'
            WHEN p.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN p.age BETWEEN 35 AND 44 THEN '35-44'
            WHEN p.age BETWEEN 45 AND 49 THEN '45-49'
            WHEN p.age BETWEEN 50 AND 55 THEN '50-55'
            WHEN p.age >= 56 THEN '56+' END AS age_band,
       count(DISTINCT r.user_id) AS n_users, count(*) AS n_rows, avg(r.rating) AS avg_rating
FROM ratings r JOIN user_profiles p USING (user_id)
WHERE r.rating IS NOT NULL GROUP BY 1
"""


def user_segment(spark: SparkSession, folder: str, occupation: str = "programmer",
                 min_age: int = 15, max_age: int = 35) -> DataFrame:
    """Profiles of one exact occupation within an inclusive age range."""
    return friends.user_segment(tables.user_profiles(spark, folder), occupation, min_age, max_age)


USER_SEGMENT_SQL = """
SELECT user_id, age, sex, occupation, zip FROM user_profiles
WHERE occupation = 'programmer' AND age BETWEEN 15 AND 35
"""


def liked_ratings(spark: SparkSession, folder: str, item_ids=(1,), min_rating: float = 5.0) -> DataFrame:
    """Rating rows of the chosen movies at or above a minimum rating."""
    return friends.liked_ratings(tables.ratings(spark, folder), list(item_ids), min_rating)


LIKED_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings WHERE item_id IN (1) AND rating >= 5
"""


def item_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Which movies rise or fade: volume, raters and mean rating per movie and month."""
    return profile.item_popularity_trend(tables.ratings(spark, folder))


ITEM_POPULARITY_TREND_SQL = """
SELECT item_id, CAST(date_trunc('month', CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2
"""
