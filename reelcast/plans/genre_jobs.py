"""Named jobs about genres: decoding flags, popularity and taste profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import genre_stats
from reelcast.plans.common import genre_names
from reelcast.session import run_folder
from reelcast.sources import tables

_GENRE_SQL = """
WITH cat AS (SELECT item_id, any_value(title) AS title, any_value(genre_flags) AS genre_flags
             FROM movies GROUP BY item_id),
item_genre AS (SELECT c.item_id, g.genre_idx, g.genre FROM cat c
               JOIN genres g ON g.genre_idx < len(c.genre_flags) AND c.genre_flags[g.genre_idx + 1] = 1)
"""


def item_genres(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Genre names of every catalogue entry whose flags all have a dictionary entry.

    Entries with an unknown flag are set aside with a reason, written to
    ``rejects_path`` (by default a new folder below the checkpoint root).
    """
    good, bad = genre_stats.item_genres(tables.catalog(spark, folder), genre_names(spark, folder))
    bad.write.mode("errorifexists").parquet(rejects_path or run_folder(spark, "item-genre-rejects"))
    return good


ITEM_GENRES_SQL = _GENRE_SQL + """
SELECT c.item_id, c.title,
       coalesce((SELECT list(genre ORDER BY genre_idx) FROM item_genre g WHERE g.item_id = c.item_id),
                []::VARCHAR[]) AS genres
FROM cat c
WHERE NOT EXISTS (SELECT 1 FROM range(len(c.genre_flags)) r(i)
                  WHERE c.genre_flags[r.i + 1] = 1 AND r.i NOT IN (SELECT genre_idx FROM genres))
"""


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean rating per genre, a movie counting in each of its genres."""
    return genre_stats.genre_popularity(tables.ratings(spark, folder), tables.catalog(spark, folder),
                                        tables.genres(spark, folder), genre_names(spark, folder))


GENRE_POPULARITY_SQL = _GENRE_SQL + """,
r AS (SELECT item_id, rating FROM ratings WHERE rating IS NOT NULL)
SELECT g.genre_idx, g.genre,
       (SELECT count(*) FROM item_genre x WHERE x.genre_idx = g.genre_idx) AS n_items,
       (SELECT count(*) FROM item_genre x JOIN r USING (item_id) WHERE x.genre_idx = g.genre_idx) AS n_rows,
       (SELECT avg(rating) FROM item_genre x JOIN r USING (item_id) WHERE x.genre_idx = g.genre_idx)
         AS avg_rating
FROM genres g
"""


def user_genre_preferences(spark: SparkSession, folder: str, min_rating: float = 4.0) -> DataFrame:
    """Per user and genre: liked movies in the genre and their share of all likes."""
    return genre_stats.user_genre_preferences(tables.ratings(spark, folder),
                                              tables.catalog(spark, folder),
                                              genre_names(spark, folder), min_rating)


USER_GENRE_PREFERENCES_SQL = _GENRE_SQL + """,
liked AS (SELECT DISTINCT user_id, item_id FROM ratings
          WHERE rating >= 4 AND item_id IN (SELECT item_id FROM cat)),
tot AS (SELECT user_id, count(*) AS n FROM liked GROUP BY user_id)
SELECT l.user_id, g.genre, count(*) AS n_liked, count(*) / any_value(tot.n) AS share
FROM liked l JOIN item_genre g USING (item_id) JOIN tot USING (user_id)
GROUP BY l.user_id, g.genre
"""


def occupation_genre_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating each occupation gives each genre."""
    return genre_stats.occupation_genre_preferences(
        tables.ratings(spark, folder), tables.user_profiles(spark, folder),
        tables.catalog(spark, folder), genre_names(spark, folder))


OCCUPATION_GENRE_PREFERENCES_SQL = _GENRE_SQL + """
SELECT lower(trim(p.occupation)) AS occupation, g.genre, count(*) AS n_rows, avg(r.rating) AS avg_rating
FROM ratings r JOIN user_profiles p USING (user_id) JOIN item_genre g USING (item_id)
WHERE r.rating IS NOT NULL AND p.occupation IS NOT NULL
GROUP BY 1, 2
"""


RATING_RESIDUALS_BY_GENRE_SQL = _GENRE_SQL + """,
s AS (SELECT r.item_id, r.rating - list_dot_product(u.features, i.features) AS res
      FROM ratings r
      JOIN user_factors u ON u.id = r.user_id AND u.model_tag = '20261201'
      JOIN item_factors i ON i.id = r.item_id AND i.model_tag = '20261201'
      WHERE r.rating IS NOT NULL)
SELECT g.genre, count(*) AS n_scored, avg(res) AS mean_residual, sqrt(avg(res * res)) AS rmse
FROM s JOIN item_genre g USING (item_id) GROUP BY g.genre
"""

ITEMS_WITH_FACTORS_SQL = _GENRE_SQL + """
SELECT c.item_id, c.title,
       coalesce((SELECT list(genre ORDER BY genre_idx) FROM item_genre g WHERE g.item_id = c.item_id),
                []::VARCHAR[]) AS genres,
       f.features
FROM cat c JOIN item_factors f ON f.id = c.item_id AND f.model_tag = '20261201'
"""


def genre_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How each genre's volume and mean rating move from year to year."""
    return genre_stats.genre_rating_trend(tables.ratings(spark, folder), tables.catalog(spark, folder),
                                          genre_names(spark, folder))


GENRE_RATING_TREND_SQL = _GENRE_SQL + """
SELECT g.genre, CAST(year(r.ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n_rows,
       avg(r.rating) AS avg_rating
FROM ratings r JOIN item_genre g USING (item_id)
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL GROUP BY 1, 2
"""
