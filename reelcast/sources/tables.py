"""Readers for the project's Parquet tables.

Each table lives in ``<folder>/<name>.parquet``.  Readers return DataFrames
with only the declared columns so that Catalyst prunes the rest at the scan;
filters applied later (for example on ``model_tag``) reach the Parquet reader
as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS_COLUMNS = ["user_id", "item_id", "rating", "ts"]
MOVIES_COLUMNS = ["item_id", "title", "release_date", "url", "genre_flags"]
GENRES_COLUMNS = ["genre_idx", "genre"]
PROFILE_COLUMNS = ["user_id", "age", "sex", "occupation", "zip"]
FACTOR_COLUMNS = ["id", "features", "model_tag"]
CENTROID_COLUMNS = ["model_tag", "side", "cluster", "centroid"]
RAW_LINE_COLUMNS = ["source", "line_no", "line"]

DEFAULT_TAG = "20261201"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Explicit ratings: user_id, item_id, rating (nullable), ts (nullable)."""
    return read_table(spark, folder, "ratings", RATINGS_COLUMNS)


def movies(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue as delivered; repeated rows are possible."""
    return read_table(spark, folder, "movies", MOVIES_COLUMNS)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogued movie: item_id, title, genre_flags.

    Rows that share an item_id are copies, so any one row per id is the entry.
    """
    return distinct_movies(movies(spark, folder))


def distinct_movies(movies_df: DataFrame) -> DataFrame:
    """Collapse repeated catalogue rows to one per item_id.

    Rows that share an item_id are identical copies, so a key-only hash
    aggregation over the three columns both removes them and stays on the
    fast (non-sorting) aggregation path.
    """
    return movies_df.select("item_id", "title", "genre_flags").distinct()


def genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genre dictionary: genre_idx, genre (small and fixed in size)."""
    return read_table(spark, folder, "genres", GENRES_COLUMNS)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_profiles", PROFILE_COLUMNS)


def user_factors(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    """Saved user vectors; with a tag, only that model's rows (id, features)."""
    df = read_table(spark, folder, "user_factors", FACTOR_COLUMNS)
    return df if tag is None else df.where(F.col("model_tag") == tag).select("id", "features")


def item_factors(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    """Saved item vectors; with a tag, only that model's rows (id, features)."""
    df = read_table(spark, folder, "item_factors", FACTOR_COLUMNS)
    return df if tag is None else df.where(F.col("model_tag") == tag).select("id", "features")


def centroids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "centroids", CENTROID_COLUMNS)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines", RAW_LINE_COLUMNS)
