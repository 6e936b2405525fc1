"""Named jobs that validate, merge and split rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import quality
from reelcast.sources import tables
from reelcast.session import list_subfolders, path_exists, run_folder


#: Copies of each profile and catalogue row, over which the ratings of a popular movie spread.
LOOKUP_COPIES = 16


def clean_ratings(spark: SparkSession, folder: str, clean_path: str | None = None,
                  quarantine_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Valid distinct rating rows, written as a table; invalid rows go to a quarantine table.

    Without paths both tables go to a new folder below the checkpoint root.
    The clean table is returned as read back.
    """
    base = run_folder(spark, "clean-ratings")
    checked = quality.rating_problems(tables.ratings(spark, folder), tables.user_profiles(spark, folder),
                                      tables.movies(spark, folder), salt=LOOKUP_COPIES)
    # Written once: valid and rejected rows both come from it without joining again.
    checked.write.parquet(f"{base}/checked")
    valid, quarantine = quality.split_checked(spark.read.parquet(f"{base}/checked"))
    if not (clean_path and quarantine_path):
        clean_path, quarantine_path = f"{base}/clean", f"{base}/quarantine"
    quality.write_clean_ratings(valid, quarantine, clean_path, quarantine_path, overwrite)
    return spark.read.parquet(clean_path)


CLEAN_RATINGS_SQL = """
SELECT DISTINCT r.user_id, r.item_id, r.rating, r.ts FROM ratings r
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL AND r.rating BETWEEN 0.5 AND 5
  AND floor(r.rating * 2) = r.rating * 2
  AND r.user_id IN (SELECT user_id FROM user_profiles)
  AND r.item_id IN (SELECT item_id FROM movies)
"""


def latest_ratings(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The current rating per (user, movie): latest ts, then the higher rating.

    The ratings are upserted into the keyed table ``table`` (by default a new
    one below the checkpoint root) and the table's current version is returned.
    """
    return upsert_latest_ratings(spark, tables.ratings(spark, folder),
                                 table or run_folder(spark, "latest-ratings"))


LATEST_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1
"""


def upsert_latest_ratings(spark: SparkSession, updates: DataFrame, table: str) -> DataFrame:
    """Merge rating rows into a latest-rating table stored in versions under ``table``.

    Each merge reads the newest committed version (one with a ``_SUCCESS``
    marker), adds the updates and writes them as a new version folder after
    every existing one, so a failed write never damages the current version,
    nothing is overwritten, and merging the same rows twice gives the same
    table.
    """
    version = current_version(spark, table)
    current = spark.read.parquet(f"{table}/version={version}") if version else None
    merged = quality.latest_ratings(updates) if current is None else quality.merge_latest(current, updates)
    target = f"{table}/version={max(_versions(spark, table), default=0) + 1}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _versions(spark: SparkSession, table: str) -> list[int]:
    return [int(name.split("=", 1)[1]) for name in list_subfolders(spark, table)
            if name.startswith("version=") and name.split("=", 1)[1].isdigit()]


def current_version(spark: SparkSession, table: str) -> int:
    """The newest committed version of a versioned table (0 when there is none)."""
    committed = [v for v in _versions(spark, table)
                 if path_exists(spark, f"{table}/version={v}/_SUCCESS")]
    return max(committed, default=0)


def train_test_split(spark: SparkSession, folder: str, train_path: str | None = None,
                     test_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """All ratings rows with ``is_train`` from the seeded pair hash (about 70/30)."""
    split = quality.train_test_split(tables.ratings(spark, folder))
    if train_path and test_path:
        quality.write_split(split, train_path, test_path, overwrite)
    return split


TRAIN_TEST_SPLIT_SQL = """
SELECT user_id, item_id, rating, ts,
       ('0x' || substr(md5('7856:' || user_id || ':' || item_id), 1, 8))::BIGINT / 4294967296.0 < 0.7
         AS is_train
FROM ratings
"""


def train_test_split_random(spark: SparkSession, folder: str, seed: int = quality.SPLIT_SEED,
                            fraction: float = quality.TRAIN_FRACTION) -> DataFrame:
    """All ratings with is_train drawn for each row by itself."""
    return quality.train_test_split(tables.ratings(spark, folder), seed, fraction, method="random")
