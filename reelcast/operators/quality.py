"""Validation, de-duplication, merging and splitting of rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.hashing import SPLIT_SEED, TRAIN_FRACTION, is_train

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def on_star_scale(rating) -> F.Column:
    """A multiple of 0.5 from 0.5 to 5."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return rating.between(0.5, 5.0) & (F.floor(rating * 2) == rating * 2)


def rating_problems(ratings: DataFrame, profiles: DataFrame, catalog_ids: DataFrame,
                    salt: int = 1) -> DataFrame:
    """Ratings with a ``reason`` column: null when the row is valid.

    ``profiles`` and ``catalog_ids`` only need user_id and item_id.  They are
    joined as one-row-per-key lookups; the optimiser picks broadcast or
    sort-merge joins from their measured size, and in batch jobs AQE splits
    the partition of a very popular movie or a very active user.  Streaming
    joins get no such help, so ``salt > 1`` copies each lookup row that many
    times and spreads every rating over the copies by a hash of the row.
    The copies are merged, never broadcast: Spark's size estimate leaves them
    out, and the driver would have to hold them all.
    """
    users = profiles.select("user_id").distinct().withColumn("_user_ok", F.lit(True))
    items = catalog_ids.select("item_id").distinct().withColumn("_item_ok", F.lit(True))
    user_keys, item_keys = ["user_id"], ["item_id"]
    if salt > 1:
        copies = F.explode(F.sequence(F.lit(0), F.lit(salt - 1)))
        ratings = ratings.withColumn("_salt", F.pmod(F.xxhash64(*RATING_COLUMNS), F.lit(salt)).cast("int"))
        users = users.select("*", copies.alias("_salt")).hint("merge")
        items = items.select("*", copies.alias("_salt")).hint("merge")
        user_keys, item_keys = ["user_id", "_salt"], ["item_id", "_salt"]
    joined = ratings.join(users, user_keys, "left").join(items, item_keys, "left")
    reason = (F.when(F.col("rating").isNull(), "null rating")
              .when(F.col("ts").isNull(), "null ts")
              .when(~on_star_scale("rating"), "rating off scale")
              .when(F.col("_user_ok").isNull(), "unknown user")
              .when(F.col("_item_ok").isNull(), "unknown movie"))
    return joined.select(*RATING_COLUMNS, reason.alias("reason"))


def clean_ratings(ratings: DataFrame, profiles: DataFrame, catalog_ids: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """(valid distinct rows, quarantined rows with a reason)."""
    return split_checked(rating_problems(ratings, profiles, catalog_ids))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid distinct rows, and the rows with a problem, of checked ratings."""
    valid = checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS).distinct()
    quarantine = checked.where(F.col("reason").isNotNull())
    return valid, quarantine


def write_clean_ratings(valid: DataFrame, quarantine: DataFrame, clean_path: str,
                        quarantine_path: str, overwrite: bool = False) -> None:
    mode = "overwrite" if overwrite else "errorifexists"
    valid.write.mode(mode).parquet(clean_path)
    quarantine.write.mode(mode).parquet(quarantine_path)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie): the latest ts, then the higher rating.

    ``max`` over a (ts, rating) struct is an ordinary aggregate with a
    map-side step, so the result is independent of row order and batching and
    merging the same rows again changes nothing.
    """
    usable = ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    best = usable.groupBy("user_id", "item_id").agg(
        F.max(F.struct("ts", "rating")).alias("_latest"))
    return best.select("user_id", "item_id", F.col("_latest.rating").alias("rating"),
                       F.col("_latest.ts").alias("ts"))


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a latest-rating table (idempotent)."""
    return latest_ratings(current.select(*RATING_COLUMNS).unionByName(updates.select(*RATING_COLUMNS)))


def train_test_split(ratings: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION,
                     method: str = "hash") -> DataFrame:
    """All rows with an ``is_train`` flag.

    ``method='hash'`` (the default) flags by the seeded md5 of the pair, so
    every row of a pair lands on one side whatever the partitioning.
    ``method='random'`` draws each row with a seeded uniform number, as
    ``randomSplit`` does; its membership depends on the input partitioning.
    """
    if method == "random":
        return ratings.withColumn("is_train", F.rand(seed) < F.lit(fraction))
    return ratings.withColumn("is_train", is_train("user_id", "item_id", seed, fraction))


def write_split(split: DataFrame, train_path: str, test_path: str, overwrite: bool = False) -> None:
    mode = "overwrite" if overwrite else "errorifexists"
    split.where("is_train").drop("is_train").write.mode(mode).parquet(train_path)
    split.where("NOT is_train").drop("is_train").write.mode(mode).parquet(test_path)
