"""Profiles of the rating table: counts, totals, histograms and top lists.

All aggregations are hash aggregations with a partial (map-side) step, so a
movie that holds a large share of all ratings is combined inside each task
before the shuffle.  Top lists sort only the aggregated rows and keep ``n``
with a single ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions.dates import utc_month_start, utc_year
from reelcast.functions.sizing import tasks_for


def rating_profile(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct movies over the whole table."""
    return ratings.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("item_id").alias("n_items"))


def distinct_catalog_items(movies: DataFrame) -> DataFrame:
    """Number of distinct (item_id, title) pairs; titles compare exactly."""
    return (movies.select("item_id", "title").distinct()
            .agg(F.count(F.lit(1)).alias("n_pairs")))


def item_rating_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: sum, count and mean of its non-null ratings."""
    return (ratings.groupBy("item_id")
            .agg(F.sum("rating").alias("rating_sum"),
                 F.count("rating").alias("rating_count"))
            .withColumn("rating_avg", F.col("rating_sum") / F.col("rating_count")))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value and their share of non-null ratings."""
    rated = ratings.where(F.col("rating").isNotNull())
    counts = rated.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"), F.lit(1).alias("_one"))
    # The total is one aggregated row, attached to every value by a constant key.
    total = rated.agg(F.count(F.lit(1)).alias("_total"), F.lit(1).alias("_one"))
    return (counts.join(F.broadcast(total), "_one")
            .select("rating", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")))


def ratings_per_year(ratings: DataFrame) -> DataFrame:
    """Rows, active users and mean rating per UTC calendar year of ts."""
    return (ratings.where(F.col("ts").isNotNull())
            .groupBy(utc_year("ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.avg("rating").alias("avg_rating")))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, first and last ts, mean rating."""
    return (ratings.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("item_id").alias("n_items"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.avg("rating").alias("avg_rating")))


def preview(df: DataFrame, order: list, n: int = 20) -> DataFrame:
    """The first n rows of any table in ``order``, numbered from 1 in ``rank``.

    A single ordered limit (``TakeOrderedAndProject``): each task keeps its
    own first n rows, so only n rows per task ever move.
    """
    return _ranked(df, order, n)


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Keep the first n rows in ``order`` and number them from 1."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def most_rated_items(ratings: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """The n movies with the most non-null ratings, with distinct raters and titles."""
    counts = (ratings.where(F.col("rating").isNotNull()).groupBy("item_id")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("user_id").alias("n_users")))
    top = _ranked(counts, [F.col("n_rows").desc(), F.col("item_id").asc()], n)
    return (top.join(catalog.select("item_id", "title"), "item_id", "left")
            .select("rank", "item_id", "title", "n_rows", "n_users"))


def top_rated_items(ratings: DataFrame, catalog: DataFrame, min_ratings: int = 50,
                    n: int = 10) -> DataFrame:
    """The n best-rated movies among those with at least ``min_ratings`` on-scale ratings."""
    on_scale = ratings.where(F.col("rating").between(0.5, 5.0))
    stats = (on_scale.groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("avg_rating"))
             .where(F.col("n_rows") >= min_ratings))
    top = _ranked(stats, [F.col("avg_rating").desc(), F.col("n_rows").desc(),
                          F.col("item_id").asc()], n)
    return (top.join(catalog.select("item_id", "title"), "item_id", "left")
            .select("rank", "item_id", "title", "n_rows", "avg_rating"))


def preview_rows(ratings: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows in (user_id, item_id, ts, rating) order, nulls first."""
    order = [F.col(c).asc_nulls_first() for c in ("user_id", "item_id", "ts", "rating")]
    return _ranked(ratings, order, n).select("rank", "user_id", "item_id", "ts", "rating")


def duplicate_ratings_report(ratings: DataFrame) -> DataFrame:
    """Counts of exact repeats, re-rated pairs and pairs with conflicting values."""
    # Most rows are distinct, so adding them up before the shuffle would only fill the memory of the tasks that read them.
    dealt = ratings.repartition(tasks_for(ratings), "user_id", "item_id")
    rows = dealt.groupBy("user_id", "item_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("copies"))
    pairs = rows.groupBy("user_id", "item_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        (F.min("rating") < F.max("rating")).alias("conflicting"))
    return pairs.agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_distinct_rows").cast("bigint").alias("n_distinct_rows"),
        (F.sum("n_rows") - F.sum("n_distinct_rows")).cast("bigint").alias("n_repeat_rows"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("n_distinct_rows") >= 2, 1)).alias("n_rerated_pairs"),
        F.count(F.when(F.col("conflicting"), 1)).alias("n_conflicting_pairs"))


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and movies (relative s.d. ``rsd``)."""
    return ratings.agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"),
                       F.approx_count_distinct("item_id", rsd).alias("items_approx"))


def approx_item_rating_median(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per movie: exact rating count and an approximate median from a quantile sketch.

    The sketch has rank error about 1/accuracy of n and is merged map-side, so
    a movie with a large share of all ratings costs no more than any other.
    """
    return (ratings.where(F.col("rating").isNotNull()).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.percentile_approx("rating", 0.5, accuracy).alias("median_approx")))


def item_popularity_trend(ratings: DataFrame) -> DataFrame:
    """Rows, distinct raters and mean rating per movie and UTC calendar month."""
    return (ratings.where(F.col("ts").isNotNull())
            .groupBy("item_id", utc_month_start("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                 F.avg("rating").alias("avg_rating")))
