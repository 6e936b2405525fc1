"""Distinct users of any period, from stored daily summaries.

A summary is a HyperLogLog sketch of the users of one day.  Sketches of several days can be
merged, so no question about a period reads ratings again, and repeated rows change nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.functions.dates import utc_date

#: Binary logarithm of a sketch's registers: a standard error of 0.8%.
PRECISION = 14
#: Days whose sketches are merged in one task, besides those just before them.
_BLOCK_DAYS = 64


def daily_summaries(ratings: DataFrame) -> DataFrame:
    """``day`` (UTC) and ``users``, a sketch of the users who rated on it."""
    return ratings.where("ts is not null").groupBy(utc_date("ts").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("users"))


def add_ratings(ratings: DataFrame, path: str) -> None:
    """Store the summaries of new ratings beside those already there.

    A day may be added in several parts, as rows can arrive late; readers merge them.
    """
    daily_summaries(ratings).write.mode("append").parquet(path)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per day from a folder that :func:`add_ratings` wrote."""
    return spark.read.parquet(path).groupBy("day").agg(F.hll_union_agg("users").alias("users"))


def users_between(summaries: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """``n_users``: how many different users rated from ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0).cast("long")).alias("n_users"))


def active_users(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """``day`` and ``users_<n>d``, the users of the n days that end with it, for each period.

    Days up to the last one with a rating have a row if the longest period has a user.
    """
    longest = max(periods)
    last = summaries.agg(F.max("day").alias("last"))
    days = summaries.select(F.explode(F.sequence("day", F.date_add("day", longest - 1))).alias("day")).distinct()
    days = days.join(F.broadcast(last), F.col("day") <= F.col("last")).drop("last")  # a single row
    number = F.unix_date("day")
    rows = days.join(summaries, "day", "left").withColumn("number", number)
    # Every block also gets the days just before it, as far as its periods reach.
    own = F.floor(F.col("number") / _BLOCK_DAYS)
    reach = F.floor((F.col("number") + (longest - 1)) / _BLOCK_DAYS)
    rows = rows.withColumn("own", own).withColumn("block", F.explode(F.sequence(own, reach)))

    def users(period: int):
        span = Window.partitionBy("block").orderBy("number").rangeBetween(1 - period, 0)
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users").over(span)), F.lit(0).cast("long")).alias(f"users_{period}d")

    return rows.select("day", "own", "block", *map(users, periods)).where("own = block").drop("own", "block")
