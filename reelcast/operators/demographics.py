"""Ratings broken down by who gave them: occupation and age band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Age bands of the classic movie-rating user file: label and inclusive bounds.
AGE_BANDS = [
    ("under 18", 1, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-49", 45, 49),
    ("50-55", 50, 55),
    ("56+", 56, None),
]


def age_band(age) -> F.Column:
    age = F.col(age) if isinstance(age, str) else age
    expr = F.when(age.isNull() | (age == 0), F.lit("unknown"))
    for label, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def _profiled(ratings: DataFrame, profiles: DataFrame, *cols) -> DataFrame:
    return (ratings.where(F.col("rating").isNotNull()).select("user_id", "rating")
            .join(profiles.select("user_id", *cols), "user_id"))


def ratings_by_occupation(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Volume and mean rating per occupation (trimmed, lower-cased; null kept)."""
    rows = _profiled(ratings, profiles, "occupation").withColumn(
        "occupation", F.lower(F.trim("occupation")))
    return rows.groupBy("occupation").agg(F.count_distinct("user_id").alias("n_users"),
                                          F.count(F.lit(1)).alias("n_rows"),
                                          F.avg("rating").alias("avg_rating"))


def ratings_by_age_band(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Volume and mean rating per age band."""
    rows = _profiled(ratings, profiles, "age").withColumn("age_band", age_band("age"))
    return rows.groupBy("age_band").agg(F.count_distinct("user_id").alias("n_users"),
                                        F.count(F.lit(1)).alias("n_rows"),
                                        F.avg("rating").alias("avg_rating"))
