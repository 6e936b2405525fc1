"""How well recommendation lists hit what users turn out to love."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.hashing import is_train
from reelcast.operators.blocks import PairSpec, pair_blocks
from reelcast.operators.recommend import loved_pairs


def ranking_quality(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, n: int = 5,
                    min_rating: float = 5.0) -> DataFrame:
    """model_tag, n_users, hit_rate, precision, recall, ndcg: one row per model.

    Ratings are split by the seeded hash of user and item.  Users with loved items
    among the held-out rows are evaluated on their n best items outside the
    training rows.  The factor tables hold id, features and model_tag; all models
    are scored in one pass.  A model without evaluated users has null means.
    """
    relevant = loved_pairs(ratings.where(~is_train()), min_rating)
    wanted = relevant.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n_relevant"))
    users = user_factors.join(wanted, "id")
    seen = (ratings.where(is_train()).select("user_id", "item_id").distinct()
            .join(users.select("model_tag", F.col("id").alias("user_id")), "user_id")
            .join(item_factors.select("model_tag", F.col("id").alias("item_id")), ["model_tag", "item_id"], "left_semi")
            .select("model_tag", F.col("user_id").alias("left_id"), F.col("item_id").alias("right_id")))
    listed = pair_blocks(
        users.select("model_tag", F.col("id").alias("left_id"), F.col("features").alias("left_vec")),
        item_factors.select("model_tag", F.col("id").alias("right_id"), F.col("features").alias("right_vec")),
        ["model_tag"], PairSpec(measure="dot", select="top_k", k=n), exclude=seen)
    hits = (listed.select("model_tag", F.col("left_id").alias("user_id"), F.col("right_id").alias("item_id"), "rank")
            .join(relevant, ["user_id", "item_id"])
            .groupBy("model_tag", F.col("user_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain")))
    gains = [1 / math.log2(rank + 1) for rank in range(1, n + 1)]
    ideal = F.element_at(F.array(*[F.lit(sum(gains[:i])) for i in range(1, n + 1)]),
                         F.least("n_relevant", F.lit(n)).cast("int"))
    found = F.coalesce("hits", F.lit(0))
    means = (users.select("model_tag", "id", "n_relevant").join(hits, ["model_tag", "id"], "left")
             .groupBy("model_tag").agg(
                 F.count(F.lit(1)).alias("n_users"), F.avg((found > 0).cast("double")).alias("hit_rate"),
                 F.avg(found / n).alias("precision"), F.avg(found / F.col("n_relevant")).alias("recall"),
                 F.avg(F.coalesce("gain", F.lit(0.0)) / ideal).alias("ndcg")))
    tags = user_factors.select("model_tag").distinct().join(item_factors.select("model_tag").distinct(), "model_tag")
    return tags.join(means, "model_tag", "left").select(
        "model_tag", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "hit_rate", "precision", "recall", "ndcg")
