"""Scoring ratings with a factor model: predictions, errors and coverage.

A prediction is the dot product of the user's and the item's vectors, not
clipped to the star scale.  Joins to the factor tables are equi-joins on the
id; the optimiser broadcasts a side only when its measured size is below the
broadcast threshold and otherwise uses a sort-merge join whose skewed
partitions (a very popular movie) AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.hashing import is_train
from reelcast.functions.vectors import dot
from reelcast.sources.models import FactorModel


def _with_vectors(pairs: DataFrame, model: FactorModel) -> DataFrame:
    users = model.users.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    items = model.items.select(F.col("id").alias("item_id"), F.col("features").alias("_i"))
    return pairs.join(users, "user_id").join(items, "item_id")


def predict_ratings(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """One prediction per distinct rated (user, item) pair that the model knows."""
    pairs = ratings.select("user_id", "item_id").distinct()
    return _with_vectors(pairs, model).select(
        "user_id", "item_id", dot("_u", "_i", model.rank).alias("prediction"))


def actual_vs_predicted(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Every non-null rating row next to the model's prediction (repeats kept)."""
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")
    return _with_vectors(rated, model).select(
        "user_id", "item_id", "rating", dot("_u", "_i", model.rank).alias("prediction"))


def _error_stats(scored: DataFrame, *group) -> DataFrame:
    err = F.col("rating") - F.col("prediction")
    return scored.groupBy(*group).agg(F.count(F.lit(1)).alias("n_scored"),
                                      F.sqrt(F.avg(err * err)).alias("rmse"))


def model_rmse(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Rows scored and root mean squared error over all scorable ratings."""
    return _error_stats(actual_vs_predicted(ratings, model))


def held_out_rmse(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """RMSE on the training and on the held-out side of the hash split."""
    scored = actual_vs_predicted(ratings, model).withColumn("_train", is_train())
    err = F.col("rating") - F.col("prediction")
    sq = err * err
    totals = scored.agg(
        F.count(F.when(F.col("_train"), 1)).alias("n_train"),
        F.sum(F.when(F.col("_train"), sq)).alias("sq_train"),
        F.count(F.when(~F.col("_train"), 1)).alias("n_test"),
        F.sum(F.when(~F.col("_train"), sq)).alias("sq_test"))
    rows = totals.select(F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.col("n_train").alias("n"), F.col("sq_train").alias("sq")),
        F.struct(F.lit("test").alias("split"), F.col("n_test").alias("n"), F.col("sq_test").alias("sq")),
    )).alias("r"))
    return rows.select(F.col("r.split").alias("split"), F.col("r.n").alias("n_scored"),
                       F.when(F.col("r.n") > 0, F.sqrt(F.col("r.sq") / F.col("r.n"))).alias("rmse"))


def _tags(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    return user_factors.select("model_tag").union(item_factors.select("model_tag")).distinct()


def _coverage(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    users = ratings.select("user_id").distinct()
    items = ratings.select("item_id").distinct()
    users_cov = (users.join(user_factors.select(F.col("id").alias("user_id"), "model_tag"), "user_id")
                 .groupBy("model_tag").agg(F.count(F.lit(1)).alias("users_covered")))
    items_cov = (items.join(item_factors.select(F.col("id").alias("item_id"), "model_tag"), "item_id")
                 .groupBy("model_tag").agg(F.count(F.lit(1)).alias("items_covered")))
    return (_tags(user_factors, item_factors).join(users_cov, "model_tag", "left")
            .join(items_cov, "model_tag", "left")
            .fillna(0, ["users_covered", "items_covered"]))


def _scored_by_tag(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                   rank: int | None) -> DataFrame:
    uf = user_factors.select(F.col("id").alias("user_id"), "model_tag", F.col("features").alias("_u"))
    itf = item_factors.select(F.col("id").alias("item_id"), "model_tag", F.col("features").alias("_i"))
    return (ratings.join(uf, "user_id").join(itf, ["item_id", "model_tag"])
            .withColumn("prediction", dot("_u", "_i", rank)))


def model_compare(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                  rank: int | None = None) -> DataFrame:
    """Per saved model: users and movies covered, rows scored and RMSE."""
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")
    errors = _error_stats(_scored_by_tag(rated, user_factors, item_factors, rank), "model_tag")
    return (_coverage(ratings, user_factors, item_factors).join(errors, "model_tag", "left")
            .fillna(0, ["n_scored"])
            .select("model_tag", "users_covered", "items_covered", "n_scored", "rmse"))


def cold_start_report(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame
                      ) -> DataFrame:
    """Per saved model: rated users and movies it cannot score, and unscorable rows."""
    totals = ratings.agg(F.count(F.lit(1)).alias("_rows"),
                         F.count_distinct("user_id").alias("users_rated"),
                         F.count_distinct("item_id").alias("items_rated"),
                         F.lit(1).alias("_one"))
    uf = user_factors.select(F.col("id").alias("user_id"), "model_tag")
    itf = item_factors.select(F.col("id").alias("item_id"), "model_tag")
    warm_rows = (ratings.select("user_id", "item_id").join(uf, "user_id")
                 .join(itf, ["item_id", "model_tag"])
                 .groupBy("model_tag").agg(F.count(F.lit(1)).alias("_warm_rows")))
    cov = (_coverage(ratings, user_factors, item_factors).join(warm_rows, "model_tag", "left")
           .withColumn("_one", F.lit(1)))
    # totals is one aggregated row, attached to every model's row by a constant key.
    report = cov.join(F.broadcast(totals), "_one")
    return report.select(
        "model_tag", "users_rated",
        (F.col("users_rated") - F.col("users_covered")).alias("users_cold"),
        "items_rated",
        (F.col("items_rated") - F.col("items_covered")).alias("items_cold"),
        (F.col("_rows") - F.coalesce(F.col("_warm_rows"), F.lit(0))).alias("rows_unscorable"))


def baseline_rmse(ratings: DataFrame) -> DataFrame:
    """Error of the two baselines a factor model should beat, per side of the hash split.

    Fitted on the training rows: the global mean mu, item biases
    b_i = mean(r - mu) and user biases b_u = mean(r - mu - b_i).  Every
    non-null rating is scored by mu (rmse_mean) and by mu + b_u + b_i
    (rmse_bias), an unseen user or item contributing no bias.
    """
    rated = (ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")
             .withColumn("_train", is_train()))
    train = rated.where("_train")
    mu = train.agg(F.avg("rating").alias("_mu"), F.lit(1).alias("_one"))
    with_mu = rated.withColumn("_one", F.lit(1)).join(F.broadcast(mu), "_one")
    item_bias = (with_mu.where("_train").groupBy("item_id")
                 .agg(F.avg(F.col("rating") - F.col("_mu")).alias("_bi")))
    with_bi = with_mu.join(item_bias, "item_id", "left").fillna(0.0, ["_bi"])
    user_bias = (with_bi.where("_train").groupBy("user_id")
                 .agg(F.avg(F.col("rating") - F.col("_mu") - F.col("_bi")).alias("_bu")))
    scored = with_bi.join(user_bias, "user_id", "left").fillna(0.0, ["_bu"])
    e_mean = F.col("rating") - F.col("_mu")
    e_bias = e_mean - F.col("_bi") - F.col("_bu")
    split = F.when(F.col("_train"), "train").otherwise("test")
    return (scored.groupBy(split.alias("split"))
            .agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(e_mean * e_mean)).alias("rmse_mean"),
                 F.sqrt(F.avg(e_bias * e_bias)).alias("rmse_bias")))
