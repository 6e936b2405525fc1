"""Whether one factor model predicts better than another, or only by chance.

Users are drawn again and again with replacement, each with all of their ratings, and the
difference in error is computed over every draw.  Each task draws for a bounded number of
users; how many draws fall to it follows from the sizes of all groups, so that together
they are draws from all users.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.functions.vectors import dot
from reelcast.operators.history import is_finite

RESAMPLES = 2_000
USERS_PER_GROUP = 20_000

#: Copies of each item's vectors, among which its ratings are dealt.
ITEM_COPIES = 8


def with_vectors(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Finite ratings with the vectors of their user, ``u``, and of their item, ``v``, by model.

    One item may have a tenth of the ratings, which by then carry vectors of their users, so
    each item's vectors lie in several places among which its ratings are dealt.
    """
    def by_tag(vectors: DataFrame, key: str, name: str) -> DataFrame:
        return vectors.groupBy(F.col("id").alias(key)).agg(
            F.map_from_entries(F.collect_list(F.struct("model_tag", "features"))).alias(name))

    copies = by_tag(items, "item_id", "v").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(ITEM_COPIES - 1))))
    copy = F.pmod(F.xxhash64("user_id"), F.lit(ITEM_COPIES)).cast("int").alias("copy")
    return (ratings.where(is_finite("rating")).select("user_id", "item_id", "rating", copy)
            .join(by_tag(users, "user_id", "u"), "user_id").join(copies, ["item_id", "copy"]))


def user_errors(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Squared errors of every two models by user: ``tag_1``, ``tag_2``, ``user_id``, ``n``, ``sum_1``, ``sum_2``.

    ``users`` and ``items`` hold the vectors (``id``, ``features``, ``model_tag``) of all models.
    Only ratings that both models can predict count, repeats each time.
    """
    scored = with_vectors(ratings, users, items)
    tags = F.array_sort(F.array_intersect(F.map_keys("u"), F.map_keys("v")))
    errors = F.transform(tags, lambda t: F.struct(
        t.alias("tag"), F.pow(F.col("rating") - dot(F.col("u")[t], F.col("v")[t]), 2).alias("error")))
    pairs = scored.select("user_id", errors.alias("e")).select("user_id", "e", F.posexplode("e").alias("i", "one"))
    pairs = pairs.select("user_id", "one", F.explode(F.slice("e", F.col("i") + 2, F.size("e"))).alias("two"))
    return pairs.groupBy(F.col("one.tag").alias("tag_1"), F.col("two.tag").alias("tag_2"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("one.error").alias("sum_1"), F.sum("two.error").alias("sum_2"))


def _difference(n: str, sum_1: str, sum_2: str):
    return F.sqrt(F.col(sum_2) / F.col(n)) - F.sqrt(F.col(sum_1) / F.col(n))


def resampled_differences(errors: DataFrame, resamples: int = RESAMPLES, seed: int = 5) -> DataFrame:
    """``tag_1``, ``tag_2``, ``resample`` and ``difference`` for every draw of as many users as there are."""
    pair = ["tag_1", "tag_2"]
    sizes = errors.groupBy(*pair).agg(F.count(F.lit(1)).alias("users"))
    groups = F.ceil(F.col("users") / USERS_PER_GROUP)
    dealt = errors.join(sizes, pair).withColumn("part", F.pmod(F.xxhash64("user_id"), groups).cast("int"))
    parts = dealt.groupBy(*pair, "part").agg(F.count(F.lit(1)).alias("size"))
    by_pair = parts.groupBy(*pair).agg(F.array_sort(F.collect_list(F.struct("part", "size"))).alias("parts"))
    draws = by_pair.select("*", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("resample"))

    def share_out(batches):
        for rows in batches:
            out = []
            for row in rows.itertuples(index=False):
                count = np.array([p["size"] for p in row.parts])
                draw = np.random.default_rng([seed, row.resample]).multinomial(count.sum(), count / count.sum())
                out.append([int(d) for d in draw])
            yield pd.DataFrame({"tag_1": rows["tag_1"], "tag_2": rows["tag_2"], "resample": rows["resample"],
                                "part": [[p["part"] for p in parts] for parts in rows["parts"]], "drawn": out})

    shared = draws.mapInPandas(share_out, "tag_1 string, tag_2 string, resample int, part array<int>, drawn array<long>")
    shared = shared.select(*pair, "resample", F.explode(F.arrays_zip("part", "drawn")).alias("p")).select(*pair, "resample", "p.*")

    def draw(own: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("resample")
        rng = np.random.default_rng([seed, 1, int(counts["part"].iloc[0])])
        figures = own.sort_values("user_id")[["n", "sum_1", "sum_2"]].to_numpy(dtype=np.float64)
        sums = np.array([np.bincount(rng.integers(len(figures), size=k), minlength=len(figures)) @ figures
                         for k in counts["drawn"]])
        return pd.DataFrame({"tag_1": counts["tag_1"], "tag_2": counts["tag_2"], "resample": counts["resample"],
                             "n": sums[:, 0], "sum_1": sums[:, 1], "sum_2": sums[:, 2]})

    group = [*pair, "part"]
    own = dealt.select(*[F.col(c).alias(c) for c in group], "user_id", "n", "sum_1", "sum_2")
    sums = own.groupBy(*group).cogroup(shared.groupBy(*group)).applyInPandas(
        draw, "tag_1 string, tag_2 string, resample int, n double, sum_1 double, sum_2 double")
    totals = sums.groupBy(*pair, "resample").agg(*[F.sum(c).alias(c) for c in ("n", "sum_1", "sum_2")])
    return totals.select(*pair, "resample", _difference("n", "sum_1", "sum_2").alias("difference"))


def model_difference(errors: DataFrame, tags: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Errors of every two of the models in ``tags`` (``model_tag``), and an interval for their difference.

    ``errors`` comes from :func:`user_errors`.  If the interval holds 0, the difference may be chance.
    """
    pair = ["tag_1", "tag_2"]
    one, two = (tags.select(F.col("model_tag").alias(c)).distinct() for c in pair)
    pairs = one.join(two, F.col("tag_1") < F.col("tag_2"))  # a handful of saved models
    totals = errors.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_users"), *[F.sum(c).alias(c) for c in ("n", "sum_1", "sum_2")])
    ordered = resampled_differences(errors).groupBy(*pair).agg(F.array_sort(F.collect_list("difference")).alias("d"))

    def quantile(share: float):
        return F.element_at("d", F.ceil(F.size("d") * F.lit(share)).cast("int"))

    tail = (1 - confidence) / 2
    bounds = ordered.select(*pair, quantile(tail).alias("low"), quantile(1 - tail).alias("high"))
    return pairs.join(totals, pair, "left").join(bounds, pair, "left").select(
        *pair, F.coalesce("n_users", F.lit(0)).alias("n_users"), F.coalesce("n", F.lit(0)).alias("n_scored"),
        F.sqrt(F.col("sum_1") / F.col("n")).alias("rmse_1"), F.sqrt(F.col("sum_2") / F.col("n")).alias("rmse_2"),
        _difference("n", "sum_1", "sum_2").alias("difference"), "low", "high")
