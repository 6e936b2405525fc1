"""Visits, features, paths, active users and model differences against plain versions."""

from __future__ import annotations

import datetime
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.operators import audience, comparison
from reelcast.plans import history_jobs
from tests.conftest import duck, folder_for

RATINGS = "user_id long, item_id long, rating double, ts timestamp"


def at(hours: float) -> datetime.datetime:
    return datetime.datetime(2020, 5, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(hours=hours)


def plain_paths(histories, needed):
    """Followers of every path, by growing paths one movie at a time."""
    items = sorted({i for h in histories for i in h})

    def followers(path):
        return sum(all(i in h for i in path) and all(h[a] < h[b] for a, b in zip(path, path[1:])) for h in histories)

    found, level = {}, [(i,) for i in items]
    while level:
        kept = {p: n for p in level if (n := followers(p)) >= needed}
        found |= kept
        level = [p + (i,) for p, i in itertools.product(kept, items) if i not in p]
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_users_are_within_five_percent(spark, scale):
    got = {r.day: tuple(r)[1:] for r in history_jobs.active_users(spark, folder_for(scale)).collect()}
    exact = duck(folder_for(scale)).execute("""
        WITH r AS (SELECT DISTINCT user_id, ts::DATE AS d FROM ratings WHERE ts IS NOT NULL),
        days AS (SELECT DISTINCT d + n::INTEGER AS day FROM r, range(30) t(n) WHERE d + n::INTEGER <= (SELECT max(d) FROM r))
        SELECT day, count(DISTINCT user_id) FILTER (WHERE d = day), count(DISTINCT user_id) FILTER (WHERE d > day - 7),
               count(DISTINCT user_id) FROM days JOIN r ON d BETWEEN day - 29 AND day GROUP BY day""").fetchall()
    assert len(got) == len(exact)
    for day, *counts in exact:
        for estimate, count in zip(got[day], counts):
            assert abs(estimate - count) <= max(1, 0.05 * count) and (count > 0 or estimate == 0)


def test_summaries_grow_by_days_and_answer_any_span(spark, tmp_path):
    rows = [(u, 1, 3.0, at(24 * d)) for d in range(10) for u in range(d * 10, d * 10 + 30)]
    ratings, path = spark.createDataFrame(rows, RATINGS), f"{tmp_path}/daily"
    audience.add_ratings(ratings.where("user_id % 2 = 0"), path)
    audience.add_ratings(ratings.where("user_id % 2 = 1"), path)
    summaries = audience.stored_summaries(spark, path)
    assert summaries.count() == 10
    first = at(0).date()
    for days in (1, 4, 10):
        n = audience.users_between(summaries, first, first + datetime.timedelta(days - 1)).first()[0]
        assert abs(n - (20 + 10 * days)) <= 1


def test_model_difference_matches_plain_resampling(spark, monkeypatch):
    monkeypatch.setattr(comparison, "USERS_PER_GROUP", 40)  # several groups, as for very many users
    rng = np.random.default_rng(2)
    figures = [("a", "b", u, int(n), float(n * rng.gamma(2)), float(n * rng.gamma(2.2))) for u, n in enumerate(rng.integers(1, 9, 150))]
    errors = spark.createDataFrame(figures, "tag_1 string, tag_2 string, user_id long, n long, sum_1 double, sum_2 double")
    tags = spark.createDataFrame([("a",), ("b",), ("c",)], "model_tag string")
    got = {(r.tag_1, r.tag_2): r for r in comparison.model_difference(errors, tags).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")} and got["a", "c"].n_users == 0 and got["a", "c"].low is None
    mat = np.array([f[3:] for f in figures])
    sums = np.array([mat[rng.integers(150, size=150)].sum(axis=0) for _ in range(20_000)])
    differences = np.sqrt(sums[:, 2] / sums[:, 0]) - np.sqrt(sums[:, 1] / sums[:, 0])
    r = got["a", "b"]
    assert r.n_users == 150 and r.n_scored == mat[:, 0].sum()
    assert r.difference == pytest.approx(r.rmse_2 - r.rmse_1)
    assert 0.01 <= (differences <= r.low).mean() and (differences < r.low).mean() <= 0.04
    assert 0.01 <= (differences >= r.high).mean() and (differences > r.high).mean() <= 0.04


def test_model_difference_scores_what_both_models_know(spark):
    r = history_jobs.model_difference(spark, folder_for("sf0.01")).collect()
    want = duck(folder_for("sf0.01")).execute("""
        SELECT count(DISTINCT r.user_id), count(*), sqrt(avg((rating - list_dot_product(u1.features, i1.features)) ** 2)),
               sqrt(avg((rating - list_dot_product(u2.features, i2.features)) ** 2))
        FROM ratings r JOIN user_factors u1 ON u1.id = r.user_id AND u1.model_tag = '20261004'
        JOIN user_factors u2 ON u2.id = r.user_id AND u2.model_tag = '20261201'
        JOIN item_factors i1 ON i1.id = r.item_id AND i1.model_tag = '20261004'
        JOIN item_factors i2 ON i2.id = r.item_id AND i2.model_tag = '20261201' WHERE isfinite(rating)""").fetchone()
    assert len(r) == 1 and tuple(r[0])[2:6] == pytest.approx(want) and r[0].low <= r[0].difference <= r[0].high


def test_ratings_of_one_popular_item_meet_its_vectors_in_several_tasks(spark):
    ratings = spark.range(400).selectExpr("id AS user_id", "7L AS item_id", "4.0D AS rating")
    users = spark.range(400).selectExpr("id", "array(1.0D, 2.0D) AS features", "'a' AS model_tag")
    items = spark.range(7, 8).selectExpr("id", "array(2.0D, 1.0D) AS features", "'a' AS model_tag")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        tasks = [r[0] for r in comparison.with_vectors(ratings, users, items).select(F.spark_partition_id()).collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(tasks) == 400
    assert max(tasks.count(t) for t in set(tasks)) < 300
