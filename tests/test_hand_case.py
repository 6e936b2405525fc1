"""A small hand-computed case: ties, gaps in ids, zero vectors and cold start."""

from __future__ import annotations

import math

import pytest

from reelcast.operators import clustering, profile, scoring
from reelcast.sources.models import check_factors


@pytest.fixture(scope="module")
def case(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 4.0]), (7, [0.0, 1.0]), (9, [0.0, 0.0])],
                                  "id bigint, features array<double>")
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id bigint, features array<double>")
    ratings = spark.createDataFrame(
        [(1, 1, 5.0, None), (1, 2, 3.0, None), (2, 2, 5.0, None), (2, 7, 1.0, None), (3, 1, 5.0, None)],
        "user_id bigint, item_id bigint, rating double, ts timestamp")
    catalog = spark.createDataFrame([(1, "A", [0]), (2, "B", [0]), (7, "C", [0]), (9, "D", [0])],
                                    "item_id bigint, title string, genre_flags array<int>")
    profiles = spark.createDataFrame(
        [(1, 15, "M", "programmer", "1"), (2, 36, "F", "programmer", "2"), (3, 35, "M", "programmer", "3")],
        "user_id bigint, age int, sex string, occupation string, zip string")
    return dict(items=items, users=users, ratings=ratings, catalog=catalog, profiles=profiles,
                model=check_factors(users, items))


def test_sums_are_not_averages(case):
    got = {r.item_id: (r.rating_sum, r.rating_avg) for r in profile.item_rating_totals(case["ratings"]).collect()}
    assert got == {1: (10.0, 5.0), 2: (8.0, 4.0), 7: (1.0, 1.0)}


def test_predictions_drop_cold_users(case):
    rows = scoring.actual_vs_predicted(case["ratings"], case["model"]).collect()
    assert sorted(r.prediction for r in rows) == [1.0, 1.0, 3.0, 4.0]
    rmse = scoring.model_rmse(case["ratings"], case["model"]).first()
    assert rmse.n_scored == 4 and math.isclose(rmse.rmse, math.sqrt(17 / 4))


def test_cluster_order_and_cost(spark, case):
    centres = [(0, [0.0, 0.0]), (1, [3.0, 4.0])]
    assigned = clustering.item_clusters(case["items"], case["catalog"], {0: "g"}, centres)
    ex = clustering.cluster_exemplars(assigned).collect()
    assert [(r.cluster, r.item_id) for r in sorted(ex, key=lambda r: (r.cluster, r.rank))] == \
        [(0, 9), (0, 1), (0, 7), (1, 2)]
    assert clustering.within_cluster_cost(case["items"], centres).first().wcss == 2.0
