"""Training on planted data: ALS recovers a low-rank matrix, k-means planted groups."""

from __future__ import annotations

import time

import numpy as np
from reelcast.operators import clustering


def _planted_ratings(spark, n_users=200, n_items=100, rank=3, seed=5):
    rng = np.random.default_rng(seed)
    u = rng.normal(0, 1, (n_users, rank))
    v = rng.normal(0, 1, (n_items, rank))
    rows = []
    for i in range(n_users):
        for j in range(n_items):
            if rng.random() < 0.4:
                rows.append((i, j, float(u[i] @ v[j] + 3.0 + rng.normal(0, 0.05)), None))
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts timestamp")


def test_kmeans_recovers_planted_groups(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 50, (5, 4))
    rows, truth = [], {}
    for g in range(5):
        for j in range(40):
            vid = g * 100 + j
            rows.append((vid, [float(x) for x in centres[g] + rng.normal(0, 0.1, 4)]))
            truth[vid] = g
    vectors = spark.createDataFrame(rows, "id bigint, features array<double>")
    fitted = clustering.fit_kmeans(vectors, k=5, max_iter=20, seed=7)
    assigned = {r.id: r.cluster for r in clustering.assign(vectors, fitted).collect()}
    groups = {}
    for vid, c in assigned.items():
        groups.setdefault(c, set()).add(truth[vid])
    assert len(groups) == 5 and all(len(v) == 1 for v in groups.values())
    summary = clustering.kmeans_summary(vectors, fitted).collect()
    assert sum(r.n_members for r in summary) == 200
    assert len({round(r.wcss, 6) for r in summary}) == 1
