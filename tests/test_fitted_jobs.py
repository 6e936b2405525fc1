"""Jobs whose results come from fitted models, checked by what must hold for any fit."""

import pytest

from reelcast.plans import cluster_jobs
from reelcast.sources import models
from tests.conftest import duck, folder_for


@pytest.mark.parametrize("job, table", [(cluster_jobs.kmeans_items, "item_factors"),
                                        (cluster_jobs.kmeans_users, "user_factors")])
def test_clusters_hold_every_vector_and_beat_one_centre(spark, job, table):
    folder = folder_for("sf0.01")
    rows = job(spark, folder).collect()
    vectors = [v for v, in duck(folder).execute(
        f"SELECT features FROM {table} WHERE model_tag = '20261201'").fetchall()]
    assert len(rows) == 5 and sum(r.n_members for r in rows) == len(vectors)
    mean = [sum(column) / len(vectors) for column in zip(*vectors)]
    around_mean = sum((x - m) ** 2 for v in vectors for x, m in zip(v, mean))
    assert 0 < rows[0].wcss < around_mean


def test_cluster_report_lists_the_nearest_members_first(spark):
    rows = cluster_jobs.cluster_report(spark, folder_for("sf0.01")).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.side, r.cluster), []).append((r["rank"], r.sq_dist))
    assert {side for side, _ in groups} == {"item", "user"}
    for members in groups.values():
        members.sort()
        assert [m[0] for m in members] == list(range(1, len(members) + 1)) and len(members) <= 10
        assert [m[1] for m in members] == sorted(m[1] for m in members)
    assert all(len({r.wcss for r in rows if r.side == side}) == 1 for side in ("item", "user"))
