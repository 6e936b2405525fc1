"""Model folders: exact round trips, refusing to overwrite, and well-formedness checks."""

from __future__ import annotations

import tempfile

import pytest

from reelcast.plans import model_jobs
from reelcast.plans.common import saved_model
from reelcast.sources import models, tables
from tests.conftest import folder_for


def test_round_trip_is_exact(spark):
    folder = folder_for("sf0.001")
    model = saved_model(spark, folder)
    target = models.model_folder(tempfile.mkdtemp(prefix="reelcast-test-"), "20261201")
    models.save_model(spark, model, target)
    back = models.load_model(spark, target)
    assert back.rank == 10
    for a, b in ((model.users, back.users), (model.items, back.items)):
        assert sorted((r.id, tuple(r.features)) for r in a.collect()) == \
            sorted((r.id, tuple(r.features)) for r in b.collect())
    with pytest.raises(FileExistsError):
        models.save_model(spark, model, target)
    models.save_model(spark, model, target, overwrite=True)


def test_load_job_reads_a_model_folder(spark):
    folder = folder_for("sf0.001")
    target = models.model_folder(tempfile.mkdtemp(prefix="reelcast-test-"), "20261201")
    models.save_model(spark, saved_model(spark, folder), target)
    from_folder = model_jobs.load_factor_model(spark, folder, model_path=target)
    from_tables = model_jobs.load_factor_model(spark, folder)
    assert sorted(map(tuple, from_folder.collect())) == sorted(map(tuple, from_tables.collect()))


def test_unknown_tag_and_unequal_lengths_fail(spark):
    folder = folder_for("sf0.001")
    with pytest.raises(ValueError):
        saved_model(spark, folder, "19990101")
    users = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "id bigint, features array<double>")
    items = tables.item_factors(spark, folder, "20261201")
    with pytest.raises(ValueError):
        models.check_factors(users, items)


def test_spark_ml_model_folder_is_readable(spark):
    from pyspark.ml.recommendation import ALS
    rows = [(u, i, float((u * i) % 5 + 1)) for u in range(12) for i in range(9)]
    df = spark.createDataFrame(rows, "user int, item int, rating double")
    fitted = ALS(rank=3, maxIter=2, seed=1, userCol="user", itemCol="item").fit(df)
    target = tempfile.mkdtemp(prefix="reelcast-test-") + "/als"
    fitted.save(target)
    back = models.load_model(spark, target)
    assert back.rank == 3 and back.users.count() == 12 and back.items.count() == 9
