"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["ratings", "movies", "genres", "user_profiles", "user_factors", "item_factors",
          "centroids", "raw_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").appName("reelcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # No shared folder configured: a private one for this test run.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelcast-test-ckpt-"))
    yield session


def folder_for(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm_value(v.tolist())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalise([tuple(r) for r in con.execute(sql).fetchall()])


def assert_same(actual: list[tuple], expected: list[tuple], tol: float = 1e-6):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, e)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (a, e)
                for p, q in zip(x, y):
                    if isinstance(p, float) and isinstance(q, float):
                        assert abs(p - q) <= tol * max(1.0, abs(q)), (a, e)
                    else:
                        assert p == q, (a, e)
            else:
                assert x == y, (a, e)
