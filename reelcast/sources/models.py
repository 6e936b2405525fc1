"""Saved factor models: loading, checking and saving.

A factor model is two tables of ``id bigint, features array<double>``, one for
users and one for items.  Models are stored either in the shared two-table
layout (``user_factors``/``item_factors`` with a ``model_tag`` column) or as a
model folder ``ALSmodel_<tag>`` holding ``data/user``, ``data/product`` and a
JSON ``metadata`` folder with the rank.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.session import path_exists


@dataclass
class FactorModel:
    users: DataFrame   # id bigint, features array<double>
    items: DataFrame   # id bigint, features array<double>
    rank: int
    tag: str | None = None

    def as_rows(self) -> DataFrame:
        """One table of side ('user'/'item'), id, features."""
        return (self.users.select(F.lit("user").alias("side"), "id", "features")
                .unionByName(self.items.select(F.lit("item").alias("side"), "id", "features")))


def check_factors(users: DataFrame, items: DataFrame, tag: str | None = None) -> FactorModel:
    """Validate a model: both sides present and every vector of one length."""
    stats = (users.select(F.lit("user").alias("side"), F.size("features").alias("n"))
             .unionByName(items.select(F.lit("item").alias("side"), F.size("features").alias("n")))
             .groupBy("side").agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("lo"),
                                  F.max("n").alias("hi"))
             .collect())
    by_side = {r["side"]: r for r in stats}
    for side in ("user", "item"):
        if side not in by_side or by_side[side]["rows"] == 0:
            raise ValueError(f"model {tag!r} has no {side} vectors")
    lengths = {by_side[s][b] for s in by_side for b in ("lo", "hi")}
    if len(lengths) != 1:
        raise ValueError(f"model {tag!r} has vectors of unequal lengths {sorted(lengths)}")
    rank = lengths.pop()
    if rank is None or rank < 1:
        raise ValueError(f"model {tag!r} has empty vectors")
    return FactorModel(users, items, int(rank), tag)


def from_tables(user_factors: DataFrame, item_factors: DataFrame, tag: str) -> FactorModel:
    """A model from the two-table layout, filtered to one tag and checked."""
    users = user_factors.where(F.col("model_tag") == tag).select("id", "features")
    items = item_factors.where(F.col("model_tag") == tag).select("id", "features")
    return check_factors(users, items, tag)


def model_folder(root: str, tag: str) -> str:
    return f"{root.rstrip('/')}/ALSmodel_{tag}"


def save_model(spark: SparkSession, model: FactorModel, folder: str, overwrite: bool = False) -> None:
    """Write a model folder: data/user, data/product (Parquet) and metadata (JSON)."""
    if path_exists(spark, folder) and not overwrite:
        raise FileExistsError(f"{folder} already exists; pass overwrite=True to replace it")
    mode = "overwrite" if overwrite else "errorifexists"
    model.users.select(F.col("id").cast("int").alias("id"), "features") \
        .write.mode(mode).parquet(f"{folder}/data/user")
    model.items.select(F.col("id").cast("int").alias("id"), "features") \
        .write.mode(mode).parquet(f"{folder}/data/product")
    meta = {"class": "org.apache.spark.mllib.recommendation.MatrixFactorizationModel",
            "version": "1.0", "rank": model.rank, "tag": model.tag}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
        .write.mode(mode).text(f"{folder}/metadata")


def load_model(spark: SparkSession, folder: str) -> FactorModel:
    """Read a model folder.

    Two layouts are recognised: ``data/user`` + ``data/product`` (written by
    :func:`save_model` and by MLlib's matrix factorisation model) and
    ``userFactors`` + ``itemFactors`` (Spark ML's ``ALSModel.save``, float
    vectors).  The rank in the JSON metadata must equal the vector length.
    """
    meta = json.loads(spark.read.text(f"{folder}/metadata").first()["value"])
    if path_exists(spark, f"{folder}/userFactors"):
        user_path, item_path = f"{folder}/userFactors", f"{folder}/itemFactors"
        meta.setdefault("rank", (meta.get("paramMap") or {}).get("rank"))
    else:
        user_path, item_path = f"{folder}/data/user", f"{folder}/data/product"
    as_table = lambda df: df.select(F.col("id").cast("bigint").alias("id"),
                                    F.col("features").cast("array<double>").alias("features"))
    users = as_table(spark.read.parquet(user_path))
    items = as_table(spark.read.parquet(item_path))
    model = check_factors(users, items, meta.get("tag"))
    if meta.get("rank") is None:
        return model
    if int(meta["rank"]) != model.rank:
        raise ValueError(f"metadata rank {meta['rank']} differs from vector length {model.rank}")
    return model
