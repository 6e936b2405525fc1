"""Shared loading steps for the named jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelcast.functions.genres import genre_dictionary
from reelcast.sources import models, tables
from reelcast.sources.tables import DEFAULT_TAG


def saved_model(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> models.FactorModel:
    """The checked factor model of one tag from the two-table layout."""
    return models.from_tables(tables.user_factors(spark, folder),
                              tables.item_factors(spark, folder), tag)


def genre_names(spark: SparkSession, folder: str) -> dict[int, str]:
    return genre_dictionary(tables.genres(spark, folder))
