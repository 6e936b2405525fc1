"""Readers for the raw text files themselves (not the ``raw_lines`` table).

Each reader lists the files under a path (a file, a folder or a glob), reads
their lines with exact line numbers and applies the same parser as the ingest
jobs.  They return ``(good_rows, bad_lines)``; ``strict=True`` makes the
first bad line fail the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.sources import raw_text

RATING_ROW = ["source", "line_no", "user_id", "item_id", "rating", "ts"]


def _read(spark, path, parse, columns, strict, encoding="UTF-8"):
    parsed = parse(raw_text.read_lines(spark, path, encoding))
    return raw_text.select_good(parsed, columns, strict), raw_text.bad_lines(parsed)


def read_ratings_tsv(spark: SparkSession, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Tab-separated user, item, rating, epoch seconds; no header."""
    return _read(spark, path, lambda d: raw_text.parse_ratings(d, "\t"), RATING_ROW, strict)


def read_ratings_csv(spark: SparkSession, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Comma-separated ratings; every file may start with its own header."""
    return _read(spark, path, lambda d: raw_text.parse_ratings(d, ",", raw_text.RATINGS_CSV_HEADER),
                 RATING_ROW, strict)


def read_items_pipe(spark: SparkSession, path: str, genre_indexes: list[int] | None = None,
                    strict: bool = False, encoding: str = "ISO-8859-1") -> tuple[DataFrame, DataFrame]:
    """Pipe-separated catalogue: id, title, then 0/1 flags from the sixth field on.

    The classic catalogue file is Latin-1, hence the default encoding.
    """
    return _read(spark, path, lambda d: raw_text.parse_items_pipe(d, genre_indexes),
                 ["source", "line_no", "item_id", "title", "flag_positions"], strict, encoding)


def read_items_csv(spark: SparkSession, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Quoted comma-separated catalogue with a header: id and whole title."""
    return _read(spark, path, raw_text.parse_items_csv, ["source", "line_no", "item_id", "title"], strict)


def read_genres(spark: SparkSession, path: str) -> DataFrame:
    """The genre dictionary (name|index); a bad line or clash fails the job."""
    good, _ = _read(spark, path, raw_text.parse_genres, ["genre_idx", "genre"], True)
    return raw_text.one_name_each(good)


def read_users(spark: SparkSession, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Pipe-separated profiles: id, age, sex, occupation, zip."""
    return _read(spark, path, raw_text.parse_users,
                 ["source", "line_no", "user_id", "age", "sex", "occupation", "zip"], strict)
