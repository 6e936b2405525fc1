"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.session import run_folder
from reelcast.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(folder, "documents"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: later steps reread the files, so a lost executor
    costs its own tasks only and no step is computed twice.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one run writes and deletes again once later steps no longer read them."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[str, str] = {}

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`written`, in a folder that :meth:`delete` finds by the name."""
        path = run_folder(self._spark, name)
        df.write.option("compression", "zstd").parquet(path)
        self._paths[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def delete(self, *names: str) -> None:
        for name in names:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def unused(docs: DataFrame, *names: str) -> tuple[str, ...]:
    """The names, each made longer until ``docs`` has no column of that name."""
    taken = {c.lower() for c in docs.columns}
    return tuple(next(n for n in (name + "_" * i for i in range(len(taken) + 1)) if n.lower() not in taken)
                 for name in names)


def raw_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column of an Arrow batch as UTF-8 bytes."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 5_000,
               width: Callable[[tuple], int] | None = None,
               max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Collect row tuples into Arrow batches of bounded row count and size."""
    held: list[tuple] = []
    weight = 0
    for row in rows:
        held.append(row)
        weight += width(row) if width else 0
        if len(held) >= size or weight >= max_bytes:
            yield _batch(held, schema)
            held, weight = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=field.type)
               for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
