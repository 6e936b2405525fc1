"""Structured Streaming jobs over the rating stream.

Ratings arrive as Parquet files in a folder (or one growing file set).  Each
job is a streaming query with a checkpoint folder; Spark records which input
files each micro-batch read and keeps aggregation state there, so a stopped
job resumes where it left off without counting a row twice.

Aggregating jobs run in *update* mode and hand each micro-batch's changed
keys to ``foreachBatch``, which writes them to ``<out>/batch_id=<n>``.  A
replayed batch overwrites its own folder, so the sink is idempotent, and the
current table is the newest row per key (:func:`read_upserts`).  The clean
ingest job appends to a Parquet file sink, which commits each batch exactly
once through its own metadata log.

Event-time jobs count a row in its own day or week however late it arrives, and
keep one state row per day or week and key for that.  Where that is too much, a
``late_tolerance`` drops the state of long-closed periods along with later rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelcast.functions.dates import utc_date
from reelcast.functions.vectors import dot
from reelcast.operators.quality import RATING_COLUMNS, rating_problems
from reelcast.session import list_subfolders, path_exists
from reelcast.sources.models import FactorModel

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, ts timestamp"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    out: str
    checkpoint: str


def rating_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings as a stream of the Parquet files in ``folder``.

    ``file_glob`` limits the stream to matching file names, for folders that
    hold other tables too.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _timed(stream: DataFrame, late_tolerance: str | None) -> DataFrame:
    """Rows with an event time, under a watermark only if a tolerance is given."""
    timed = stream.where(F.col("ts").isNotNull())
    return timed.withWatermark("ts", late_tolerance) if late_tolerance else timed


def _upsert_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _start(df: DataFrame, paths: StreamPaths, available_now: bool,
           processing_time: str | None, mode: str = "update") -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_upsert_writer(paths.out)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _batch_ids(spark: SparkSession, out: str) -> list[int]:
    return [int(name.split("=", 1)[1]) for name in list_subfolders(spark, out)
            if name.startswith("batch_id=") and name.split("=", 1)[1].isdigit()]


def _snapshot_root(out: str) -> str:
    return out.rstrip("/") + "_snapshots"


def _newest_snapshot(spark: SparkSession, out: str) -> int | None:
    root = _snapshot_root(out)
    done = [int(name.split("=", 1)[1]) for name in list_subfolders(spark, root)
            if name.startswith("upto=") and path_exists(spark, f"{root}/{name}/_SUCCESS")]
    return max(done) if done else None


def _log_from(spark: SparkSession, out: str, schema: str | None, upto: int | None = None) -> DataFrame:
    """Log rows (with batch_id) after the newest snapshot, plus that snapshot's rows."""
    reader = spark.read.schema(schema + ", batch_id bigint") if schema else spark.read
    log = reader.parquet(out)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snapshot = _newest_snapshot(spark, out)
    if snapshot is not None and (upto is None or snapshot <= upto):
        snap = spark.read.parquet(f"{_snapshot_root(out)}/upto={snapshot}")
        log = (log.where(F.col("batch_id") > snapshot)
               .unionByName(snap.withColumn("batch_id", F.lit(snapshot).cast("bigint"))))
    return log


def _newest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_upserts(spark: SparkSession, out: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The current table of an upsert log: the newest row per key.

    When a snapshot exists (see :func:`snapshot_upserts`), only the snapshot
    and the batch folders after it are read; the batch filter prunes the
    older folders at listing time.
    """
    if not path_exists(spark, out):
        if schema is None:
            raise FileNotFoundError(out)
        # No batch has produced output yet: the table is empty.
        return _newest_rows(spark.createDataFrame([], schema + ", batch_id bigint"), keys)
    return _newest_rows(_log_from(spark, out, schema), keys)


def snapshot_upserts(spark: SparkSession, out: str, keys: list[str], schema: str) -> int | None:
    """Compact an upsert log: write its current table as ``<out>_snapshots/upto=<n>``.

    ``n`` is the newest batch folder present; later reads start from the
    snapshot and only the batches after it.  Nothing is deleted: older batch
    folders stay until their owner removes them.  Returns ``n`` (None when
    the log is empty or already compacted up to its newest batch).
    """
    batches = _batch_ids(spark, out)
    if not batches or _newest_snapshot(spark, out) == max(batches):
        return None
    upto = max(batches)
    current = _newest_rows(_log_from(spark, out, schema, upto), keys)
    current.write.mode("errorifexists").parquet(f"{_snapshot_root(out)}/upto={upto}")
    return upto


# -- running totals per movie -------------------------------------------------

ITEM_TOTALS_SCHEMA = "item_id bigint, rating_sum double, rating_count bigint"


def start_item_totals(stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    totals = stream.groupBy("item_id").agg(F.sum("rating").alias("rating_sum"),
                                           F.count("rating").alias("rating_count"))
    return _start(totals, paths, available_now, processing_time)


def read_item_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    cur = read_upserts(spark, paths.out, ["item_id"], ITEM_TOTALS_SCHEMA)
    return cur.withColumn("rating_avg", F.col("rating_sum") / F.col("rating_count"))


# -- per-day counts -----------------------------------------------------------

DAILY_SCHEMA = "day date, user_id bigint, n_rows bigint, rating_sum double, rating_count bigint"


def start_daily_counts(stream: DataFrame, paths: StreamPaths, late_tolerance: str | None = None,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Per (day, user) partial counts; a day's figures are their sums."""
    timed = _timed(stream, late_tolerance)
    per_user_day = (timed.groupBy(F.window("ts", "1 day").alias("w"), "user_id")
                    .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("rating").alias("rating_sum"),
                         F.count("rating").alias("rating_count"))
                    .select(utc_date(F.col("w.start")).alias("day"), "user_id", "n_rows",
                            "rating_sum", "rating_count"))
    return _start(per_user_day, paths, available_now, processing_time)


def read_daily_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    cur = read_upserts(spark, paths.out, ["day", "user_id"], DAILY_SCHEMA)
    return cur.groupBy("day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"))


# -- latest rating per pair ---------------------------------------------------

LATEST_SCHEMA = "user_id bigint, item_id bigint, rating double, ts timestamp"


def start_latest_ratings(stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    usable = stream.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    best = (usable.groupBy("user_id", "item_id").agg(F.max(F.struct("ts", "rating")).alias("_b"))
            .select("user_id", "item_id", F.col("_b.rating").alias("rating"), F.col("_b.ts").alias("ts")))
    return _start(best, paths, available_now, processing_time)


def read_latest_ratings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_upserts(spark, paths.out, ["user_id", "item_id"], LATEST_SCHEMA)


# -- daily model error --------------------------------------------------------

RMSE_SCHEMA = "day date, n_scored bigint, sq_sum double"


def start_rmse_monitor(stream: DataFrame, model: FactorModel, paths: StreamPaths,
                       late_tolerance: str | None = None, available_now: bool = True,
                       processing_time: str | None = None, salt: int = 8) -> StreamingQuery:
    """Daily error of a model on the stream.

    Streaming joins get no adaptive skew handling, and one movie (or one very
    active user) may carry a large share of the ratings.  Both vector tables
    are therefore copied ``salt`` times and each rating picks one copy by a
    hash of the row, which spreads a popular key's rows over that many join
    partitions (deterministically, so a replayed batch joins the same way).
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(salt - 1))).alias("_salt")
    users = model.users.select(F.col("id").alias("user_id"), F.col("features").alias("_u"), copies)
    items = model.items.select(F.col("id").alias("item_id"), F.col("features").alias("_i"), copies)
    row_salt = F.pmod(F.xxhash64("user_id", "item_id", "ts"), F.lit(salt)).cast("int")
    scored = (_timed(stream.where(F.col("rating").isNotNull()), late_tolerance)
              .withColumn("_salt", row_salt)
              .join(users, ["user_id", "_salt"]).join(items, ["item_id", "_salt"])
              .withColumn("_err", F.col("rating") - dot("_u", "_i", model.rank)))
    daily = (scored.groupBy(F.window("ts", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("n_scored"), F.sum(F.col("_err") * F.col("_err")).alias("sq_sum"))
             .select(utc_date(F.col("w.start")).alias("day"), "n_scored", "sq_sum"))
    return _start(daily, paths, available_now, processing_time)


def read_rmse_monitor(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    cur = read_upserts(spark, paths.out, ["day"], RMSE_SCHEMA)
    return cur.select("day", "n_scored", F.sqrt(F.col("sq_sum") / F.col("n_scored")).alias("rmse"))


# -- weekly trending movies ---------------------------------------------------

WEEKLY_SCHEMA = "week_start date, item_id bigint, n_rows bigint"
# 1970-01-01 was a Thursday: weekly windows shifted by four days start on Mondays.
MONDAY_OFFSET = "4 days"


def start_weekly_counts(stream: DataFrame, paths: StreamPaths, late_tolerance: str | None = None,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    timed = _timed(stream, late_tolerance)
    weekly = (timed.groupBy(F.window("ts", "7 days", "7 days", MONDAY_OFFSET).alias("w"), "item_id")
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select(utc_date(F.col("w.start")).alias("week_start"), "item_id", "n_rows"))
    return _start(weekly, paths, available_now, processing_time)


def read_weekly_trending(spark: SparkSession, paths: StreamPaths, catalog: DataFrame, n: int = 10) -> DataFrame:
    cur = read_upserts(spark, paths.out, ["week_start", "item_id"], WEEKLY_SCHEMA)
    window = Window.partitionBy("week_start").orderBy(F.col("n_rows").desc(), F.col("item_id").asc())
    top = cur.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
    return (top.join(catalog.select("item_id", "title"), "item_id", "left")
            .select("week_start", F.col("rank").cast("int").alias("rank"), "item_id", "title", "n_rows"))


# -- validated, de-duplicated ingest -------------------------------------------

def start_clean_ingest(stream: DataFrame, profiles: DataFrame, catalog_ids: DataFrame,
                       clean: StreamPaths, quarantine: StreamPaths, available_now: bool = True,
                       processing_time: str | None = None, salt: int = 8) -> list[StreamingQuery]:
    """Two queries: valid rows, de-duplicated across all batches, and quarantined rows.

    De-duplication keeps every distinct valid row in state (no watermark), so
    a repeat is dropped however late it arrives.  The profile and catalogue
    lookups are salted ``salt`` ways against popular keys.
    """
    checked = rating_problems(stream, profiles, catalog_ids, salt)
    valid = checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS).dropDuplicates(RATING_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull())
    queries = []
    for df, paths in ((valid, clean), (bad, quarantine)):
        writer = (df.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", paths.checkpoint).option("path", paths.out))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def read_clean(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    if not path_exists(spark, paths.out):
        return spark.createDataFrame([], RATINGS_SCHEMA)
    return spark.read.schema(RATINGS_SCHEMA).parquet(paths.out)
