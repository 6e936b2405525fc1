"""Parsing raw text input: rating, catalogue, genre and profile files.

Input is a table of lines (source, line_no, line) -- either the delivered
``raw_lines`` table or text files read with :func:`read_lines`.  Every format
is parsed with JVM-side string functions and regular expressions, one line at
a time, so parsing is a narrow, fully parallel step.  Each parser marks every
line as good, bad (with a reason) or skipped (empty or a header); ingest jobs
keep the good rows, write bad lines to a quarantine table, or in strict mode
fail on the first bad line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Exact header lines of the comma-separated files.
RATINGS_CSV_HEADER = "userId,movieId,rating,timestamp"
MOVIES_CSV_HEADER = "movieId,title,genres"
# Number of genre flags the catalogue format defines.
CATALOG_FLAG_COUNT = 19
# First instant of year 10000, in epoch seconds.
YEAR_10000 = 253402300800

UINT = r"^[0-9]+\z"
DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# One CSV field: double-quoted with "" for a quote, or unquoted without commas.  The
# possessive repeats never go back, so long titles do not fill the stack.
_CSV_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^",][^,]*+)?+)'
CSV_THREE_FIELDS = "^" + ",".join([_CSV_FIELD] * 3) + r"\z"

LINE_COLUMNS = ["source", "line_no", "line"]


def stripped(line: str = "line") -> Column:
    """The line without leading and trailing spaces and carriage returns."""
    return F.regexp_replace(F.col(line), r"^[ \r]+|[ \r]+$", "")


def uint64(text: Column) -> Column:
    """An unsigned decimal integer below 2^63 as bigint, else null."""
    return F.when(text.rlike(UINT), text.try_cast("bigint"))


def rating_number(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def epoch_ts(text: Column) -> Column:
    seconds = uint64(text)
    return F.when(seconds < F.lit(YEAR_10000), F.timestamp_seconds(seconds))


def _field(fields: Column, i: int) -> Column:
    """Field i (0-based), or null when the line has fewer fields."""
    return F.try_element_at(fields, F.lit(i + 1))


def ends_with(suffix: str) -> Column:
    return F.col("source").endswith(suffix)


def is_ratings_csv() -> Column:
    return F.col("source").contains("/ratings/") & F.col("source").endswith(".csv")


@dataclass
class LineCheck:
    """Column expressions that classify one line and extract its values."""

    good: Column
    skip: Column
    reason: Column
    values: list[Column]

    @property
    def status(self) -> Column:
        return (F.when(self.skip, F.lit("skip")).when(self.good, F.lit("good"))
                .otherwise(F.lit("bad")))


def _apply(lines: DataFrame, check: LineCheck) -> DataFrame:
    return lines.select(*LINE_COLUMNS, check.status.alias("status"),
                        F.when(~check.skip & ~check.good, check.reason).alias("reason"),
                        *check.values)


def ratings_check(sep: str, header: str | None = None) -> LineCheck:
    text = stripped()
    fields = F.split(text, sep, -1)
    n = F.size(fields)
    four = n == 4
    user = F.when(four, uint64(_field(fields, 0)))
    item = F.when(four, uint64(_field(fields, 1)))
    rating = F.when(four, rating_number(_field(fields, 2)))
    ts = F.when(four, epoch_ts(_field(fields, 3)))
    skip = text == ""
    if header is not None:
        skip = skip | (text == header)
    good = four & user.isNotNull() & item.isNotNull() & rating.isNotNull() & ts.isNotNull()
    reason = (F.when(~four, F.format_string("expected 4 fields, found %d", n))
              .when(user.isNull(), "bad user id").when(item.isNull(), "bad item id")
              .when(rating.isNull(), "bad rating").otherwise("bad timestamp"))
    return LineCheck(good, skip, reason, [user.alias("user_id"), item.alias("item_id"),
                                          rating.alias("rating"), ts.alias("ts")])


def users_check() -> LineCheck:
    text = stripped()
    fields = F.split(text, r"\|", -1)
    five = F.size(fields) == 5
    user = F.when(five, uint64(_field(fields, 0)))
    age = F.when(five & _field(fields, 1).rlike(UINT), _field(fields, 1).try_cast("int"))
    good = five & user.isNotNull() & age.isNotNull()
    reason = (F.when(~five, F.format_string("expected 5 fields, found %d", F.size(fields)))
              .when(user.isNull(), "bad user id").otherwise("bad age"))
    return LineCheck(good, text == "", reason,
                     [user.alias("user_id"), age.alias("age"),
                      F.when(five, _field(fields, 2)).alias("sex"),
                      F.when(five, _field(fields, 3)).alias("occupation"),
                      F.when(five, _field(fields, 4)).alias("zip")])


def genres_check() -> LineCheck:
    text = stripped()
    fields = F.split(text, r"\|", -1)
    two = F.size(fields) == 2
    name = F.when(two, _field(fields, 0))
    idx = F.when(two & _field(fields, 1).rlike(UINT), _field(fields, 1).try_cast("int"))
    good = two & (name != "") & idx.isNotNull()
    reason = (F.when(~two, F.format_string("expected 2 fields, found %d", F.size(fields)))
              .when(name == "", "empty genre name").otherwise("bad genre index"))
    return LineCheck(good, text == "", reason, [idx.alias("genre_idx"), name.alias("genre")])


def items_pipe_check(known_indexes: list[int] | None = None) -> LineCheck:
    """Catalogue lines: id, title, three more fields, then 0/1 genre flags.

    ``known_indexes`` are the genre indexes a '1' may stand at; by default the
    fixed catalogue width.
    """
    text = stripped()
    fields = F.split(text, r"\|", -1)
    enough = F.size(fields) >= 5
    item = F.when(enough, uint64(_field(fields, 0)))
    flags = F.when(enough, F.slice(fields, 6, F.greatest(F.size(fields) - 5, F.lit(0))))
    flags_ok = F.forall(flags, lambda f: f.isin("0", "1"))
    allowed = (list(range(CATALOG_FLAG_COUNT)) if known_indexes is None
               else sorted(int(i) for i in known_indexes))
    allowed_arr = F.array(*[F.lit(i) for i in allowed]) if allowed else F.array().cast("array<int>")
    positions = F.filter(F.transform(flags, lambda f, i: F.when(f == "1", i)), lambda p: p.isNotNull())
    unknown = F.exists(positions, lambda p: ~F.array_contains(allowed_arr, p))
    good = enough & item.isNotNull() & flags_ok & ~unknown
    reason = (F.when(~enough, F.format_string("expected at least 5 fields, found %d", F.size(fields)))
              .when(item.isNull(), "bad item id").when(~flags_ok, "flag not 0 or 1")
              .otherwise("flag without a genre dictionary entry"))
    return LineCheck(good, text == "", reason,
                     [item.alias("item_id"), F.when(enough, _field(fields, 1)).alias("title"),
                      positions.alias("flag_positions")])


def items_csv_check() -> LineCheck:
    text = stripped()
    ok = text.rlike(CSV_THREE_FIELDS)

    def pick(group: int) -> Column:
        return F.regexp_extract(text, CSV_THREE_FIELDS, group)

    id_text = F.when(pick(2) != "", pick(2)).otherwise(F.regexp_replace(pick(1), '""', '"'))
    title = F.when(pick(4) != "", pick(4)).otherwise(F.regexp_replace(pick(3), '""', '"'))
    item = F.when(ok, uint64(id_text))
    good = ok & item.isNotNull()
    reason = F.when(~ok, "not three CSV fields").otherwise("bad item id")
    skip = (text == "") | (text == MOVIES_CSV_HEADER)
    return LineCheck(good, skip, reason, [item.alias("item_id"), F.when(ok, title).alias("title")])


def parse_ratings(lines: DataFrame, sep: str, header: str | None = None) -> DataFrame:
    """source, line_no, line, status, reason, user_id, item_id, rating, ts."""
    return _apply(lines, ratings_check(sep, header))


def parse_users(lines: DataFrame) -> DataFrame:
    return _apply(lines, users_check())


def parse_genres(lines: DataFrame) -> DataFrame:
    return _apply(lines, genres_check())


def parse_items_pipe(lines: DataFrame, known_indexes: list[int] | None = None) -> DataFrame:
    return _apply(lines, items_pipe_check(known_indexes))


def parse_items_csv(lines: DataFrame) -> DataFrame:
    return _apply(lines, items_csv_check())


def select_good(parsed: DataFrame, columns: list[str], strict: bool = False) -> DataFrame:
    """Keep good lines; in strict mode a bad line fails the job."""
    if strict:
        message = F.concat(F.lit("bad input line "), F.col("source"), F.lit(":"),
                           F.col("line_no").cast("string"), F.lit(": "), F.col("reason"))
        keep = F.when(F.col("status") == "bad", F.raise_error(message)).otherwise(
            F.col("status") == "good")
        return parsed.where(keep).select(*columns)
    return parsed.where(F.col("status") == "good").select(*columns)


def bad_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "bad").select("source", "line_no", "line", "reason")


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Text files as (source, line_no, line), with exact 1-based line numbers.

    Lines of one file split are contiguous in one task with consecutive
    generated ids; counting lines per (file, split) and summing the counts of
    earlier splits gives each line's number without moving lines between
    tasks.  Only the small per-split count table is shuffled.

    The text reader keeps each line's bytes as read, so files in another
    encoding (for example ISO-8859-1) are decoded from those bytes per line.
    """
    value = F.col("value")
    if encoding.replace("-", "").upper() != "UTF8":
        value = F.decode(value.cast("binary"), encoding)
    raw = spark.read.text(path).select(
        value.alias("line"), F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    blocks = raw.groupBy("source", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                  F.min("_row").alias("_first"))
    from pyspark.sql import Window
    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (raw.join(offsets.select("source", "_block", "_offset", "_first"), ["source", "_block"])
            .select("source", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                    "line"))


def one_name_each(genres: DataFrame) -> DataFrame:
    """Distinct (genre_idx, genre) rows; an index with two names fails the job.

    The check is a filter, so it also runs when no column of the result is read.
    """
    clash = F.concat(F.lit("genre index "), F.col("genre_idx").cast("string"), F.lit(" has more than one name"))
    names = genres.groupBy("genre_idx").agg(F.min("genre").alias("genre"), F.max("genre").alias("_last"))
    single = F.when(F.col("genre") != F.col("_last"), F.raise_error(clash).cast("boolean")).otherwise(F.lit(True))
    return names.where(single).select("genre_idx", "genre")
