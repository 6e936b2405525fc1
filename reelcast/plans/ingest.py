"""Named ingest jobs: raw text lines to typed tables, bad lines set aside.

Every job reads the ``raw_lines`` table of a folder (or any table of
source, line_no, line such as :func:`reelcast.sources.raw_text.read_lines`
returns), keeps the lines of its file type and parses them.  Bad lines are
written to a quarantine table with a reason (by default in a new folder below
the checkpoint root); rating files also write their good rows as a ratings
table.  ``strict=True`` fails the job on the first bad line instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.plans.common import genre_names
from reelcast.session import run_folder
from reelcast.sources import raw_text, tables
from reelcast.sources.raw_text import ends_with, is_ratings_csv

RATING_ROW = ["source", "line_no", "user_id", "item_id", "rating", "ts"]


def _finish(parsed: DataFrame, columns: list[str], strict: bool, out_path: str | None,
            quarantine_path: str | None, name: str, write_rows: bool = False) -> DataFrame:
    """Write the quarantine (and, if asked, the good rows) and return the good rows."""
    spark = parsed.sparkSession
    base = None
    if not strict:
        if quarantine_path is None:
            base = run_folder(spark, name)
            quarantine_path = f"{base}/quarantine"
        raw_text.bad_lines(parsed).write.mode("errorifexists").parquet(quarantine_path)
    good = raw_text.select_good(parsed, columns, strict)
    if out_path is None and write_rows:
        out_path = f"{base or run_folder(spark, name)}/rows"
    if out_path:
        good.write.mode("errorifexists").parquet(out_path)
        return spark.read.parquet(out_path)
    return good


def ingest_ratings_text(spark: SparkSession, folder: str, strict: bool = False,
                        out_path: str | None = None, quarantine_path: str | None = None,
                        lines: DataFrame | None = None) -> DataFrame:
    """Tab-separated rating files (user, item, rating, epoch seconds) to typed rows."""
    lines = lines if lines is not None else tables.raw_lines(spark, folder)
    parsed = raw_text.parse_ratings(lines.where(ends_with("/u.data")), "\t")
    return _finish(parsed, RATING_ROW, strict, out_path, quarantine_path, "ingest-ratings-text", True)


def ingest_ratings_csv(spark: SparkSession, folder: str, strict: bool = False,
                       out_path: str | None = None, quarantine_path: str | None = None,
                       lines: DataFrame | None = None) -> DataFrame:
    """A folder of comma-separated rating files, each with a header, to typed rows."""
    lines = lines if lines is not None else tables.raw_lines(spark, folder)
    parsed = raw_text.parse_ratings(lines.where(is_ratings_csv()), ",", raw_text.RATINGS_CSV_HEADER)
    return _finish(parsed, RATING_ROW, strict, out_path, quarantine_path, "ingest-ratings-csv", True)


def ingest_users(spark: SparkSession, folder: str, strict: bool = False,
                 out_path: str | None = None, quarantine_path: str | None = None,
                 lines: DataFrame | None = None) -> DataFrame:
    """Pipe-separated profile lines to typed profiles."""
    lines = lines if lines is not None else tables.raw_lines(spark, folder)
    parsed = raw_text.parse_users(lines.where(ends_with("/u.user")))
    return _finish(parsed, ["source", "line_no", "user_id", "age", "sex", "occupation", "zip"],
                   strict, out_path, quarantine_path, "ingest-users")


def ingest_genres(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    """The genre dictionary file to (genre_idx, genre); any bad line or clash fails the job."""
    lines = lines if lines is not None else tables.raw_lines(spark, folder)
    parsed = raw_text.parse_genres(lines.where(ends_with("/u.genre")))
    return raw_text.one_name_each(raw_text.select_good(parsed, ["genre_idx", "genre"], strict=True))


def ingest_items_pipe(spark: SparkSession, folder: str, strict: bool = False,
                      out_path: str | None = None, quarantine_path: str | None = None,
                      lines: DataFrame | None = None) -> DataFrame:
    """Pipe-separated catalogue lines to id, title and decoded genre names."""
    lines = lines if lines is not None else tables.raw_lines(spark, folder)
    names = genre_names(spark, folder)
    parsed = raw_text.parse_items_pipe(lines.where(ends_with("/u.item")), list(names))
    from reelcast.functions.genres import genre_map_literal
    gmap = genre_map_literal(names)
    parsed = parsed.withColumn("genres", F.transform("flag_positions", lambda p: F.try_element_at(gmap, p)))
    return _finish(parsed, ["source", "line_no", "item_id", "title", "genres"], strict, out_path,
                   quarantine_path, "ingest-items-pipe")


def ingest_items_csv(spark: SparkSession, folder: str, strict: bool = False,
                     out_path: str | None = None, quarantine_path: str | None = None,
                     lines: DataFrame | None = None) -> DataFrame:
    """A quoted comma-separated catalogue file to id and whole title."""
    lines = lines if lines is not None else tables.raw_lines(spark, folder)
    parsed = raw_text.parse_items_csv(lines.where(ends_with("/movies.csv")))
    return _finish(parsed, ["source", "line_no", "item_id", "title"], strict, out_path, quarantine_path,
                   "ingest-items-csv")


def raw_line_audit(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    """Good, bad, empty and header lines of every raw input file.

    One pass over the lines: the file type picks which line check applies,
    and one aggregation per source counts the outcomes.
    """
    lines = lines if lines is not None else tables.raw_lines(spark, folder)
    kinds = [
        (ends_with("/u.data"), raw_text.ratings_check("\t")),
        (is_ratings_csv(), raw_text.ratings_check(",", raw_text.RATINGS_CSV_HEADER)),
        (ends_with("/u.user"), raw_text.users_check()),
        (ends_with("/u.genre"), raw_text.genres_check()),
        (ends_with("/movies.csv"), raw_text.items_csv_check()),
        (ends_with("/u.item"), raw_text.items_pipe_check()),
    ]
    text = raw_text.stripped()
    status = F.when(text == "", F.lit("skip")).otherwise(F.lit("bad"))
    for condition, check in reversed(kinds):
        status = F.when(condition, check.status).otherwise(status)
    header = text.isin(raw_text.RATINGS_CSV_HEADER, raw_text.MOVIES_CSV_HEADER)
    classified = lines.select("source", status.alias("status"), (text == "").alias("_empty"),
                              header.alias("_header"))
    return classified.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_empty"), 1)).alias("n_empty"),
        F.count(F.when((F.col("status") == "skip") & F.col("_header"), 1)).alias("n_header"),
        F.count(F.when(F.col("status") == "good", 1)).alias("n_good"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("n_bad"))


# Reference SQL.  Lines are stripped of outer spaces and carriage returns first.
_STRIPPED = """
WITH l AS (SELECT source, line_no, line,
                  regexp_replace(line, '^[ \\r]+|[ \\r]+$', '', 'g') AS t FROM raw_lines)
"""
_UINT = "(regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"
_RATING = "regexp_full_match({x}, '[0-9]+(\\.[0-9]+)?')"


def _ratings_sql(where: str, sep: str, header: str | None) -> str:
    f = [f"f[{i}]" for i in range(1, 5)]
    skip = "t = ''" + (f" OR t = '{header}'" if header else "")
    good = " AND ".join([f"len(f) = 4", _UINT.format(x=f[0]), _UINT.format(x=f[1]),
                         _RATING.format(x=f[2]), _UINT.format(x=f[3]),
                         f"TRY_CAST({f[3]} AS BIGINT) < 253402300800"])
    return _STRIPPED + f""",
p AS (SELECT *, string_split(t, '{sep}') AS f FROM l WHERE {where})
SELECT source, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS DOUBLE) AS rating, to_timestamp(CAST(f[4] AS BIGINT)) AS ts
FROM p WHERE NOT ({skip}) AND {good}
"""


INGEST_RATINGS_TEXT_SQL = _ratings_sql("source LIKE '%/u.data'", "\t", None)
INGEST_RATINGS_CSV_SQL = _ratings_sql("source LIKE '%/ratings/%' AND source LIKE '%.csv'", ",",
                                      raw_text.RATINGS_CSV_HEADER)

INGEST_USERS_SQL = _STRIPPED + """,
p AS (SELECT *, string_split(t, '|') AS f FROM l WHERE source LIKE '%/u.user')
SELECT source, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS INTEGER) AS age,
       f[3] AS sex, f[4] AS occupation, f[5] AS zip
FROM p WHERE t <> '' AND len(f) = 5 AND """ + _UINT.format(x="f[1]") + """
  AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
"""

INGEST_GENRES_SQL = _STRIPPED + """,
p AS (SELECT *, string_split(t, '|') AS f FROM l WHERE source LIKE '%/u.genre')
SELECT DISTINCT CAST(f[2] AS INTEGER) AS genre_idx, f[1] AS genre
FROM p WHERE t <> '' AND len(f) = 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+')
"""

# A quoted field with doubled quotes inside, or an unquoted one without commas; three to a line.
_CSV3 = "^" + ",".join([r'(?:"((?:[^"]|"")*)"|([^",][^,]*)?)'] * 3) + "$"
INGEST_ITEMS_CSV_SQL = _STRIPPED + f""",
p AS (SELECT *, regexp_full_match(t, '{_CSV3}') AS ok,
             regexp_extract(t, '{_CSV3}', 1) AS q1, regexp_extract(t, '{_CSV3}', 2) AS u1,
             regexp_extract(t, '{_CSV3}', 3) AS q2, regexp_extract(t, '{_CSV3}', 4) AS u2
      FROM l WHERE source LIKE '%/movies.csv'),
v AS (SELECT *, CASE WHEN u1 <> '' THEN u1 ELSE replace(q1, '""', '"') END AS id_text,
             CASE WHEN u2 <> '' THEN u2 ELSE replace(q2, '""', '"') END AS title
      FROM p WHERE ok AND t <> '' AND t <> '{raw_text.MOVIES_CSV_HEADER}')
SELECT source, line_no, CAST(id_text AS BIGINT) AS item_id, title FROM v
WHERE {_UINT.format(x="id_text")}
"""

INGEST_ITEMS_PIPE_SQL = _STRIPPED + """,
p AS (SELECT *, string_split(t, '|') AS f FROM l WHERE source LIKE '%/u.item'),
q AS (SELECT *, f[6:] AS flags FROM p WHERE t <> '' AND len(f) >= 5 AND """ + _UINT.format(x="f[1]") + """),
r AS (SELECT *, list_filter(list_transform(flags, lambda x, i: CASE WHEN x = '1' THEN i - 1 END),
                            lambda p: p IS NOT NULL) AS pos FROM q
      WHERE len(list_filter(flags, lambda x: x NOT IN ('0', '1'))) = 0),
e AS (SELECT source, line_no, unnest(pos) AS p FROM r),
unknown AS (SELECT DISTINCT source, line_no FROM e WHERE p NOT IN (SELECT genre_idx FROM genres)),
names AS (SELECT e.source, e.line_no, list(g.genre ORDER BY g.genre_idx) AS genres
          FROM e JOIN genres g ON g.genre_idx = e.p GROUP BY 1, 2)
SELECT r.source, r.line_no, CAST(r.f[1] AS BIGINT) AS item_id, r.f[2] AS title,
       coalesce(n.genres, []::VARCHAR[]) AS genres
FROM r LEFT JOIN names n USING (source, line_no)
WHERE NOT EXISTS (SELECT 1 FROM unknown u WHERE u.source = r.source AND u.line_no = r.line_no)
"""


def _audit_sql() -> str:
    tab, pipe, comma = "string_split(t, chr(9))", "string_split(t, '|')", "string_split(t, ',')"

    def rating_good(f: str) -> str:
        return (f"(len({f}) = 4 AND {_UINT.format(x=f + '[1]')} AND {_UINT.format(x=f + '[2]')} "
                f"AND {_RATING.format(x=f + '[3]')} AND {_UINT.format(x=f + '[4]')} "
                f"AND TRY_CAST({f}[4] AS BIGINT) < 253402300800)")

    csv_id = (f"CASE WHEN regexp_extract(t, '{_CSV3}', 2) <> '' THEN regexp_extract(t, '{_CSV3}', 2) "
              f"ELSE replace(regexp_extract(t, '{_CSV3}', 1), '\"\"', '\"') END")
    item_good = (f"(len({pipe}) >= 5 AND {_UINT.format(x=pipe + '[1]')} AND "
                 f"len(list_filter(({pipe})[6:], lambda x: x NOT IN ('0', '1'))) = 0 AND "
                 f"len(list_filter(list_transform(({pipe})[6:], lambda x, i: CASE WHEN x = '1' AND i > "
                 f"{raw_text.CATALOG_FLAG_COUNT} THEN 1 END), lambda p: p IS NOT NULL)) = 0)")
    header_r, header_m = raw_text.RATINGS_CSV_HEADER, raw_text.MOVIES_CSV_HEADER
    return _STRIPPED + f""",
c AS (SELECT source, t,
  CASE
    WHEN source LIKE '%/u.data' THEN
      CASE WHEN t = '' THEN 'skip' WHEN {rating_good(tab)} THEN 'good' ELSE 'bad' END
    WHEN source LIKE '%/ratings/%' AND source LIKE '%.csv' THEN
      CASE WHEN t = '' OR t = '{header_r}' THEN 'skip' WHEN {rating_good(comma)} THEN 'good' ELSE 'bad' END
    WHEN source LIKE '%/u.user' THEN
      CASE WHEN t = '' THEN 'skip'
           WHEN len({pipe}) = 5 AND {_UINT.format(x=pipe + '[1]')}
                AND regexp_full_match(({pipe})[2], '[0-9]+') AND TRY_CAST(({pipe})[2] AS INTEGER) IS NOT NULL
           THEN 'good' ELSE 'bad' END
    WHEN source LIKE '%/u.genre' THEN
      CASE WHEN t = '' THEN 'skip'
           WHEN len({pipe}) = 2 AND ({pipe})[1] <> '' AND regexp_full_match(({pipe})[2], '[0-9]+')
                AND TRY_CAST(({pipe})[2] AS INTEGER) IS NOT NULL THEN 'good' ELSE 'bad' END
    WHEN source LIKE '%/movies.csv' THEN
      CASE WHEN t = '' OR t = '{header_m}' THEN 'skip'
           WHEN regexp_full_match(t, '{_CSV3}') AND {_UINT.format(x=csv_id)} THEN 'good' ELSE 'bad' END
    WHEN source LIKE '%/u.item' THEN
      CASE WHEN t = '' THEN 'skip' WHEN {item_good} THEN 'good' ELSE 'bad' END
    ELSE CASE WHEN t = '' THEN 'skip' ELSE 'bad' END
  END AS status FROM l)
SELECT source, count(*) AS n_lines, count(*) FILTER (WHERE t = '') AS n_empty,
       count(*) FILTER (WHERE status = 'skip' AND t IN ('{header_r}', '{header_m}')) AS n_header,
       count(*) FILTER (WHERE status = 'good') AS n_good, count(*) FILTER (WHERE status = 'bad') AS n_bad
FROM c GROUP BY source
"""


RAW_LINE_AUDIT_SQL = _audit_sql()
