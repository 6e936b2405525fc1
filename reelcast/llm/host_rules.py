"""Quality rules for documents and for the hosts they come from.

A document fails by its own figures when it is very short or mostly repeats
itself.  Failures are then counted per host.  A host's failure rate is shrunk
towards that of all hosts by a beta prior fitted to their rates, so that a small
host is not condemned for one bad page, and hosts that mostly fail lose all their
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.shared import bind, written

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: Hosts whose shrunk failure rate is above this are dropped.
MAX_HOST_RATE = 0.5
_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
                          lambda _, i: F.xxhash64(F.slice(words, i + 1, WINDOW)))

    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(by_hash, lambda s: F.filter(s, lambda x, i: (
            (F.get(s, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, i + 1)["h"].eqNullSafe(x["h"])))))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        steps = bind(starts, lambda p: F.transform(p, lambda x, i: F.least(
            F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return bind(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(F.lit(0)))


def figures(text: Column) -> Column:
    """The figures of a text as a struct; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACE, "") != "")

    def of(words: Column) -> Column:
        values = (F.size(words), F.length(F.translate(text, _SPACE, "")),
                  F.length(text) - F.length(F.translate(text, _SYMBOLS, "")),
                  bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))), repeated_words(words))
        return F.struct(*[v.cast("long").alias(n) for n, v in zip(FIGURES, values)])

    return bind(words_of(text), of)


def fails() -> Column:
    """Whether a row with the figures fails by itself."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host`` and ``rate``, the shrunk failure rate, from rows with ``host`` and ``base_failed``.

    The prior's mean and strength come from the hosts' own rates by the method of
    moments.  With fewer than two hosts, or rates that do not differ, the prior
    weighs as much as all documents of an average host.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    row = hosts.agg(F.sum("failed"), F.sum("n"), F.var_samp(rate), F.avg(1 / F.col("n")), F.avg("n")).first()
    failed, total, spread, inverse, size = (float(x or 0) for x in row)
    mean = min(max(failed / total if total else 0.0, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean)
    # The spread of rates is that of the hosts' true rates plus what small hosts show by chance.
    between = (spread - noise * inverse) / (1 - inverse) if inverse < 1 else 0.0
    strength = max(noise / between - 1, 1.0) if between > 0 else max(size, 1.0)
    return hosts.select("host", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("rate"))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
          max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``key``, the figures, ``base_failed`` and ``kept`` for every row.

    A row is kept when neither it nor its host fails.  Rows with a null host are
    judged by themselves alone.  Repeated rows count as often as they occur.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), figures(F.col(text)).alias("f"))
    judged = written(rows.select("key", "host", "f.*").withColumn("base_failed", fails()), "judged-documents")
    bad = host_rates(judged.where("host is not null")).where(F.col("rate") > max_host_rate)
    bad = written(bad.select("host", F.lit(True).alias("bad_host")), "failing-hosts")
    return judged.join(bad, "host", "left").select(
        F.col("key").alias(key), *FIGURES, "base_failed",
        (~F.col("base_failed") & F.col("bad_host").isNull()).alias("kept"))
