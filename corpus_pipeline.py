"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns a table that is written before the next stage reads
it: language identification, removal of shared lines, SimHash near-duplicate
removal, mixing of sources to target weights, and packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm import jobs, language, packing, popcount_simhash, repeated_lines, source_mixing
from reelcast.llm.shared import unused, written

#: Documents whose best language is less probable than this are rejected.
LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, which ``lang`` now names; text in none is rejected."""
    score, = unused(docs, "score")
    named = language.predict(docs, language.train_on_documents(docs), into=("lang", score))
    known = (F.col("lang") != language.UNKNOWN) & (F.col(score) >= LEAST_SCORE)
    return named.where(known).select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that at least three of them hold."""
    cleaned = repeated_lines.drop_repeated_lines(docs, into=unused(docs, "n_lines", "n_dropped"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return popcount_simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of a balanced mixture, each as often as the mixture repeats it."""
    row, copies = unused(docs, "row", "copies")
    # Ids may repeat, so rows are numbered; the numbers are drawn as the table is written.
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    mixed = source_mixing.mix(numbered, jobs.mixture_levels(), key=row).where("copies > 0")
    chosen = mixed.select(row, F.col("copies").cast("int").alias(copies))
    repeated = numbered.join(chosen, row).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' token ids with their places in the training sequences."""
    return packing.pack(docs, jobs.vocabulary_path())


STAGES = [
    ("language", identify_language),
    ("shared lines", remove_shared_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
