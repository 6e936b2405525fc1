"""Named jobs over the documents and pages tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm import (credentials, host_rules, language, packing, popcount_simhash,
                          repeated_lines, repeated_passages, site_templates, source_mixing, warc_zip)
from reelcast.llm.shared import documents, written
from reelcast.session import run_folder
from reelcast.sources.tables import table_path

#: Texts from this many characters on count as long-form in the source mixture.
LONG_FORM_CHARS = 2_000
VOCABULARY = "word_bpe_49k.json"


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Type, size and digest of every page's record, read from ZIP packages that hold all pages."""
    prefix = "urn:page:"
    records = warc_zip.page_records(spark.read.parquet(table_path(folder, "pages")), prefix=prefix)
    packages = written(warc_zip.write_packages(records, _new_folder(spark, "archives")), "packages")
    found = warc_zip.read_packages(packages, with_payload=False)

    def page(name: str) -> Column:
        return F.substring(name, len(prefix) + 1, 30).cast("long")

    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"))


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder that all executors share."""
    path = run_folder(spark, name)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(at)
    return path


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document, and whether it survives its own and its host's failures."""
    return host_rules.judge(documents(spark, folder))


def mixture_levels() -> dict[str, Column]:
    """The mixture's tree: text form, then language, then source."""
    long_form = F.length(F.coalesce("text", F.lit(""))) >= LONG_FORM_CHARS
    return {"domain": F.when(long_form, "long-form").otherwise("short-form"),
            "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a balanced training mixture repeats each document, none to four times."""
    return source_mixing.mix(documents(spark, folder), mixture_levels())


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2,048 tokens."""
    pieces = packing.pack(documents(spark, folder), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = popcount_simhash.near_duplicate_groups(documents(spark, folder))
    return groups.select(F.col("key").alias("doc_id"),
                         F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("group").alias("component_id"))


def found_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans with those that linking adds."""
    found = credentials.scan(documents(spark, folder))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strong = F.filter("spans", lambda s: s["strong"])
    counts = [count(kind) for kind in credentials.STRONG]
    return found.select("doc_id", *counts, F.sha2(joined(strong).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of every document once lines that others share are gone."""
    cleaned = repeated_lines.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document once passages of earlier documents are gone."""
    cleaned = repeated_passages.remove_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model that has not seen a quarter of them."""
    docs = documents(spark, folder)
    model = language.train_on_documents(docs)
    return language.predict(docs.select("doc_id", language.held_out().alias("held_out"), "text"),
                            model).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without its site's template."""
    texts = site_templates.extract(spark.read.parquet(table_path(folder, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
