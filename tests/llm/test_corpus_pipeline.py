"""The corpus pipeline, stage by stage, on rows made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelcast.llm import source_mixing
from tests.llm.conftest import make_documents

FILTERS = corpus_pipeline.STAGES[:-1]
#: Columns named like those that the stages use themselves.
CLASHES = ("score", "lang_pred", "chosen_id", "copy_key", "n_lines", "n_dropped", "copies", "tokens", "text_")


def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.mark.parametrize("name, stage", FILTERS)
def test_filters_keep_all_columns_and_their_values(spark, odd_documents, name, stage):
    docs = odd_documents.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHES])
    found = stage(spark, docs, "")
    assert found.schema.simpleString() == docs.schema.simpleString()
    assert all(r[c] == f"own {c}" for r in found.collect() for c in CLASHES)
    assert stage(spark, docs.where("false"), "").count() == 0


def test_language_rejects_only_texts_without_letters(spark):
    docs = make_documents(spark, ["the cat and the dog", "a bird sang in the tree"] * 5 + [None, "", "12 34 ..."])
    kept = corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.when(F.col("doc_id") > 0, F.col("lang"))), "")
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == dict.fromkeys(range(10), "en")


def test_shared_lines_stay_in_the_last_document(spark):
    notice = "All rights reserved by the owners."
    docs = make_documents(spark, [f"{notice}\nown line {i}" for i in range(4)])
    found = corpus_pipeline.remove_shared_lines(spark, docs, "")
    assert texts(found) == {i: f"own line {i}" for i in range(3)} | {3: f"{notice}\nown line 3"}
    assert all(r["n_chars"] == len(r["text"]) for r in found.collect())


def test_one_document_of_each_group_stays(spark):
    docs = make_documents(spark, ["a b c d e f", "quite another text it is", "A b c  d e f", "a b c d e f"])
    assert sorted(texts(corpus_pipeline.remove_near_duplicates(spark, docs, ""))) == [0, 1]


def test_mixture_takes_whole_documents_within_the_budget(spark):
    docs = make_documents(spark, [f"text number {i} of many words" for i in range(600)])
    kept = corpus_pipeline.mix_sources(spark, docs, "")
    n = kept.count()
    assert kept.select("doc_id").distinct().count() == n
    assert 0.75 * 600 <= n <= 0.8 * 600


def test_mixture_repeats_documents_of_small_sources(spark):
    docs = make_documents(spark, [f"text number {i} of many words" for i in range(1_000)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 20, "small").otherwise("large"))
    docs = docs.union(docs.where("doc_id = 0"))  # a repeated row is a document of its own
    kept = corpus_pipeline.mix_sources(spark, docs, "")
    counts = {r["doc_id"]: r["count"] for r in kept.groupBy("doc_id").count().collect()}
    assert [counts[i] for i in range(20)] == [8] + [4] * 19
    assert 0.79 * 1_001 <= sum(counts.values()) <= 0.8 * 1_001


def test_all_stages_follow_each_other(spark, small_folder):
    pieces = corpus_pipeline.run(spark, small_folder).select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    rows = pieces.collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], r["length"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for (_, whole), parts in by_document.items():
        # Each copy of a document is packed whole, so every token comes equally often.
        copies = sum(start == 0 for start, _ in parts)
        edges = Counter()
        for start, length in parts:
            edges[start] += 1
            edges[start + length] -= 1
        assert {edge: n for edge, n in edges.items() if n} == {0: copies, whole: -copies}
        assert 1 <= copies <= source_mixing.MAX_EPOCHS
    for parts in by_sequence.values():
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
    assert 50 < len(by_document) < 200
    assert max(sum(n for _, n in p) for p in by_sequence.values()) <= 2048
