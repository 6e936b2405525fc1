import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelcast.llm import jobs, repeated_lines
from tests.llm.conftest import make_documents


def plain_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))


def cleaned(texts):
    """Lines before, lines dropped and the remaining text of each document."""
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[plain_key(line)].add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(k := plain_key(line)) < 20 or len(holders[k]) < 3 or doc == max(holders[k])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_plain_python(spark, small_folder, small_documents):
    rows = jobs.documents_without_shared_lines(spark, small_folder).collect()
    want = cleaned(small_documents)
    assert len(rows) == len(want) and sum(w[1] for w in want.values())
    for r in rows:
        n_lines, n_dropped, text = want[r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"]) == (n_lines, n_dropped)
        assert r["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_lines_stay_in_the_last_document_only(spark):
    shared, pair = "A line that many documents share", "A line that just two documents hold"
    accents = "é" * 19  # 19 characters, 38 bytes
    texts = [f"{shared}\nown {i}\n \t{shared.upper()}\r\n{accents}\nshort" + (f"\n{pair}" if i < 2 else "") for i in range(6)]
    docs = make_documents(spark, texts).repartition(4)
    rows = repeated_lines.drop_repeated_lines(docs).collect()
    want = cleaned(dict(enumerate(texts)))
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in rows} == want
    assert want[5][1] == 0 and want[0][1] == 2


def test_a_full_filter_or_one_too_large_to_send_changes_nothing(spark, small_folder, monkeypatch):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    wide = repeated_lines.drop_repeated_lines(docs, min_chars=1)
    assert wide.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert repeated_lines.drop_repeated_lines(docs, min_chars=1, sent_bytes=0).exceptAll(wide).isEmpty()
    monkeypatch.setattr(repeated_lines, "_slots", lambda hashes, words: (
        np.zeros(len(hashes), dtype=np.int64), np.ones(len(hashes), dtype=np.uint64)))  # every line looks like every other
    assert repeated_lines.drop_repeated_lines(docs, min_chars=1).exceptAll(wide).isEmpty()


def test_filters_grow_with_the_lines(spark):
    def passing(count):
        """Share of once-seen lines that pass as repeats."""
        docs = spark.range(count // 100, numPartitions=8).select(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.concat(
            F.lit("a line of its own, number "), (F.col("id") * 100 + i).cast("string"))), "\n").alias("text"))
        found = repeated_lines.seen_twice(docs, repeated_lines.filter_words(docs), as_hashes=True)
        return (found.agg(F.sum(F.length("again"))).first()[0] or 0) / 8 / count

    assert passing(300_000) < 0.05 and passing(3_000_000) < 0.05


def test_odd_rows_and_empty_table(odd_documents):
    rows = repeated_lines.drop_repeated_lines(odd_documents).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert r["text"] == (texts[r["doc_id"]] or "") and r["n_dropped"] == 0 and r["key"] in ("k", None)
    assert repeated_lines.drop_repeated_lines(odd_documents.where("false")).count() == 0
