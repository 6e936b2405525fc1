import re
from collections import Counter

from pyspark.sql import functions as F

from reelcast.llm import host_rules, jobs
from tests.llm.conftest import make_documents


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_figures_match_plain_python(spark, small_folder, small_documents):
    rows = jobs.judged_documents(spark, small_folder).collect()
    assert len(rows) == len(small_documents)
    for r in rows:
        want = expected(small_documents[r["doc_id"]])
        assert tuple(r[c] for c in host_rules.FIGURES) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r["kept"] <= (not r["base_failed"])


def test_odd_rows(odd_documents):
    rows = host_rules.judge(odd_documents).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_documents.select("doc_id", "text").collect()}
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert tuple(r[c] for c in host_rules.FIGURES) == expected(texts[r["doc_id"]])


def test_overlapping_and_touching_repeats(spark):
    texts = ["a " * 12, "a b c d e a b c d e", "a b c d e x a b c d e f a b c d e f", "l one\nl one\n\nl two"]
    rows = host_rules.judge(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in host_rules.FIGURES) for r in rows] == [expected(t) for t in texts]


def test_a_failing_host_loses_all_and_a_small_one_is_spared(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = ([(i, "short", "bad") for i in range(95)] + [(i, good, "bad") for i in range(95, 100)]
            + [(i, good, f"good{i % 5}") for i in range(100, 400)]
            + [(i, "short" if i % 20 == 0 else good, "mixed") for i in range(400, 500)]
            + [(500, good, None), (501, "short", None), (502, "short", "tiny"), (503, good, "tiny")])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = host_rules.judge(docs)
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert not kept & set(range(100))
    assert set(range(100, 400)) <= kept
    assert {500, 503} <= kept and not kept & {501, 502}


def test_empty_table(spark, odd_documents):
    assert host_rules.judge(odd_documents.where(F.lit(False))).count() == 0
