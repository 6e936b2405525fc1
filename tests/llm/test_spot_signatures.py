import itertools
import re

from pyspark.sql import functions as F

from reelcast.llm import spot_signatures
from tests.llm.conftest import make_documents


def plain_spots(text):
    """Chains as tuples of words instead of hashes."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = set(spot_signatures.ANCHORS)
    found = {(w, *[x for x in words[i + 1:] if x not in anchors][:3])
             for i, w in enumerate(words) if w in anchors}
    return found or {tuple(words[i:i + 4]) for i in range(len(words))}


def plain_likeness(a, b):
    a, b = plain_spots(a), plain_spots(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_matches_plain_python(spark, small_documents):
    texts = list(small_documents.values())[:60]
    rows = [(a, b) for a, b in itertools.pairwise(texts)] + [(t, (t or "")[:len(t or "") // 2]) for t in texts]
    rows += [("the " * 40 + "cat sat down", "the cat sat down"), ("of cats the", "of cats the"),
             ("", None), ("", "of the"), ("no anchors whatsoever", "no anchors whatsoever"), ("!?", "")]
    table = spark.createDataFrame(rows, "a string, b string")
    found = table.select("a", "b", spot_signatures.likeness(*[spot_signatures.spots(F.col(c)) for c in "ab"]).alias("x"))
    for r in found.collect():
        assert abs(r["x"] - plain_likeness(r["a"], r["b"])) < 1e-9


def test_near_duplicates_match_all_pairs(spark, small_documents):
    base = [t for t in small_documents.values() if t and len(t) > 600][:25]
    texts = base + base[:3] + [t[:-40] for t in base[:10]] + [t[:len(t) * 7 // 10] for t in base[:10]] + ["", None]
    members, pairs = spot_signatures.near_duplicates(make_documents(spark, texts))
    classes = {r["key"]: r["class_id"] for r in members.collect()}
    assert len(classes) == len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert (classes[a] == classes[b]) == (plain_spots(texts[a]) == plain_spots(texts[b]))
    heads = sorted(set(classes.values()))
    want = {(a, b) for a, b in itertools.combinations(heads, 2) if plain_likeness(texts[a], texts[b]) >= 0.8}
    found = {(r["a"], r["b"]): r["likeness"] for r in pairs.collect()}
    assert set(found) == want and want


def test_odd_rows_and_empty_table(odd_documents):
    members, pairs = spot_signatures.near_duplicates(odd_documents)
    assert members.count() == odd_documents.count() and pairs.count() == 0
    members, pairs = spot_signatures.near_duplicates(odd_documents.where("false"))
    assert members.count() == pairs.count() == 0
