import itertools
import random
import re

import xxhash

from reelcast.llm import jobs, popcount_simhash
from reelcast.llm.components import connected_components
from tests.llm.conftest import make_documents


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable key by comparing all fingerprints with each other."""
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {k: find(k) for k in prints}


def test_groups_match_all_pairs(spark, small_folder, small_documents):
    rows = jobs.simhash_groups(spark, small_folder).collect()
    prints = {k: plain_simhash(t) for k, t in small_documents.items()}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(prints)


def test_links_connect_just_what_is_two_bits_apart(spark):
    draw = random.Random(5)
    prints = []
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):  # a chain of steps of up to three bits
            prints.append(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    prints += [0, 1, 3, 7 << 61, (1 << 64) - 1, (1 << 64) - 2]
    prints = dict(enumerate(dict.fromkeys(prints)))
    signed = {k: v - (1 << 64) if v >> 63 else v for k, v in prints.items()}
    table = spark.createDataFrame([(v,) for v in signed.values()], "print long")
    found = popcount_simhash.links(table).collect()
    assert found and all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= 2 for r in found)
    parts = {r["node"]: r["component"] for r in connected_components(popcount_simhash.links(table)).collect()}
    want = plain_groups(prints)
    for a, b in itertools.combinations(prints, 2):
        same = parts.get(signed[a], signed[a]) == parts.get(signed[b], signed[b])
        assert same == (want[a] == want[b])


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1_000, i) for i in range(1_001, 1_300)] + [(1_000, 1_000), (None, 5), (1_001, 1_000)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, **{i: 1_000 for i in range(1_000, 1_300)}}


def test_odd_rows_and_empty_table(odd_documents):
    rows = popcount_simhash.near_duplicate_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    groups = {r["key"]: r["group"] for r in rows}
    assert groups[0] == groups[1] == groups[2] == groups[None] == 0
    assert groups[4] == groups[5] == 4
    kept = popcount_simhash.keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [0, 3, 4, 6, 7, 8, 9, 9]
    assert popcount_simhash.near_duplicate_groups(odd_documents.where("false")).count() == 0


def test_a_large_group_of_copies(spark):
    docs = make_documents(spark, ["the same words in every copy"] * 500 + ["quite another text here now"])
    groups = popcount_simhash.near_duplicate_groups(docs).groupBy("group").count().collect()
    assert {r["group"]: r["count"] for r in groups} == {0: 500, 500: 1}
