import hashlib
import random
from collections import defaultdict

from reelcast.llm import conversation_trie
from reelcast.llm.double_array import DoubleArrayTrie

TURNS = "conv_id long, turn long, role string, text string, depth int, path string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    """The rows of all nodes, from lists of (role, text) by conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and m != n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved,
                  hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return rows


def made_up_conversations(rng, count, most):
    """Short chats made up for the test, many of which begin alike."""
    return {i * 3: [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "yes  please", "a b c"]))
                    for _ in range(rng.randrange(most))] for i in range(count)}


def as_table(spark, conversations):
    rows = [(c, t, role, text, 7, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def found(nodes):
    rows = [tuple(r[c] for c in COLUMNS) for r in nodes.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_matches_plain_trie(spark, monkeypatch):
    rng = random.Random(4)
    conversations = made_up_conversations(rng, 150, 6)
    turns, ids = as_table(spark, conversations)
    assert found(conversation_trie.prefix_trie(turns.repartition(4), ids)) == plain_trie(conversations)
    # Small shards cut through conversations that begin alike.
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 9)
    assert found(conversation_trie.prefix_trie(turns, ids)) == plain_trie(conversations)


def test_odd_rows_and_empty_table(spark):
    rows = [(5, None, None, None, 1, "x"), (5, 2, "user", "hi", 1, "x"), (5, 2, "user", "hi", 1, "x"),
            (8, 1, "", "", 1, "x"), (None, 1, "user", "hi", 1, "x"), (9, -4, "user", "word " * 300_000, None, None)]
    turns = spark.createDataFrame(rows, TURNS)
    want = {5: [("", ""), ("user", "hi"), ("user", "hi")], 8: [("", "")], 9: [("user", "word " * 300_000)]}
    assert found(conversation_trie.prefix_trie(turns)) == plain_trie(want)
    assert conversation_trie.prefix_trie(turns.where("false")).count() == 0


def test_double_array_holds_just_its_sequences():
    rng = random.Random(2)
    for items in (2, 5, 60):
        sequences = sorted({tuple(rng.randrange(items) for _ in range(rng.randrange(6))) for _ in range(300)})
        trie = DoubleArrayTrie(sequences)
        prefixes = {s[:i] for s in sequences for i in range(len(s) + 1)}
        places = {}
        for prefix in sorted(prefixes, key=len):
            node = places[prefix[:-1]] if prefix else 0
            places[prefix] = trie.child(node, prefix[-1]) if prefix else 0
            assert places[prefix] is not None
            for item in range(items + 1):
                assert (trie.child(places[prefix], item) is not None) == (prefix + (item,) in prefixes)
        assert len(set(places.values())) == len(prefixes) == len(trie.nodes)
        assert len(trie.check) < 3 * len(prefixes) + 3 * items
