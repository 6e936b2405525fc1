import random

from reelcast.llm import periodic_runs
from tests.llm.conftest import make_documents


def plain_runs(words, least=12):
    """All runs, by trying every period at every place."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    runs.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def looped_words(rng):
    words = [b"w%d" % rng.randrange(rng.choice([1, 2, 4, 50])) for _ in range(rng.randrange(90))]
    if words and rng.random() < 0.7:
        start = rng.randrange(len(words))
        period = 1 + rng.randrange(max(1, (len(words) - start) // 2))
        for i in range(start, len(words)):
            words[i] = words[start + (i - start) % period]
        words[rng.randrange(len(words))] = b"other"
    return words


def test_matches_all_periods():
    rng = random.Random(8)
    for _ in range(1500):
        words, least = looped_words(rng), rng.choice([12, 12, 5, 2])
        assert periodic_runs.text_runs(words, least) == plain_runs(words, least)


def test_grammar_gives_the_text_back():
    rng = random.Random(9)
    for _ in range(200):
        ids = [rng.randrange(rng.choice([1, 3, 9])) for _ in range(rng.randrange(1, 80))]
        rules, rest = periodic_runs.re_pair(ids)

        def expand(symbol):
            return [symbol] if symbol >= 0 else [i for s in rules[-symbol - 1] for i in expand(s)]

        assert [i for s in rest for i in expand(s)] == ids
        pairs = [(a, b) for a, b in zip(rest, rest[1:]) if a != b]
        assert len(pairs) == len(set(pairs))


def test_texts_are_cut_to_one_period(spark):
    rng = random.Random(10)
    texts = [b" \n".join(looped_words(rng)).decode() for _ in range(60)] + ["la " * 200_000]
    rows = periodic_runs.collapse_runs(make_documents(spark, texts).repartition(3)).collect()
    for r in rows[:]:
        words = texts[r["doc_id"]].encode().split()
        runs = plain_runs(words) if len(words) < 100 else [(0, 200_000, 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in r["runs"]] == runs
        assert r["text"] == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_odd_rows_and_empty_table(odd_documents):
    rows = periodic_runs.collapse_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r["text"] is not None and r["runs"] == [] for r in rows if r["doc_id"] != 6)
    assert periodic_runs.collapse_runs(odd_documents.where("false")).count() == 0
