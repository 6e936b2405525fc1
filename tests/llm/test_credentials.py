import hashlib
import re

from reelcast.llm import credentials, jobs
from tests.conftest import folder_for
from tests.llm.conftest import make_documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)


def strong_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_strong_spans_match_plain_python(spark):
    folder = folder_for("sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.found_credentials(spark, folder).collect()
    assert len(rows) == len(texts)
    some = 0
    for r in rows:
        want = strong_spans(texts[r["doc_id"]])
        some += len(want)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(
            sum(k == kind for k, _, _ in want) for kind in credentials.STRONG)
        assert set(joined.split(",")) - {""} <= set(r["spans"].split(","))
    assert some


# All credentials here are made up for the tests.
ID, SECRET = "AKIA" + "ABCD2345EFGH6789", "a1B2" * 10


def spans_of(spark, texts):
    rows = credentials.scan(make_documents(spark, texts)).orderBy("doc_id").collect()
    return [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in rows]


def test_weak_spans_need_their_complements(spark):
    far = " x" * 400
    got = spans_of(spark, [
        f"\U0001f600 {SECRET}", f"é {ID} then {SECRET}", f"{ID}{far} {SECRET}", "login: marie", "login: marie password=hunter22",
        "see https://db.example.com/x", f"https://db.example.com/x {ID} {SECRET}", f"https://db.example.com/x {ID}"])
    assert got[0] == [] and got[3] == [] and got[5] == []
    assert got[1] == [("access", 2, 22), ("bare", 28, 68)]
    assert got[2] == [("access", 0, 20)]
    assert got[4] == [("login", 0, 12), ("assign", 13, 30)]
    assert [k for k, _, _ in got[6]] == ["endpoint", "access", "bare"]
    assert [k for k, _, _ in got[7]] == ["access"]


def test_scope_reaches_over_bins_but_not_too_far(spark):
    texts = [" " * start + ID + " " * gap + SECRET for start in (0, 150, 279, 290) for gap in (1, 250, 280, 281, 300, 301, 600)]
    for text, spans in zip(texts, spans_of(spark, texts)):
        apart = text.index(SECRET) - text.index(ID) - len(ID)
        assert (len(spans) == 2) == (apart <= credentials.SCOPE)


def test_bare_secrets_of_many_lengths_are_linked(spark):
    secrets = [("a1B2" * 22)[:n] for n in (24, 32, 40, 64, 88)] + ["a1B2" * 21 + "a1=="]
    got = spans_of(spark, [f"{ID} {s}" for s in secrets] + secrets + [f"client_id: {SECRET}"])
    assert got[:6] == [[("access", 0, 20), ("bare", 21, 21 + len(s))] for s in secrets]
    assert not any(got[6:])


def test_a_long_token_is_beside_the_login_behind_it(spark):
    token = "token=" + "abc.D1" * 100
    got = spans_of(spark, [f"{token} login: marie", f"{token}{' ' * 301}login: marie", f"login: marie {token}"])
    assert [[k for k, _, _ in spans] for spans in got] == [["assign", "login"], ["assign"], ["login", "assign"]]


def test_dropped_matches_still_use_up_their_text(spark):
    texts = ["token: token: abcdefgh", "PassWord = 'abc123'", "secret=ab secret=abcdef", "api_key:apikey=abcdef", "deadbeef" * 3 + "g" + "0" * 23]
    assert spans_of(spark, texts) == [strong_spans(t) for t in texts]


def test_many_spans_odd_rows_and_empty_table(spark, odd_documents):
    text = "token = abcdef1 " * 5_000
    assert spans_of(spark, [text]) == [strong_spans(text)]
    rows = credentials.scan(odd_documents).collect()
    assert len(rows) == odd_documents.count() and not any(r["spans"] for r in rows)
    assert credentials.scan(odd_documents.where("false")).count() == 0
