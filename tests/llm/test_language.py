import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.llm import jobs, language
from tests.llm.conftest import make_documents


def test_held_out_accuracy(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    rows = (jobs.predicted_languages(spark, small_folder).join(docs.select("doc_id", "lang"), "doc_id")
            .where("held_out and lang is not null and lang_pred != 'und'").collect())
    assert len(rows) > 20
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_text_without_letters_is_undetermined(spark, small_folder, odd_documents):
    model = language.train(spark.read.parquet(f"{small_folder}/documents.parquet"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict(odd_documents, model).collect()}
    assert [found[i] for i in (None, 0, 1, 2, 9)] == [(language.UNKNOWN, 0.0)] * 5
    assert all(found[i][0] in model.languages for i in (3, 4, 5, 6, 7, 8))


def test_training_is_bounded_and_needs_labels(spark, odd_documents):
    docs = make_documents(spark, ["the cat and the dog"] * 40)
    assert language.train(docs).languages == ["en"]
    nothing = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert nothing.languages == []
    assert language.predict(odd_documents, nothing).where("lang_pred = 'und' and score = 0").count() == odd_documents.count()
    assert language.train(odd_documents.where("false")).languages == []


def test_long_texts_score_like_their_pieces():
    text = "Straße und Wörter " * 40_000
    whole = sum(len(b) for _, b in language.gram_buckets([text]))
    assert abs(whole - 3 * len(text)) < 100


def test_digits_and_fractions_are_no_letters(spark):
    docs = make_documents(spark, ["the cat and the dog"] * 8)
    odd = make_documents(spark, ["½ ² ①", "12_34", "\u0301", "½ a"])
    found = language.predict(odd, language.train(docs)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "en"]


def test_a_language_with_one_text_is_learned(spark):
    texts = {"en": "the cat and the dog went out with this", "de": "der Hund und die Katze gingen nicht aus"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(texts.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    assert model.languages == ["de", "en"]
    assert {r["lang"]: r["lang_pred"] for r in language.predict(docs, model).collect()} == {"en": "en", "de": "de"}


def test_batches_score_like_plain_bayes(spark, small_documents):
    texts = [t for t in small_documents.values() if t][:30] + ["", "a", "12", "Ünïcode😀 x" * 3]
    rng = np.random.default_rng(1)
    model = language.LanguageModel(["a", "b", "c"], np.log(rng.dirichlet(np.ones(language.BUCKETS), 3).T))

    def grams(text):
        clean = " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split(" "))
        while "  " in clean:
            clean = clean.replace("  ", " ")
        clean = f" {clean.strip()} "
        return [clean[i:i + n] for n in language.ORDERS for i in range(len(clean) - n + 1)]

    def bucket(gram):
        mixed = len(gram)
        for c, factor in zip(gram, language._FACTORS.tolist()):
            mixed = (mixed ^ ord(c)) * factor % 2 ** 32
            mixed ^= mixed >> 15
        return mixed % language.BUCKETS

    names, chances = language._predicted(texts, model)
    for text, name, chance in zip(texts, names, chances):
        if any(map(str.isalpha, text)):
            total = model.log_probability[[bucket(g) for g in grams(text)]].sum(axis=0)
            want = np.exp(total - total.max())
            assert name == model.languages[want.argmax()] and chance == pytest.approx(want.max() / want.sum(), rel=1e-6)
        else:
            assert (name, chance) == ("und", 0)
