"""Documents with odd rows, and the real small table, for the text operators."""

import pytest

from tests.conftest import folder_for

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int, print double, spans int"


def make_documents(spark, texts, first=0):
    """Rows made up for the tests, with extra columns named like the operators' own."""
    rows = [(first + i, text, "en", f"src{i % 3}", len(text or ""), "k", i, 0.5, None)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


LONG = " ".join(f"word{i % 4001} of the é{i % 77}" for i in range(30_000))
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c", "a b c", LONG, " x y", "\U0001d4b3 math \U0001f600 of it", "#*$%&|<>"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    docs = make_documents(spark, ODD_TEXTS)
    # The last row comes twice, and one row has nothing but nulls.
    nothing = spark.createDataFrame([(None,) * 9], SCHEMA)
    return docs.union(docs.where("doc_id = 9")).union(nothing).repartition(3).cache()


@pytest.fixture(scope="session")
def small_folder():
    return folder_for("sf0.001")


@pytest.fixture(scope="session")
def small_documents(spark, small_folder):
    return {r["doc_id"]: r["text"] for r in
            spark.read.parquet(f"{small_folder}/documents.parquet").select("doc_id", "text").collect()}
