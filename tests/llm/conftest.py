import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long, length string, `_kinds` int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source) rows, with extra columns whose names the operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, l, s, len(t or ""), "x", 1) for i, t, l, s in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null ids and columns, empty and long texts, and rows that repeat. The words are made up for the tests."""
    rows = [(1, "the  quick\n brown fox, it's here ", "en", "a"), (2, None, None, None), (3, "", "en", "a"),
            (4, "été où Straße ΟΔΟΣ 日本 <|endoftext|>", "fr", None), (5, "lorem ipsum dolor " * 2000, "la", "b"),
            (6, "same text twice here", "en", "b"), (6, "same text twice here", "en", "b"), (None, "no id at all", "en", "b"),
            (None, "another without id", None, "a")]
    return make_docs(rows).repartition(3, F.col("text"))


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
