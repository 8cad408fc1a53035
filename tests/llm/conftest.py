import pytest
from pyspark.sql import types as T

DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("score", T.StringType()),  # a further column whose name operators use themselves
])


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def make(rows):
        return spark.createDataFrame([(*row, None, None)[:4] + ("own",) for row in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, without letters, one word, repeated, very long, other scripts."""
    return [None, "", " \n\t ", "12 34", "one", "same words here", "same words here", "long text " * 30_000, "wort mit\x1cfremdem \x85 raum", "x" * 50_000, "ΑΣ ς É é <|endoftext|> a  b ", "\n\n a\n"]
