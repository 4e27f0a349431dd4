import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "key string, row string, size int, kept string, root long, number int")


@pytest.fixture()
def make_docs(spark):
    """Rows (doc_id, text, lang, source) as documents, with extra columns whose names
    clash with those that operators use."""
    def make(rows):
        return spark.createDataFrame([(*r, len(r[1] or ""), "k", "r", 7, "no", 1, 2) for r in rows], SCHEMA)
    return make


@pytest.fixture()
def odd_docs(make_docs):
    """Nulls in every column, empty, blank and very long texts, ties and repeated rows."""
    return make_docs(ODD)


ODD = [
    (1, "the same text here", "en", "a"), (2, "The SAME text here", "en", "b"),
    (3, None, "en", "a"), (4, "", None, None), (5, "  \n\t ", "de", "a"),
    (None, "a text without an id", "en", "a"), (None, None, None, None),
    (6, "word " * 40_000, "en", "b"), (7, "ÄÖÜ äöü ß 漢字 😀", "de", None),
    (8, "twice the row", "en", "a"), (8, "twice the row", "en", "a"), (8, "same id, other text", "en", "a"),
]
