import pytest

#: Made-up texts: nothing, white space, one word, repeats, a very long text and one very long word.
ODD_TEXTS = [None, "", " \n\t", "word", "one two", "same line here\nsame line here\n", "a b c d e " * 4000, "é" * 60000]


@pytest.fixture
def odd_docs(spark):
    """Odd texts, each twice, one row repeated, nulls in every column, and columns that clash with results."""
    rows = [(i, t, "en", None if i % 3 else "s", len(t or ""), "x", 1) for i, t in enumerate(ODD_TEXTS * 2)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int"
    return spark.createDataFrame([*rows, rows[4], (None, "no id at all", None, None, None, None, None)], schema)
