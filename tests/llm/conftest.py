import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts, with columns whose names the operators might use themselves."""

    def make(texts, first=1):
        rows = [(first + i, t, None, "s", None, "own", 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA + ", id string, digest int")

    return make


#: Null, empty, blank, one word, other scripts, odd white space, and a copy of a row.
ODD_TEXTS = [None, "", " \n\t ", "word", "ÀÉ ñandú\u00a0x\u3000y\u2028z", "漢字 かな", "\x00\x1f a\x85b", "a" * 70_000, "one two three", "one two three"]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
