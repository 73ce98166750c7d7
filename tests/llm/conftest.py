import pytest

LONG = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do " * 9000


@pytest.fixture
def docs(spark):
    """Made-up documents with every odd case, and columns whose names operators use themselves."""

    def make(texts, source="a"):
        rows = [(i, t, "en", source, 0, 7, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int, key string")

    return make


@pytest.fixture
def odd_texts():
    return [None, "", " \n ", "!!!", "word", "Ein süßes Wort.", "a b c d e f g", "a b c d e f g", LONG, "x" * 100_000, "<|endoftext|> end"]
