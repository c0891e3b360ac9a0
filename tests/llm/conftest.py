import pytest

#: Made up for the tests: a null and an empty text, signs without letters, other scripts, copies, a repeated row.
ODD_TEXTS = [(1, None), (2, ""), (3, "!!! 12 345"), (4, "Grüße, naïve  señor  \n\t x"), (5, "the cat sat on the mat"),
             (6, "the cat sat on the mat"), (6, "the cat sat on the mat"), (None, "a row without an id"), (7, "ab " * 30_000), (8, "日本語 <|endoftext|> 😀")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with a column whose name operators might use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in ODD_TEXTS], "doc_id long, text string, count string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
