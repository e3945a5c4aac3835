import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, blanks, repeats, a long text, and columns with names the operators use."""
    texts = [(1, "The cat sat on the mat and looked at the old dog"), (2, None), (3, ""), (4, " \t\n"), (5, "word " * 20_000),
             (1, "The cat sat on the mat and looked at the old dog"), (None, "no id here"), (7, "É été ΑΒΓ 漢字 <|endoftext|> ▁▁ x")]
    rows = [(i, t, "en", "s", 0, 1.5, "x", 9) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, term string, row long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
