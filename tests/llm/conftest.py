import os

import pytest

BLANKS = r"[^\x20\x09-\x0D]+"


def fold(text):
    """A text with A-Z as a-z; a null text is empty."""
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(spark):
    """A small corpus, invented for the tests, with copies, odd texts and extra columns."""
    import random

    random.seed(4)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(random.randrange(1, 5)))
    rows = [" ".join(word() for _ in range(random.randrange(1, 120))) for _ in range(60)]
    rows += [rows[3], rows[3].upper(), rows[5] + " tail", "x " + rows[7], rows[9] + "\n\n" + rows[10][:80]]
    rows += [None, "", " \n\t ", "one", "two words", "z" * 9000, ("same words again " * 40).strip()]
    return dict(enumerate(rows))


@pytest.fixture(scope="session")
def documents(spark, texts):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "s", 1, "k") for i, t in texts.items()],
                                 "doc_id long, text string, starts string, n_words int, label string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
