import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up documents: null, empty, blank, long, equal and partly equal texts, and columns with clashing names."""
    def words(a, b):
        return " ".join(f"w{i}" for i in range(a, b))

    texts = [None, "", " \n\t", "one", "one", "It's  late.\n\nWe'll see <|endoftext|> é漢 12½", words(0, 300), words(0, 300).upper(),
             words(0, 300), words(500, 600) + "\n" + words(100, 160) + " " + words(700, 790), words(5, 300), words(0, 30000), words(100, 149)]
    rows = [(i, t, i % 3, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids int, id string, n_words int").cache()
