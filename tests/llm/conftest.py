import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    """Path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, empty and long texts, copies, clashing column names."""
    base = "the quick brown fox jumps over the lazy dog while seven wizards brew a potion of silver light"
    words = base.split()
    rows = [(1, base, "en", "a"), (2, base.replace(" ", "\n"), "en", "a"), (3, base + "   ", "en", None),
            (4, None, None, None), (5, "", "en", "b"), (6, " \t\n", "en", "b"), (None, base + " again", "en", "a"),
            (8, "word", None, "c"), (9, "Word", "en", "c"), (10, "123 456 !!", "en", "c"),
            (11, " ".join(f"{w}{i}" for i in range(4000) for w in words[:5]), "en", "a"),
            (12, " ".join([*words, "now"]), "fr", "a"), (13, "x" * 50_000, "en", "a"), (13, "x" * 50_000, "en", "a"),
            (14, "l'été   est  là　<|endoftext|> \n \n fin ", "fr", "b")]
    rows = [(*r, None if r[0] is None else r[0] * 2, "row", 1.0, 0) for r in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, keep_id long, row string, score double, position int").cache()
