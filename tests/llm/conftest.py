from __future__ import annotations

import pytest

# Made-up texts: repeats, near copies, odd rows and a made-up key.
COMMON = "the quick brown fox jumps over the lazy dog while seven wizards brew a strong potion for the evening feast"
DOCS = [
    (1, COMMON + "\n" + " ".join(f"alpha{i}" for i in range(40)), "en", "a", 1),
    (2, " ".join(f"beta{i}" for i in range(60)) + "\n" + COMMON, "en", "b", 1),
    (3, " ".join(f"beta{i}" for i in range(60)) + "\n" + COMMON + " again", "en", "b", 1),
    (4, None, None, None, None),
    (5, "", "en", "a", 0),
    (6, "Só l'été — don't they'll 123 \n\n  token=abcdefgh12345 \t", "fr", "a", 5),
    (7, "word " * 3000, "de", "c", 7),
    (8, "word " * 3000, "de", "c", 7),
    (8, "word " * 3000, "de", "c", 7),
    (None, "a row without an id", "en", "a", 3),
    (10, "\n\n\n", "en", "a", 3),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark, tmp_path_factory):
    from shopledger.session import checkpoint_dir
    checkpoint_dir(spark)
    return spark.createDataFrame(DOCS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark, docs):
    return spark.createDataFrame([], SCHEMA)
