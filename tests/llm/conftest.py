"""Made-up documents that hold the awkward cases every operator must survive."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size string, bucket string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [
        "The quick brown fox jumps over the lazy dog near the river bank today",
        "the QUICK brown fox jumps over the lazy dog near the river bank today",
        "The quick brown fox jumps over the lazy dog near the river bank today",
        None, "", " \t\n", "word", "ÉCOLE Été", "école Été", "12345 67890 --- !!!",
        "  double  spaces \n\n and\ttabs   at the end  ", "a" * 70_000, "long words and more " * 9_000,
    ]
    rows = [(i, t, "en" if i % 4 else None, "ab"[i % 2] if i % 5 else None, 0, "k", "s", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + [(None, None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
