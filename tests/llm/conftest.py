import pytest

# Invented documents with odd rows: nulls, empty and very long texts, repeats, a clashing column.
ODD = [
    (1, "The cat sat on the mat and the dog lay by the door of the old house.", "a", 0),
    (2, "The cat sat on the mat and the dog lay by the door of the old house.", "b", 0),
    (3, None, None, 0),
    (4, "", "a", 0),
    (5, "word " * 30_000, "c", 0),
    (None, "one two\n\nthree", "c", 0),
    (7, "Ünïcode ▁ text\twith  tabs 😀\n", "d", 0),
    (7, "Ünïcode ▁ text\twith  tabs 😀\n", "d", 0),
]
SCHEMA = "doc_id long, text string, source string, quality int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
