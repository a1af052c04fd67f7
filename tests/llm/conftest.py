import pytest

# Made-up documents: odd rows, repeated texts, a clashing column name, and enough plain ones.
PLAIN = "the river runs past {0} old mills and {1} new houses where {2} people wait for the morning boat to town number {0}{1}{2}"
SHARED = "this very line of more than forty letters is on many pages"


@pytest.fixture(scope="session")
def rows():
    texts = [None, "", " \n\t ", "one", "é" * 60, "x" * 200_000, "a b " * 3000, "A b\nA b\n\n"]
    texts += [PLAIN.format(i, i * 7, i * 13) + ("\n  " + SHARED.upper() if i % 3 == 0 else "") for i in range(40)]
    texts += [PLAIN.format(5, 35, 65)] * 3 + [PLAIN.format(8, 56, 104) + " again"]
    return [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string").repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
