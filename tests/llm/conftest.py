"""Tables for the operator tests. All texts are made up."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, row_key string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows and ids,
    a run of NUL characters, and a column whose name an operator uses itself."""
    draw = random.Random(5)

    def prose(n):
        return " ".join("".join(draw.choice("abcdeéfgh") for _ in range(draw.randint(1, 8))) for _ in range(n))
    long, shared = prose(6000), prose(30)
    texts = [prose(80) for _ in range(30)] + [long, long + " end", long.replace(" ", "\n"), shared, prose(9) + shared,
                                              shared + prose(9), "x" * 300, "x" * 120, None, None, "", " \t\n", "...",
                                              "A b  C", "a B c", "one", prose(40) + "日本" * 40, "日本" * 30]
    texts += texts[3:6] + [texts[0] + " more", prose(20) + "\0" * 90 + prose(20)]
    rows = [(k, t, draw.choice(["aa", "bb", None]), "x", 1) for k, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[7], None, None, None), (None, None, None, None, None), (5, "other", "aa", "", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
