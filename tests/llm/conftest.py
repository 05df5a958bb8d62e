from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty and long texts, copies, near copies, repeated rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 6))) for _ in range(300)]

    def text(n: int) -> str:
        return " ".join(rng.choice(words) + rng.choice(["", "", ",", ".", ".\n"]) for _ in range(n))

    rows = [(i, text(rng.randint(1, 120)), "xx", f"host{i % 3}", 1) for i in range(40)]
    passage = text(45)
    rows += [(40 + i, f"{text(12)} {passage} {text(9)}", None, None, None) for i in range(6)]
    copy = text(200)
    rows += [(50 + i, copy, "xx", "host0", 1) for i in range(5)]
    rows += [(60 + i, copy + " " + text(1), "xx", "host0", 1) for i in range(5)]
    rows += [(70, None, "xx", "host1", 1), (71, "", None, "host1", 0), (72, " \t\n\x0b ", "yy", None, 5)]
    rows += [(73, "a b c d e " * 3000, "xx", "host1", None), (74, "z" * 70_000, "yy", "host1", None)]
    rows += [(None, copy, None, None, None), (None, text(30), None, None, None), (1, rows[1][1], "xx", "host1", 1)]
    return spark.createDataFrame(rows, COLUMNS).withColumnRenamed("n_chars", "length").repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
