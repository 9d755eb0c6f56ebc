"""Small made-up documents for the text-corpus operators, with nulls, empty texts, ties and a clashing column."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in "ba ke li mo nu ra se ti vo zu".split() for b in "dan fel gor him jup".split()]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", "\n"]) for _ in range(n))

    passage, long = prose(60), prose(400)
    out: dict[int, str | None] = {i: prose(rng.randint(1, 90)) for i in range(30)}
    out |= {30: None, 31: "", 32: " \n ", 33: "one", 34: "One", 35: "\x00 é ﬁ 𝔘　x"}
    out |= {40 + i: prose(20) + " " + passage + " " + prose(20) for i in range(4)}
    out |= {50: long, 51: long, 52: long.replace("badan", "changed", 1), 53: "the the the " * 40, 54: prose(20_000)}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "a name that operators use too") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
