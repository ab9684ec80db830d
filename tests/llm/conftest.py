"""Made-up documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone cloud amber quiet market window garden silver bridge under over slowly paints carries holds".split()


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choice(WORDS) + str(draw.randrange(40)) * (draw.random() < 0.5) for _ in range(10)).capitalize() + "." for _ in range(n // 10))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    near = prose(1, 400)
    odd = [None, "", " \n\t ", "one", "two words", "é ß 日本 <|endoftext|> don't  stop\r\n", "long " * 6000]
    return [near, near, near.replace("river", "lake", 1), *odd, *(prose(i) for i in range(2, 25))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, -1, -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length long, ids long, quality string").repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
