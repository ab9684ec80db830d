"""Repeated passages against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from vaultsmith.llm import repeated_text

LEAST = repeated_text.LEAST


def by_windows(texts: list[str | None]) -> list[tuple[int, bytes]]:
    """How many runs go from each text, and what is left."""
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + LEAST] for t in texts for i in range(len(t) - LEAST + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LEAST + 1):
            if counts[t[i : i + LEAST]] > 1:
                gone[i : i + LEAST] = b"\1" * LEAST
        out.append((len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


def odd_texts() -> list[str | None]:
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    shared, other = letters(500), letters(260)
    texts = [None, "", "short", letters(LEAST), "a" * 700, "long " * 300, shared, shared[:LEAST], shared[100:350]]
    texts += [letters(150) + shared + letters(90) for _ in range(6)] + [letters(40) + shared[k : k + 205] + letters(300) for k in range(0, 200, 23)]
    texts += [other[:-1] + "x", other, other + other, letters(120) + other[31:], letters(2000)]
    near = letters(1500)
    return texts + [near, near, near[:700] + "!" + near[700:], near[:705] + near[900:]]


@pytest.mark.parametrize("most_together", [repeated_text.MOST_TOGETHER, 3])
def test_removes_what_a_count_of_all_windows_finds(spark, monkeypatch, most_together):
    monkeypatch.setattr(repeated_text, "MOST_TOGETHER", most_together)
    texts = odd_texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, start int").repartition(5)
    found = {r.doc_id: (len(r.removed), bytes(r.kept)) for r in repeated_text.without_repeats(docs).collect()}
    assert found == dict(enumerate(by_windows(texts)))


def test_rows_without_ids_and_equal_rows(spark):
    draw = random.Random(6)
    one, two = ("".join(draw.choice("abcdefgh ") for _ in range(400)) for _ in range(2))
    docs = spark.createDataFrame([(None, one), (None, two), (3, two[:250]), (4, one + "end"), (5, "z" + two[300:]), (5, "y" * 150), (6, "own " + str(draw.random())), (7, "q" * 10), (7, "q" * 10)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, bytes(r.kept)) for r in repeated_text.without_repeats(docs).collect())
    want = sorted((i or 0, kept) for (i, _), (_, kept) in zip([(None, one), (None, two), (3, 0), (4, 0), (5, 0), (5, 0), (6, 0), (7, 0), (7, 0)], by_windows([r.text for r in docs.collect()]), strict=True))
    assert found == want
    assert repeated_text.without_repeats(docs.where("false")).count() == 0
