"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from vaultsmith.llm import search


def by_hand(docs, queries, best):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in queries:
        scored = []
        for doc, c in counted:
            m = 25 + (75 * sum(c.values()) * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 8 * m)) for w in terms(text) if c[w])
            if score:
                scored.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if null else doc, -score) for rank, (score, null, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("segment", "block", "at_once"), [(1 << 16, 128, 2000), (90, 4, 3)])
def test_equal_to_scores_of_all_documents(spark, monkeypatch, segment, block, at_once):
    for name, value in (("SEGMENT", segment), ("BLOCK", block), ("QUERIES_AT_ONCE", at_once)):
        monkeypatch.setattr(search, name, value)
    draw = random.Random(4)
    word = lambda: f"W{int(draw.paretovariate(0.5)) % 300}é" if draw.random() < 0.8 else "the"
    docs = [(i, draw.choice([" ", "-", "_", ", "]).join(word() for _ in range(draw.choice([3, 20, 20, 200])))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(20)] + [(None, docs[5][1]), (2000, None), (2001, ""), (2002, "?! -"), (2003, "the " * 9000), (5, docs[9][1])]
    queries = [(i, " ".join(word() for _ in range(draw.choice([1, 5, 40])))) for i in range(6)] + [(7, docs[5][1]), (8, None), (9, "unheard"), (None, "the w1é"), (7, "the the THE")]
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    for best in (10, 3):
        got = sorted((tuple(r) for r in search.search(rows, items, best).collect()), key=str)
        assert got == by_hand(docs, queries, best)
    assert search.search(rows.where("false"), items).count() == 0 == search.search(rows, items.where("false")).count()
