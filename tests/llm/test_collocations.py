"""Collocations against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from vaultsmith.llm import collocations


def by_hand(rows: list[tuple[str | None, str | None]], least: int, reported: int) -> list[tuple]:
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items())
            if not inside:
                score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:reported], 1)]
    return sorted(out)


def test_equal_to_plain_counts(spark):
    draw = random.Random(2)
    phrases = ["new york city", "as well as the", "Über uns", "river bank", "é x y", "one two three four", "the"]
    rows: list[tuple[str | None, str | None]] = [(None, "en"), ("", None), ("  \t ", "en"), ("a " * 50, "en"), ("rare pair", None)]
    for i in range(300):
        words = [draw.choice(phrases) if draw.random() < 0.5 else f"w{draw.randrange(40)}" for _ in range(12)]
        rows.append(("".join(w + draw.choice([" ", " ", "  ", "\t", ", ", ".\r\n"]) for w in words), draw.choice(["en", "en", "de", None])))
    rows += rows[10:14]
    docs = spark.createDataFrame([(t, lang, "x") for t, lang in rows], "text string, lang string, phrase string").repartition(7)
    for least, reported in [(5, 30), (12, 1000)]:
        got = sorted(tuple(r) for r in collocations.collocations(docs, least, reported).collect())
        assert got == by_hand(rows, least, reported)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_counts_leave_a_task_in_small_batches():
    words = np.arange(2, 300_002, dtype=np.uint64)
    texts = [part.tobytes() for part in np.split(np.concatenate([words, words[:100_000]]), 400)]
    batch = pa.record_batch([pa.array(["en"] * 400), pa.array(texts, pa.binary())], ["lang", "tokens"])
    never = np.full(collocations.SLOTS, collocations.NEVER, np.uint8)
    found = list(collocations.phrase_counts([batch.slice(i, 50) for i in range(0, 400, 50)], never, 0))
    assert max(part.num_rows for part in found) <= 20_000
    total = Counter()
    for part in found:
        for phrase, n in zip(part.column("phrase").to_pylist(), part.column("n").to_pylist(), strict=True):
            total[phrase] += n
    assert len(total) == 300_000 and Counter(total.values()) == {1: 200_000, 2: 100_000}


def test_phrases_found_in_one_shard_are_not_sought_in_the_others(spark, monkeypatch):
    marked, sought = collocations._marked, []
    monkeypatch.setattr(collocations, "_marked", lambda phrases: sought.append(phrases.count()) or marked(phrases))
    rows = [(" ".join(f"w{i}" for i in range(200)), "en")] * 60
    tokens = collocations.stored(collocations._tokens(spark.createDataFrame(rows, "text string, lang string").repartition(6)), "word-hashes")
    frequent = collocations.frequent_phrases(tokens, 30)
    sought.clear()
    longer = 199 + 198 + 197
    assert collocations._spelled_out(tokens, frequent).count() == longer
    assert sought == [longer + 200, 200]  # single words are not spelled out
