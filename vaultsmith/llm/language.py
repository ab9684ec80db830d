"""Language identification with character models smoothed after Kneser and Ney.

Each language has an interpolated model over the letters of a word, up to four
at a time. All models share sorted arrays of n-gram hashes, one for each
order, with a column of log probabilities for each language. A text's language
is the one with the lowest cross-entropy per letter. Texts that even their
best language explains much worse than held-back training texts are rejected.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.llm.common import ROWS_AT_ONCE, in_fold, kept, read_table, text_bytes
from vaultsmith.llm.word_rows import WordRows, sums_by_text
from vaultsmith.sources.scratch import stored

ORDER = 4
DISCOUNT = 0.75

#: Training texts of a language, about. They are taken by the hash of their id.
TEXTS_PER_LANGUAGE = 1500

#: Letters that count towards the certainty of a prediction.
LETTERS_OF_CERTAINTY = 40
UNKNOWN = "und"

#: Texts are held against held-back ones of like length, in classes by powers of
#: two. A class with fewer held-back texts takes the bound of the next shorter one.
LENGTH_CLASSES = 40
TEXTS_OF_A_CLASS = 20

EDGE = " "

RESULT = "lang_pred string, score double, cross_entropy double, accepted boolean, letters long"


def _hashes(letters: np.ndarray, order: int) -> np.ndarray:
    """A 64-bit hash of the ``order`` letters that end at each place."""
    out = np.zeros(len(letters), np.uint64)
    for back in range(order - 1, -1, -1):
        moved = np.concatenate([np.zeros(back, np.uint64), letters])[: len(letters)]
        out = (out ^ moved) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    hashes: list[np.ndarray]  # by order from 1, sorted
    log_p: list[np.ndarray]  # by order from 1: a row for each hash, a column for each language
    unseen: np.ndarray
    #: Highest cross-entropy of an accepted text, by the binary logarithm of its letters.
    highest: np.ndarray = field(default_factory=lambda: np.full(LENGTH_CLASSES, np.inf))
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def describe(self, words: list[bytes]) -> np.ndarray:
        """For each word its log probability in every language, and its number of letters."""
        runs = [regex.findall(r"\p{L}+", w.decode("utf-8", "replace").lower()) for w in words]
        text = (EDGE * (ORDER - 1)).join(["", *(run + EDGE for word in runs for run in word)])
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        found = np.zeros((len(letters), len(self.languages)), np.float32) + self.unseen
        for order, (known, log_p) in enumerate(zip(self.hashes, self.log_p, strict=True), 1):
            if len(known):
                own = _hashes(letters, order)
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                hit = known[at] == own
                found[hit] = log_p[at[hit]]
        sizes = [[len(run) for run in word] for word in runs]
        out, at = np.zeros((len(words), len(self.languages) + 1), np.float32), 0
        places = np.repeat(np.arange(len(words)), [sum(s) + len(s) for s in sizes])
        scored = np.concatenate([np.arange(n + 1) + start for n, start in _starts(sizes)]) if len(places) else np.empty(0, np.int64)
        for column in range(len(self.languages)):
            out[:, column] = np.bincount(places, found[scored, column], len(words))
        out[:, -1] = [sum(s) for s in sizes]
        return out


def _starts(sizes: list[list[int]]):
    at = ORDER - 1
    for word in sizes:
        for n in word:
            yield n, at
            at += n + ORDER


def train(docs: DataFrame) -> LanguageModel:
    """Learns from ``docs`` (doc_id, text, lang); rows without lang are left out.

    Takes about ``TEXTS_PER_LANGUAGE`` whole texts of each language and holds
    a fifth of them back to set what counts as an outlier.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / n)))) if sizes else F.lit(None)
    drawn = F.pmod(F.xxhash64(F.lit("drawn"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = stored(known.where(drawn < share[F.col("lang")]) if sizes else known, "language-sample")
    held_back = F.pmod(F.xxhash64(F.lit("held back"), "doc_id"), F.lit(5)) == 0

    words = sample.where(~held_back).select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")).alias("word")).groupBy("lang", "word").count()
    padded = F.concat(F.lit(EDGE * (ORDER - 1)), "word", F.lit(EDGE))
    grams = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))
    counts = words.select("lang", "count", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("count").alias("n")).toPandas()
    model = _smooth(counts, sorted(sizes))
    if sizes:
        found = identify(text_bytes(), model)
        told = sample.where(held_back).select(found["cross_entropy"].alias("x"), found["letters"].alias("n")).toPandas().dropna()
        model.highest = _bounds(told["x"].to_numpy(float), told["n"].to_numpy(float))  # two numbers for each text of the sample
    return model


def _length_class(letters: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(letters, 1)).astype(int)


def _bounds(entropy: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Three times as far above the median of a length class as its 95th percentile, so that a few junk texts don't matter.

    Texts shorter than any class that has enough held-back texts are all accepted.
    """
    classes, bounds, last = _length_class(letters), [], np.inf
    for c in range(LENGTH_CLASSES):
        own = entropy[classes == c]
        if len(own) >= TEXTS_OF_A_CLASS:
            middle, high = np.quantile(own, [0.5, 0.95])
            last = middle + 3 * max(high - middle, 0.1)
        bounds.append(last)
    return np.array(bounds)


def _smooth(counts, languages: list[str]) -> LanguageModel:
    """Interpolated Kneser-Ney probabilities from the counts of the longest n-grams."""
    column = {lang: i for i, lang in enumerate(languages)}
    alphabet = len({g[-1] for g in counts["gram"]}) + 1
    by_order: list[dict[str, np.ndarray]] = [{} for _ in range(ORDER)]
    for lang, own in counts.groupby("lang"):
        levels = [dict(zip(own["gram"], own["n"].astype(float), strict=True))]
        for _ in range(ORDER - 1):  # how many different letters precede each shorter n-gram
            shorter: dict[str, float] = {}
            for gram in levels[0]:
                shorter[gram[1:]] = shorter.get(gram[1:], 0) + 1
            levels.insert(0, shorter)
        lower = {"": 1 / alphabet}
        for order, level in enumerate(levels):
            total: dict[str, float] = {}
            kinds: dict[str, int] = {}
            for gram, n in level.items():
                total[gram[:-1]] = total.get(gram[:-1], 0) + n
                kinds[gram[:-1]] = kinds.get(gram[:-1], 0) + 1
            p = {g: (max(n - DISCOUNT, 0) + DISCOUNT * kinds[g[:-1]] * lower[g[1:] if order else ""]) / total[g[:-1]] for g, n in level.items()}
            for gram, value in p.items():
                by_order[order].setdefault(gram, np.full(len(languages), np.nan))[column[lang]] = value
            # An n-gram that another language has falls back to its shorter form here.
            by_order[order].setdefault("", np.zeros((len(languages), 2), object))[column[lang]] = (kinds, total)
            lower = p
    hashes, log_p = [], []
    for order, table in enumerate(by_order):
        back = table.pop("", None)
        for gram, row in table.items():
            for i in np.flatnonzero(np.isnan(row)):
                less = by_order[order - 1][gram[1:]][i] if order else 1 / alphabet / 10
                kinds, total = back[i]
                h = gram[:-1]
                row[i] = less * DISCOUNT * kinds[h] / total[h] if h in total else less
        letters = np.array([[ord(c) for c in g] for g in table], np.uint64).reshape(-1, order + 1)
        own = _hashes(letters.ravel(), order + 1)[order :: order + 1]
        sort = np.argsort(own)
        hashes.append(own[sort])
        log_p.append(np.log(np.array(list(table.values()), float).reshape(len(table), len(languages))).astype(np.float32)[sort])
    return LanguageModel(languages, hashes, log_p, np.full(len(languages), np.log(1 / alphabet / 10), np.float32))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred, score (0 to 1), cross_entropy (nats a letter), accepted and letters.

    ``text`` holds UTF-8 bytes. Null texts, and texts without a letter, are
    ``und`` with score 0 and are not accepted; so is all text if the model
    knows no language.
    """

    def judge(batch: pa.Array) -> pa.Array:
        words, parts = kept(model.key, lambda: WordRows(model.describe)), []
        for at in range(0, len(batch), ROWS_AT_ONCE):
            numbers, counts = words.of_texts([x or b"" for x in batch.slice(at, ROWS_AT_ONCE).to_pylist()])
            parts.append(sums_by_text(words.rows[numbers], counts))
        sums = np.concatenate(parts) if parts else np.zeros((0, len(model.languages) + 1))
        letters = sums[:, -1]
        known = (letters > 0) & bool(model.languages)
        if not model.languages:
            sums = np.zeros((len(sums), 2))
        entropy = -sums[:, :-1] / np.maximum(letters, 1)[:, None]
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(entropy)), best]
        sure = np.exp((lowest[:, None] - entropy) * np.minimum(letters, LETTERS_OF_CERTAINTY)[:, None]).sum(axis=1)
        names = np.array([*model.languages, UNKNOWN], object)
        accepted = known & (lowest <= model.highest[_length_class(letters)])
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, 1 / sure, 0.0)), pa.array(lowest, pa.float64(), mask=~known), pa.array(accepted), pa.array(letters.astype(np.int64))],
            names=["lang_pred", "score", "cross_entropy", "accepted", "letters"])

    return F.arrow_udf(judge, RESULT)(text)


def document_languages(spark, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(3, 1)
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(text_bytes(), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
