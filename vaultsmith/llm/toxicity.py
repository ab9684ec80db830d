"""Toxicity scores by weak supervision.

Voters are words and word beginnings that labelled toxic texts favour. A
generative model estimates how often each voter fires in toxic and in clean
texts and how strongly voters repeat each other, and from that the probability
that each training text is toxic. A linear classifier learns those
probabilities from the voters' hits and scores every text.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.llm.common import ROWS_AT_ONCE, in_fold, kept, read_table, slices, text_bytes
from vaultsmith.llm.word_rows import WordRows
from vaultsmith.sources.scratch import stored

#: Labelled texts of each class to learn from, about; taken by the hash of their id.
TEXTS_PER_CLASS = 2500

#: Texts, and thousandths of the toxic texts, in which a voter occurs at least.
LEAST_SUPPORT = 5
LEAST_SHARE = 5

#: A voter's hits per text are so many times as frequent in toxic texts as in clean ones.
LEAST_RATIO = 8.0

#: Letters of a word beginning that can vote.
BEGINNINGS = range(4, 9)

LETTERS = r"\p{L}+"


@dataclass
class ToxicityModel:
    voters: dict[str, int]  # a word, or a beginning followed by "*"
    weights: np.ndarray  # of each voter, of the hits per 100 words, of all hits, of none
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


class Votes:
    """The voters that texts set off; each distinct word is looked up once."""

    def __init__(self, model: ToxicityModel):
        self.voters = model.voters
        self.words = WordRows(self._look_up)
        self.found = np.empty(0, np.int64)  # the voters of all words seen, one word after the other

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        """Where the voters of each word begin in ``found``, and how many they are."""
        known = np.empty(0, np.int64) if self.words.rows is None else self.found
        found, counts = [], []
        for word in words:
            before = len(found)
            for run in regex.findall(LETTERS, word.decode("utf-8", "replace").lower()):
                names = (run, *(run[:n] + "*" for n in BEGINNINGS if len(run) > n))
                found += [self.voters[x] for x in names if x in self.voters]
            counts.append(len(found) - before)
        counts = np.array(counts, np.int64)
        self.found = np.concatenate([known, np.array(found, np.int64)])
        return np.stack([len(known) + np.cumsum(counts) - counts, counts], axis=1)

    def hits(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (text, voter) that fired, once each, and two features of each text."""
        numbers, counts = self.words.of_texts(texts)
        of_text = np.repeat(np.arange(len(texts)), counts)
        begin, many = self.words.rows[numbers].T
        of_text, begin, many = of_text[many > 0], begin[many > 0], many[many > 0]
        total = np.bincount(of_text, minlength=len(texts))
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        pairs = np.unique(np.repeat(of_text, many) * (len(self.voters) + 1) + self.found[np.repeat(begin, many) + within])
        density = np.minimum(100 * total / np.maximum(counts, 20), 10)
        return pairs // (len(self.voters) + 1), pairs % (len(self.voters) + 1), np.stack([density, np.log1p(total)], axis=1)


def _sample(labelled: DataFrame) -> DataFrame:
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    drawn = F.pmod(F.xxhash64(F.lit("drawn"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, min(1.0, TEXTS_PER_CLASS / max(sizes.get(1, 0), 1))).otherwise(min(1.0, TEXTS_PER_CLASS / max(sizes.get(0, 0), 1)))
    return labelled.where(drawn < share)


def _find_voters(sample: DataFrame) -> dict[str, int]:
    """Words and beginnings that toxic texts favour, the best supported first."""
    words = sample.select("toxic", F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))).alias("word"))
    counted = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    names = F.array(F.col("word"), *(F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in BEGINNINGS))
    voters = counted.select("toxic", "clean", F.explode(names).alias("name")).where("name is not null").groupBy("name").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    support = max(LEAST_SUPPORT, totals.get(1, 0) * LEAST_SHARE // 1000)
    ratio = (F.col("toxic") / max(totals.get(1, 0), 1)) / ((F.col("clean") + 1) / max(totals.get(0, 0), 1))
    best = voters.where((F.col("toxic") >= support) & (ratio >= LEAST_RATIO)).orderBy(F.desc("toxic"), "name")
    return {r["name"]: i for i, r in enumerate(best.collect())}


def label_model(fired: np.ndarray, labels: np.ndarray, rounds: int = 8) -> np.ndarray:
    """The probability that each text is toxic, from voters and noisy labels.

    Expectation-maximisation over how often each voter fires in either class.
    Voters that still go together within a class count for less: each one's
    evidence is divided by one plus its correlation with the others.
    """
    belief = np.where(labels == 1, 0.95, 0.05)
    for _ in range(rounds):
        toxic, clean = belief.sum() + 1, (1 - belief).sum() + 1
        in_toxic = np.clip((belief @ fired + 0.1) / toxic, 1e-4, 1 - 1e-4)
        in_clean = np.clip(((1 - belief) @ fired + 0.1) / clean, 1e-4, 1 - 1e-4)
        rest = fired - belief[:, None] * in_toxic - (1 - belief[:, None]) * in_clean
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / spread[:, None] / spread, 0, 1)
        share = 1 / together.sum(axis=1).clip(1)
        evidence = fired @ (share * np.log(in_toxic / in_clean)) + (1 - fired) @ (share * np.log((1 - in_toxic) / (1 - in_clean)))
        told = np.where(labels == 1, np.log(0.95 / 0.05), np.log(0.05 / 0.95))
        belief = 1 / (1 + np.exp(-np.clip(np.log(toxic / clean) + told + evidence, -30, 30)))
    return belief


def _fit(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression on probabilities, by Newton's method."""
    weights, penalty = np.zeros(features.shape[1]), np.full(features.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - target) + penalty * weights
        curve = (features * (p * (1 - p) + 1e-6)[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1); rows with nulls are left out.

    Uses about ``TEXTS_PER_CLASS`` whole texts of each class. An id that
    repeats counts once, as toxic if any of its labels says so, with the
    smallest of its texts. Without toxic examples every text gets the same low score.
    """
    told = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = F.broadcast(stored(_sample(told), "drawn-labels"))  # about 2 x TEXTS_PER_CLASS rows, so the texts stay where they are
    texts = docs.select("doc_id", "text").dropna().join(drawn, "doc_id").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text"))
    sample = stored(texts, "labelled-sample")
    model = ToxicityModel(_find_voters(sample), np.zeros(0))
    many = len(model.voters)

    def features(batches):
        votes = Votes(model)
        for batch in slices(batches):
            texts, voters, rest = votes.hits(batch.column(0).to_pylist())
            ends = np.searchsorted(texts, np.arange(batch.num_rows + 1))
            fired = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(voters, pa.int32()))
            yield pa.record_batch([fired, pa.array(rest[:, 0]), pa.array(rest[:, 1]), batch.column(1)], ["fired", "density", "total", "toxic"])

    rows = sample.select(text_bytes(), "toxic").mapInArrow(features, "fired array<int>, density double, total double, toxic int").collect()  # a bounded sample
    fired = np.zeros((len(rows), many), np.float32)
    for i, row in enumerate(rows):
        fired[i, row.fired] = 1
    labels = np.array([r.toxic for r in rows], int)
    belief = label_model(fired, labels) if len(rows) and many else labels.astype(float)
    rest = np.array([(r.density, r.total, 1.0) for r in rows]).reshape(-1, 3)
    model.weights = _fit(np.hstack([fired, rest]), belief) if labels.any() else np.array([*[0.0] * (many + 2), -5.0])
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column (UTF-8 bytes); null and empty texts count as texts without a hit."""

    def score(batch: pa.Array) -> pa.Array:
        votes, many, out = kept(model.key, lambda: Votes(model)), len(model.voters), []
        for at in range(0, len(batch), ROWS_AT_ONCE):
            texts = [x or b"" for x in batch.slice(at, ROWS_AT_ONCE).to_pylist()]
            of_text, voters, rest = votes.hits(texts)
            sums = np.bincount(of_text, model.weights[voters], len(texts)) + rest @ model.weights[many:-1] + model.weights[-1]
            out.append(1 / (1 + np.exp(-np.clip(sums, -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = train(docs, labels.where(~in_fold(5, 0)))
    scored = docs.select("doc_id", in_fold(5, 0).alias("held_out"), toxicity(text_bytes(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
