"""Scores texts with a log-bilinear neural language model.

Every common word has two vectors, one as context and one as the word that
comes next. The two words before a word, each turned by a matrix for its place,
make a hidden vector, and its product with a word's vector tells how much likelier
than usual the word is there. Training is noise-contrastive: each step tells the
words of the texts from noise words, drawn by frequency and shared by the step.

To normalise, words with like vectors are put into nested classes, three deep.
A class has the mean vector of its words, so three batched products (class, class
within it, word) give probabilities that add up to one over all words.

Each task learns from all contexts in its part of the training texts, and the
vectors of all tasks are averaged by how often a task has met them. Rare words
share vectors with those of a like ending; a word's share of these comes from
exact counts over the training corpus.

The common words, a bounded number, go to every task. Counts of all others are
joined to the texts' rare words. A rare word has few rows, so that join has no
hot key.
"""

from __future__ import annotations

from copy import copy

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.llm.common import in_fold, read_table, slices, text_bytes
from vaultsmith.llm.word_rows import WordRows, sums_by_text
from vaultsmith.sources.scratch import stored

ENDINGS = 64
COMMON_WORDS = 250_000  # at most, that every task knows
WIDTH = 24
TOKENS_AT_ONCE = 4096
NOISE = 64  # noise words of a training step
RATE = 0.1
LEVELS = 3  # of nested classes, the words included
END = 0  # stands for the end of a text among the word hashes

COUNTS = "word long, ending int, trained long, seen long"


def _hashes(words: list[bytes]) -> np.ndarray:
    """For each word its hash and the number of its ending."""
    out = np.empty((len(words), 2), np.int64)
    out[:, 0] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    out[:, 1] = [(w[-1] * 31 + w[-2] * 7 if len(w) > 1 else w[-1]) % ENDINGS for w in words]
    return out


def count_words(docs: DataFrame) -> DataFrame:
    """How often every word is in the training texts and in all texts."""

    def count(batches):
        words, trained, seen, texts = WordRows(_hashes), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(2, np.int64)

        def counted():
            return pa.record_batch([pa.array(words.rows[:, 0]), pa.array(words.rows[:, 1].astype(np.int32)), pa.array(trained), pa.array(seen)], ["word", "ending", "trained", "seen"])

        for batch in slices(batches):
            if len(words) > words.remembered:
                yield counted()
                words, trained, seen = WordRows(_hashes), np.zeros(0, np.int64), np.zeros(0, np.int64)
            numbers, counts = words.of_texts(batch.column(1).to_pylist())
            used = ~batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            new = len(words) - len(seen)
            seen = np.pad(seen, (0, new)) + np.bincount(numbers, minlength=len(words))
            trained = np.pad(trained, (0, new)) + np.bincount(numbers[np.repeat(used, counts)], minlength=len(words))
            texts += (used.sum(), len(used))
        if words.rows is not None:
            yield counted()
        yield pa.record_batch([pa.array([END]), pa.array([0], pa.int32()), pa.array(texts[:1]), pa.array(texts[1:])], ["word", "ending", "trained", "seen"])

    return docs.mapInArrow(count, COUNTS).groupBy("word").agg(F.min("ending").alias("ending"), F.sum("trained").alias("trained"), F.sum("seen").alias("seen")).where("seen > 0")


def _common(counts: DataFrame) -> tuple[pa.Table, DataFrame]:
    """The end of a text with the most frequent words, at most COMMON_WORDS, and the counts of all others."""
    level = F.floor(F.log2("seen") * 8).cast("int")  # a few hundred levels for any corpus
    levels = sorted(((r.level, r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    lowest, total = levels[0][0] + 1, 0
    for at, n in levels:
        total += n
        if total > COMMON_WORDS:
            break
        lowest = at
    common = (level >= lowest) | (F.col("word") == END)
    return counts.where(common).toArrow(), counts.where(~common)


class Vocabulary:
    """What every task knows about words: the common ones with their training counts.

    Words are numbered by frequency, so that what is used most lies close together
    in memory. The rare words of an ending share a number after these.
    """

    def __init__(self, common: pa.Table, rare: np.ndarray):
        words, trained = common["word"].to_numpy(), common["trained"].to_numpy()
        order = np.lexsort((words, -trained))
        self.trained, self.numbers = trained[order], np.argsort(words[order])
        self.words = words[order][self.numbers]
        self.mass = np.concatenate([self.trained, rare]) + 0.5
        self.size = len(self.mass)
        self.end = int(self.numbers[np.searchsorted(self.words, END)])
        self.end_count = int(self.trained[self.end])

    def describe(self, words: list[bytes]) -> np.ndarray:
        """For each word its hash, number, training count (-1: not a common word) and ending."""
        hashed = _hashes(words)
        out = np.column_stack([hashed[:, 0], len(self.words) + hashed[:, 1], np.full(len(words), -1), hashed[:, 1]])
        at = np.minimum(np.searchsorted(self.words, hashed[:, 0]), len(self.words) - 1)
        known = self.words[at] == hashed[:, 0]
        out[known, 1] = self.numbers[at[known]]
        out[known, 2] = self.trained[out[known, 1]]
        return out

    def contexts(self, numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows (word two back, word before, word) with each text's end, and the text of each."""
        sizes = counts + 1
        ends = np.cumsum(sizes) - 1
        out = np.full((int(sizes.sum()), 3), self.end)
        inside = np.ones(len(out), bool)
        inside[ends] = False
        out[inside, 2] = numbers
        out[1:, 1], out[2:, 0] = out[:-1, 2], out[:-2, 2]
        out[ends + 1 - sizes, 0] = self.end  # a text's first word follows nothing
        return out, np.repeat(np.arange(len(counts)), sizes)


class LogBilinear:
    """The vectors of a vocabulary, in one table.

    It has a row for each word as context, one for each as the next word, and
    the two matrices of the places. A hidden vector ends with 1, so the last
    number of a next word's row is its own weight.
    """

    def __init__(self, vocabulary: Vocabulary):
        size = vocabulary.size
        self.vocabulary, self.places = vocabulary, 2 * size
        self.rows = np.zeros((self.places + 2 * WIDTH, WIDTH), np.float32)
        self.rows[:size] = np.random.default_rng(0).standard_normal((size, WIDTH)) * 0.3
        self.rows[self.places :] = np.tile(np.eye(WIDTH), (2, 1))

    def hidden(self, contexts: np.ndarray) -> np.ndarray:
        out = self.rows[contexts[:, :2]].reshape(-1, 2 * WIDTH) @ self.rows[self.places :]
        out[:, -1] = 1
        return out


class Learner:
    """Trains a copy of a model, with steps that shrink as a row's slopes add up."""

    def __init__(self, model: LogBilinear):
        self.model, self.size = copy(model), model.vocabulary.size
        self.rows = self.model.rows = model.rows.copy()
        self.squares, self.met = np.ones_like(self.rows), np.zeros(len(self.rows), np.int64)
        self.draw, self.up_to = np.random.default_rng(1), np.cumsum(model.vocabulary.mass)

    def _step(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """``rows`` is sorted; slopes of the same row are added."""
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        slopes, own = np.add.reduceat(slopes, first), rows[first]
        self.met[own] += np.diff(first, append=len(rows))
        squares = self.squares[own] + slopes**2
        self.squares[own] = squares
        self.rows[own] -= RATE * slopes / np.sqrt(squares)

    def learn(self, contexts: np.ndarray) -> None:
        """One step: words of the texts against noise words, whose frequency cancels out of both odds."""
        contexts = contexts[np.argsort(contexts[:, 2])]
        hidden = self.model.hidden(contexts)
        noise = np.searchsorted(self.up_to, np.sort(self.draw.random(NOISE)) * self.up_to[-1], side="right")
        words, noise = self.size + contexts[:, 2], self.size + np.minimum(noise, self.size - 1)
        true, false = self.rows[words], self.rows[noise]
        missed = (-1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, true)) / NOISE))[:, None]
        taken = hidden @ -false.T
        np.exp(taken, out=taken)
        taken *= NOISE
        taken += 1
        np.reciprocal(taken, out=taken)
        back = missed * true + taken @ false
        self._step(words, missed * hidden)
        self._step(noise, taken.T @ hidden)
        back[:, -1] = 0
        words = contexts[:, :2].ravel()
        before = self.rows[words].reshape(-1, 2 * WIDTH)
        slopes = (back @ self.rows[self.model.places :].T).reshape(-1, WIDTH)
        order = np.argsort(words)
        self._step(words[order], slopes[order])
        self._step(np.arange(self.model.places, len(self.rows)), before.T @ back)


class NestedClasses:
    """Normalised probabilities of a trained model's words."""

    def __init__(self, model: LogBilinear):
        size, mass = model.vocabulary.size, model.vocabulary.mass
        self.before = [model.rows[:size] @ model.rows[at : at + WIDTH] for at in (model.places, model.places + WIDTH)]
        vectors = model.rows[size : model.places]
        self.bits = next(bits for bits in range(1, 64) if 1 << LEVELS * bits >= size)  # a class has 2 ** bits members
        order = self._by_likeness(vectors, mass)
        self.leaves = np.empty(size, np.int64)
        self.leaves[order] = np.arange(size)
        weights = np.zeros(1 << LEVELS * self.bits)
        weights[:size] = mass[order]
        sums = np.zeros((len(weights), WIDTH))
        sums[:size] = vectors[order] * mass[order, None]
        self.members = []  # from the outermost classes to the words, a vector for each, with its log frequency
        for _ in range(LEVELS):
            level = sums / np.maximum(weights, 0.5)[:, None]
            level[:, -1] += np.where(weights > 0, np.log(np.maximum(weights, 0.5) / mass.sum()), -1e4)  # some places hold no word
            self.members.insert(0, level.astype(np.float32))
            sums, weights = sums.reshape(-1, 1 << self.bits, WIDTH).sum(axis=1), weights.reshape(-1, 1 << self.bits).sum(axis=1)

    def _by_likeness(self, vectors: np.ndarray, mass: np.ndarray) -> np.ndarray:
        """The words in an order that halves them, and each half again, where their vectors differ most."""
        order = np.arange(len(mass))
        for shift in range(LEVELS * self.bits, 0, -1):
            block = np.arange(len(mass)) >> shift
            first = np.flatnonzero(np.diff(block, prepend=-1))
            own, weight = vectors[order].astype(np.float64), mass[order, None]
            total = np.add.reduceat(weight, first)
            spread = np.add.reduceat(own**2 * weight, first) / total - (np.add.reduceat(own * weight, first) / total) ** 2
            order = order[np.lexsort((own[np.arange(len(own)), spread.argmax(axis=1)[block]], block))]
        return order

    def log_probabilities(self, contexts: np.ndarray) -> np.ndarray:
        """log10 probability of each context's last word after the two before it."""
        leaves = self.leaves[contexts[:, 2]]
        order = np.argsort(leaves)
        leaves, contexts = leaves[order], contexts[order]
        hidden = self.before[0][contexts[:, 0]] + self.before[1][contexts[:, 1]]
        hidden[:, -1] = 1
        found, ones = np.zeros(len(leaves)), np.ones(1 << self.bits, np.float32)
        for level, members in enumerate(self.members):
            at = leaves >> self.bits * (LEVELS - 1 - level)
            above = at >> self.bits
            starts = np.union1d(np.flatnonzero(np.diff(above, prepend=-1)), np.arange(0, len(at), TOKENS_AT_ONCE))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(at)], strict=True):
                first = int(above[start]) << self.bits
                scores = hidden[start:end] @ members[first : first + (1 << self.bits)].T
                own = scores[np.arange(end - start), at[start:end] - first]
                with np.errstate(over="ignore", divide="ignore"):
                    total = np.log(np.exp(scores) @ ones)
                if not np.isfinite(total).all():  # too large or small for single precision
                    total = np.logaddexp.reduce(scores.astype(np.float64), axis=1)
                found[start:end] += own - total
        out = np.empty(len(found))
        out[order] = found / np.log(10)
        return out


def train(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """A model that has learned from every context in ``docs``."""
    model = LogBilinear(vocabulary)

    def learn(batches):
        words, learner = WordRows(vocabulary.describe), Learner(model)
        for batch in slices(batches):
            numbers, counts = words.of_texts(batch.column(1).to_pylist())
            contexts = vocabulary.contexts(words.rows[numbers, 1], counts)[0]
            for at in range(0, len(contexts), TOKENS_AT_ONCE):
                learner.learn(contexts[at : at + TOKENS_AT_ONCE])
        met = np.flatnonzero(learner.met)
        rows = learner.rows[met]
        unit = np.abs(rows).max(axis=1) / 32767 + 1e-12  # steps of a row's numbers, which then take two bytes each
        steps = np.rint(rows / unit[:, None]).astype(np.int16).ravel()
        starts = np.arange(0, len(steps) + 1, WIDTH, dtype=np.int32)
        yield pa.record_batch([pa.array(met.astype(np.int32)), pa.array(learner.met[met]), pa.array(unit.astype(np.float32)), pa.ListArray.from_arrays(pa.array(starts), pa.array(steps))], ["place", "met", "unit", "steps"])

    # Dealt out before the sums, since a task has each place once and sums take four times the room.
    learned = docs.mapInArrow(learn, "place int, met long, unit float, steps array<smallint>").repartition("place")
    weight = F.col("met") * F.col("unit").cast("double")
    mean = [(F.sum(F.get("steps", F.lit(i)) * weight) / F.sum("met")).cast("float").alias(f"v{i}") for i in range(WIDTH)]
    found = stored(learned.groupBy("place").agg(*mean), "word-vectors").toArrow()  # at most two rows for each word
    model.rows[found["place"].to_numpy()] = np.column_stack([found[f"v{i}"].to_numpy() for i in range(WIDTH)])
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text as bytes, held_out boolean), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (each
    word by its smoothed frequency alone) and score, both log10 of the text's
    probability. An empty text has one token, its end. Every row is scored, with a
    repeated or null doc_id too. ``docs`` is read three times.
    """
    counts = stored(count_words(docs), "word-counts")
    if counts.isEmpty():
        return docs.selectExpr("doc_id", "held_out", "0L n_tokens", "0L n_known", "0L train_tokens", "0D base_score", "0D score")
    common, others = _common(counts)
    tokens, kinds = counts.agg(F.sum("trained"), F.count_if(F.col("trained") > 0)).first()
    shared = np.zeros((ENDINGS, 2), np.int64)  # training count and number of the rare words of each ending
    for row in others.groupBy("ending").agg(F.sum("trained").alias("n"), F.count_if(F.col("trained") > 0).alias("kinds")).collect():
        shared[row.ending] = row.n, row.kinds
    whole = np.log10(shared[:, 0] + 0.5 * (shared[:, 1] + 1))  # what a rare word's count is divided by
    vocabulary = Vocabulary(common, shared[:, 0])
    classes = NestedClasses(train(docs.where("not held_out"), vocabulary))

    def score(batches):
        words = WordRows(vocabulary.describe)
        for batch in slices(batches):
            numbers, counts = words.of_texts(batch.column(1).to_pylist())
            word, number, trained, ending = words.rows[numbers].T
            contexts, of_text = vocabulary.contexts(number, counts)
            common = trained >= 0
            sums = sums_by_text(np.column_stack([trained > 0, np.log10(np.maximum(trained, 0) + 0.5) * common, whole[ending] * ~common]), counts)
            rare = np.concatenate([[0], np.cumsum(~common)])[np.concatenate([[0], np.cumsum(counts)])]
            by_number = np.bincount(of_text, classes.log_probabilities(contexts), len(counts))
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(counts + 1), pa.array(sums[:, 0].astype(np.int64) + (vocabulary.end_count > 0)),
                 pa.array(sums[:, 1] + np.log10(vocabulary.end_count + 0.5)), pa.array(by_number - sums[:, 2]), pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(word[~common]))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    scored = stored(docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>").withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "trained"), "word")
    rare = rare.groupBy("row").agg(F.count_if(F.col("trained") > 0).alias("more"), F.sum(F.log10(F.col("trained") + 0.5)).alias("logs"))
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    each = float(np.log10(tokens + 0.5 * (kinds + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * each).alias("base_score"), (F.col("score") + logs).alias("score"))


def document_scores(spark, base_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    return score_texts(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"), in_fold(5, 1).alias("held_out")))
