"""Words that keep together: phrases mined by dynamic itemset counting.

The corpus is turned into word hashes once and cut into shards, which are
scanned in a cycle. Phrases of all lengths are counted side by side. A longer
phrase starts to count as soon as both phrases that it is made of have reached
the threshold, and has its full count when it has met every shard once. So
most phrases are complete long before a pass for each length would be.

When a phrase starts is kept in a table of fixed size, by the hash of its
parts. A clash makes a phrase start early, never late, and its count stays
exact.
"""

from __future__ import annotations

import zlib
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsmith.llm.common import binary_array, read_table, slices, small_batches, text_bytes
from vaultsmith.sources.scratch import discard, stored

LONGEST = 4
LEAST_COUNT = 30
SHARDS = 3

#: A phrase goes if a longer one with it inside has this share of its count, in per cent.
COVERED = 80
REPORTED = 2000

#: Slots of the table of starts (16 MB), and what stands for "not yet".
SLOTS = 1 << 24
NEVER = 255

#: Texts whose words a task holds one by one at once.
TEXTS_AT_ONCE = 200

#: Words a task remembers before it starts afresh.
REMEMBERED = 150_000

#: Phrases a task holds before it passes them on, for Spark to combine, and those it passes at once.
HELD = 200_000
PASSED = 20_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BREAK, _GAP = 0, 1  # stand for the end of a piece and for nothing
_CUT = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))


class WordHashes(dict):
    """Maps words to hashes and keeps those it has met for the first time."""

    def __init__(self):
        super().__init__({b"\n": _BREAK, b"": _GAP})
        self.new: list[tuple[int, bytes]] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word) | 2
        self.new.append((found, word))
        return found


def _tokens(docs: DataFrame) -> DataFrame:
    """Each text's word hashes, a ``_BREAK`` after each piece, with the words behind new hashes."""

    def split(batches):
        hashes = WordHashes()
        for batch in slices(batches, TEXTS_AT_ONCE):
            texts = [text.lower().translate(_CUT).replace(b"\n", b" \n ").split(b" ") for text in batch.column(1).to_pylist()]
            found = np.fromiter(map(hashes.__getitem__, chain.from_iterable(texts)), np.uint64, sum(map(len, texts)))
            ends = np.cumsum([len(t) for t in texts])
            rows = [np.append(row[row != _GAP], np.uint64(_BREAK)) for row in np.split(found, ends[:-1])]
            words = [[{"hash": h - (1 << 64) if h >> 63 else h, "word": w.decode()} for h, w in hashes.new], *[[]] * (len(rows) - 1)]
            hashes.new = []
            if len(hashes) > REMEMBERED:
                hashes = WordHashes()
            yield pa.record_batch(
                [batch.column(0), pa.array([int((row != _BREAK).sum()) for row in rows], pa.int64()), binary_array([row.tobytes() for row in rows]),
                 pa.array(words, pa.list_(pa.struct([("hash", pa.int64()), ("word", pa.string())])))],
                ["lang", "n_words", "tokens", "words"])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select(lang, text_bytes()).mapInArrow(split, "lang string, n_words long, tokens binary, words array<struct<hash:long,word:string>>")


def phrase_hashes(langs: list[str], tokens: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """All word hashes, and by length from 1 the hash of the phrase from each place on and whether there is one."""
    words = np.frombuffer(b"".join(tokens), np.uint64)
    seeds = np.array([xxhash.xxh3_64_intdigest(lang, 7) for lang in langs], np.uint64)
    own = (words ^ np.repeat(seeds, [len(t) // 8 for t in tokens])) * _MIX
    hashes, inside = [own ^ (own >> np.uint64(31))], [words != _BREAK]
    for n in range(1, LONGEST):
        longer = (hashes[-1][:-1] * _MIX + hashes[0][n:]) * _MIX
        hashes.append(longer ^ (longer >> np.uint64(31)))
        inside.append(inside[-1][:-1] & inside[0][n:])
    return words, hashes, inside


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % SLOTS


def phrase_counts(batches, table: np.ndarray, step: int):
    """Batches of (phrase, begun, n) for those of (lang, tokens); a phrase can come several times.

    ``table`` tells when phrases start, by the slots of their parts.
    """
    held, many = [], 0

    def summed():
        phrase, begun, n = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(phrase)
        phrase = phrase[order]
        first = np.flatnonzero(np.append(True, phrase[1:] != phrase[:-1]))
        return phrase[first], begun[order[first]], np.add.reduceat(n[order], first)

    def passed(phrase, begun, n):
        for i in range(0, len(phrase), PASSED):
            part = slice(i, i + PASSED)
            yield pa.record_batch([pa.array(phrase[part].view(np.int64)), pa.array(begun[part].astype(np.int32)), pa.array(n[part])], ["phrase", "begun", "n"])

    for batch in slices(batches, TEXTS_AT_ONCE):
        _, hashes, inside = phrase_hashes(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        for n, (own, there) in enumerate(zip(hashes, inside, strict=True)):
            begun = np.zeros(len(own), np.uint8)
            if n:
                parts = table[slots(hashes[n - 1])]
                begun = np.maximum(parts[:-1], parts[1:])
            counts = there & (begun <= step) & (begun.astype(np.int16) + SHARDS > step)
            phrase, at, times = np.unique(own[counts], return_index=True, return_counts=True)
            if len(phrase):
                held.append((phrase, begun[counts][at], times))
                many += len(phrase)
        if many > 2 * HELD:
            held = [summed()]
            many = len(held[0][0])
            if many > HELD:
                yield from passed(*held[0])
                held, many = [], 0
    if held:
        yield from passed(*summed())


def _count_shard(shard: DataFrame, step: int, starts: Broadcast) -> DataFrame:
    """(phrase, begun, n): how often each phrase that counts in this step occurs in the shard."""

    def count(batches):
        yield from phrase_counts(batches, np.frombuffer(zlib.decompress(starts.value), np.uint8), step)

    return shard.select("lang", "tokens").mapInArrow(count, "phrase long, begun int, n long")


def _marked(phrases: DataFrame) -> np.ndarray:
    """The slots of all ``phrases`` as packed bits."""
    slot = F.shiftrightunsigned("phrase", 40) % SLOTS
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(phrase, 40) % 32 as int))")
    found = phrases.groupBy(F.floor(slot / 32).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()  # no more rows than the table has words
    bits = np.zeros(SLOTS // 32, np.uint32)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def frequent_phrases(tokens: DataFrame, least: int) -> DataFrame:
    """(phrase, n) of all phrases of up to ``LONGEST`` words that occur ``least`` times or more."""
    spark, files = tokens.sparkSession, sorted(tokens.inputFiles())
    starts, counted, step = np.full(SLOTS, NEVER, np.uint8), None, 0
    starting = {0}  # steps in which phrases start: words do in the first
    while any(step - SHARDS < begun <= step for begun in starting):
        shard = files[step % SHARDS :: SHARDS]
        sent = spark.sparkContext.broadcast(zlib.compress(starts.tobytes(), 1))  # a table of fixed size
        new = _count_shard(spark.read.schema(tokens.schema).parquet(*shard) if shard else tokens.limit(0), step, sent)
        so_far = counted.union(new) if counted is not None else new
        total = so_far.groupBy("phrase", "begun").agg(F.sum("n").alias("n"))
        total = stored(total.where((F.col("n") >= least) | (F.col("begun") + SHARDS - 1 > step)), "phrase-counts")  # the rest is complete and rare
        sent.destroy()
        if counted is not None:
            discard(counted)
        counted = total
        known = np.unpackbits(_marked(counted.where(F.col("n") >= least)), bitorder="little").view(bool)
        known &= starts == NEVER
        step += 1
        if known.any():
            starts[known] = step
            starting.add(step)
    return counted.select("phrase", "n")


def _spelled_out(tokens: DataFrame, frequent: DataFrame) -> DataFrame:
    """Language and word hashes (0 if shorter) of each frequent phrase of two words or more.

    Nearly all of them occur in the first shard, so the others are searched only for the rest.
    """
    files, missing, found = sorted(tokens.inputFiles()), frequent, []
    for part in (files[::SHARDS], [file for i, file in enumerate(files) if i % SHARDS]):
        if part or not found:
            shard = tokens.sparkSession.read.schema(tokens.schema).parquet(*part) if part else tokens.limit(0)
            # Dealt by phrase at once, which serves both the distinct rows and the join.
            new = _occurrences(shard, missing).repartition("phrase").distinct().join(missing, "phrase")
            found.append(stored(new, "spelled-phrases"))
            missing = missing.join(found[-1].select("phrase"), "phrase", "left_anti")
    return reduce(DataFrame.union, found)


def _occurrences(tokens: DataFrame, phrases: DataFrame) -> DataFrame:
    """Language and word hashes of the ``phrases`` that occur, and of a few others; a phrase can come several times."""
    sent = tokens.sparkSession.sparkContext.broadcast(_marked(phrases))

    def spell(batches):
        known, names, held, many = np.unpackbits(sent.value, bitorder="little").view(bool), [], [], 0

        def distinct() -> np.ndarray:
            rows = np.concatenate(held)
            return rows[np.unique(rows[:, 0], return_index=True)[1]]

        def passed(rows: np.ndarray):
            for i in range(0, len(rows), PASSED):
                part = rows[i : i + PASSED]
                yield pa.record_batch([pa.array(part[:, 0]), pa.array(np.array(names, object)[part[:, 1]], pa.string()), *map(pa.array, part.T[2:])], ["phrase", "lang", *WORDS])

        for batch in slices(batches, TEXTS_AT_ONCE):
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            names += sorted(set(langs) - set(names))
            words, hashes, inside = phrase_hashes(langs, texts)
            lang = np.repeat([names.index(x) for x in langs], [len(t) // 8 for t in texts])
            for n in range(2, LONGEST + 1):
                places = np.flatnonzero(inside[n - 1] & known[slots(hashes[n - 1])])
                own = np.zeros((len(places), LONGEST + 2), np.int64)
                own[:, 0], own[:, 1] = hashes[n - 1][places].view(np.int64), lang[places]
                own[:, 2 : n + 2] = words[places[:, None] + np.arange(n)].view(np.int64)
                own = own[np.unique(own[:, 0], return_index=True)[1]]
                held.append(own)
                many += len(own)
            if many > 2 * HELD:
                held = [distinct()]
                many = len(held[0])
                if many > HELD:
                    yield from passed(held[0])
                    held, many = [], 0
        if held:
            yield from passed(distinct())

    return tokens.select("lang", "tokens").mapInArrow(spell, f"phrase long, lang string, {', '.join(f'{w} long' for w in WORDS)}")


WORDS = [f"word{i}" for i in range(1, LONGEST + 1)]
CUTS = [f"{part}{k}" for k in range(1, LONGEST) for part in ("first", "rest")]
INNER = [(m, i) for m in range(2, LONGEST) for i in range(LONGEST - m + 1)]  # length and place of the phrases in a longest one


def _taken_apart(phrases: DataFrame) -> DataFrame:
    """``phrases`` with the hashes of both parts of each cut, and of the phrases inside; null beyond their length."""
    inner = [f"inner{m}_{i}" for m, i in INNER]

    def take_apart(batches):
        for batch in slices(batches):
            words = np.zeros((batch.num_rows, LONGEST + 1), np.int64)  # ends with a break
            for i, name in enumerate(WORDS):
                words[:, i] = batch.column(name).to_numpy()
            size = (words != _BREAK).sum(axis=1)
            _, hashes, _ = phrase_hashes(batch.column("lang").to_pylist(), [row.tobytes() for row in words])
            at = np.arange(batch.num_rows) * (LONGEST + 1)
            part = lambda m, i: hashes[m - 1][np.minimum(at + i, len(hashes[m - 1]) - 1)].view(np.int64)
            columns = []
            for k in range(1, LONGEST):
                rest = np.zeros(len(at), np.int64)
                for n in range(k + 1, LONGEST + 1):
                    rest[size == n] = part(n - k, k)[size == n]
                columns += [pa.array(part(k, 0), mask=size <= k), pa.array(rest, mask=size <= k)]
            columns += [pa.array(part(m, i), mask=(m >= size) | (i + m > size)) for m, i in INNER]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, *CUTS, *inner])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in phrases.schema.fields)
    apart = phrases.mapInArrow(take_apart, ", ".join([fields, *(f"{c} long" for c in (*CUTS, *inner))]))
    cuts = F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"first{k}").alias("first"), F.col(f"rest{k}").alias("rest")) for k in range(1, LONGEST)))
    return apart.select("phrase", "lang", "n", F.array_compact(F.array(*(F.nullif(w, F.lit(_BREAK)) for w in WORDS))).alias("words"),
                        F.filter(cuts, lambda cut: cut["rest"].isNotNull()).alias("cuts"), F.array_compact(F.array(*inner)).alias("parts"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The phrases of two to four words that keep together best, for each language.

    Returns lang, rank, phrase, a (its count), l and r (the counts of its two
    parts at the weakest cut), n (all words of the language) and score, which
    is two million times a, divided by l + r. Phrases lie within a piece of
    text without punctuation and line ends; only A-Z are lower-cased. A null
    text counts as empty, a null lang as ``und``; each row of ``docs`` counts,
    repeated or not. Other columns than text and lang are ignored.
    """
    exact = lambda column: F.col(column).cast("decimal(38,0)")
    with small_batches(docs.sparkSession):
        tokens = stored(_tokens(docs), "word-hashes")
        frequent = frequent_phrases(tokens, least)
        phrases = stored(_taken_apart(_spelled_out(tokens, frequent)), "phrases")
        sizes = tokens.groupBy("lang").agg(F.sum("n_words").alias("all_words"))

        # The weakest cut of each phrase. Its parts are as frequent as itself, so they have been counted.
        counts = lambda part, name: frequent.select(F.col("phrase").alias(part), F.col("n").alias(name))
        cuts = phrases.select("phrase", F.col("n").alias("a"), F.inline("cuts")).join(counts("first", "l"), "first").join(counts("rest", "r"), "rest")
        cuts = cuts.withColumn("score", F.expr("(2000000BD * a) div (cast(l as decimal(38,0)) + r)"))
        weakest = cuts.groupBy("phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

        # Phrases that nearly always stand inside a longer one go.
        around = phrases.select(F.explode("parts").alias("phrase"), F.col("n").alias("longer")).groupBy("phrase").agg(F.max("longer").alias("longer"))
        kept = phrases.select("phrase", "lang", "words", "n").join(around, "phrase", "left")
        kept = kept.where(F.col("longer").isNull() | (exact("longer") * 100 < exact("n") * COVERED)).join(weakest, "phrase")

        words = kept.select("phrase", F.posexplode("words").alias("at", "hash"))
        texts = tokens.select(F.inline("words")).distinct()  # first, since every task has met the common words
        spelled = words.join(texts, "hash").groupBy("phrase").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("spelled"))
        ranked = stored(kept.join(spelled, "phrase").select("lang", F.col("spelled").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"), "collocations")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for share in ([F.pmod(F.xxhash64("phrase"), F.lit(64))], []):  # the best of each share first, so no task ranks a whole language
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *share).orderBy(*order))).where(F.col("rank") <= reported)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")


def document_collocations(spark, base_dir: str) -> DataFrame:
    """The 2000 best collocations of each language of the documents."""
    return collocations(read_table(spark, base_dir, "documents").select("text", "lang"))
