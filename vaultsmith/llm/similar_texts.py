"""Similarity join of texts by the Jaccard similarity of their word n-grams.

Every text becomes a sorted set of n-gram hashes. Texts with equal sets are one
class, and only one of each class goes on.

Sets are compared in tiles of similar size. A tile's bands of sizes set how
many n-grams two similar sets may differ in. The hash range is cut into more
segments than that, so similar sets agree on a whole segment, and a tile holds
the sets that do. Within a tile a bitmap of hashed n-grams comes first: each
n-gram flips a bit, so two sets differ in at least as many n-grams as their
bitmaps in bits. What passes is
settled by intersecting the sorted sets. No similar pair is left out.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsmith.llm.common import kept, read_table, slices, small_batches, text_bytes
from vaultsmith.operators.groups import connected_components
from vaultsmith.llm.word_rows import WordRows
from vaultsmith.sources.scratch import discard, stored

BAND = 1.5
BITMAP_WORDS = 16  # of 64 bits

#: Size of the filter that tells tasks which texts have a partner to meet (4 MB).
FILTER_BITS = 1 << 25

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


@cache
def band_edges() -> np.ndarray:
    """Sizes at which the bands begin."""
    return np.unique([int(BAND**i) for i in range(100)])


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_sets(words: WordRows, texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted n-gram hashes of each text; fewer words than ``width`` are one n-gram."""
    numbers, counts = words.of_texts(texts)
    hashes = words.rows[numbers]
    rolled = np.zeros(len(hashes), np.uint64)
    for back in range(width):
        many = max(0, len(hashes) - back)
        rolled[:many] = _mixed(rolled[:many] + hashes[back:])
    ends, sets = np.cumsum(counts), []
    for begin, end in zip(ends - counts, ends, strict=True):
        if end - begin >= width:
            sets.append(np.unique(rolled[begin : end - width + 1]))
        elif end > begin:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[begin:end].tobytes(), int(end - begin))], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def tile_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """The tiles of a set: it meets every set of at least ``percent`` similarity in one of them.

    If the smaller of two sets has m n-grams, they differ in at most
    d = m (100 - percent) / percent. Of k segments at least k - d are equal.
    Empty segments, which any two sets may share, count only for sets that
    have k - d of them or more.
    """
    size, edges, keys = len(grams), band_edges(), []
    lowest = -(-size * percent // 100)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(grams), dtype=np.uint64)])
    for band in range(*np.searchsorted(edges, [lowest, size], side="right") - [1, 0]):
        differ = int(edges[band + 1] - 1) * (100 - percent) // percent
        if not differ:
            continue  # only equal sets are similar enough
        segments = differ + 1 + differ // (25 if percent >= 88 else 8)
        borders = np.arange(segments + 1, dtype=np.float64) * (2.0**64 / segments)
        at = np.searchsorted(grams, borders[1:-1].astype(np.uint64))
        at = np.concatenate([[0], at, [size]])
        key = _mixed(sums[at[1:]] - sums[at[:-1]] + np.arange(segments, dtype=np.uint64) * _MIX) + np.uint64(band)
        full = at[1:] > at[:-1]
        keys.append(key[full] if segments - full.sum() < segments - differ else key)
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def bitmap(grams: np.ndarray) -> np.ndarray:
    """For each slot whether an odd number of n-grams fall on it.

    What two sets share cancels out, however much it is, so only their difference fills the bits in which they differ.
    """
    slots = (_mixed(grams) >> np.uint64(40)) % np.uint64(BITMAP_WORDS * 64)
    return np.packbits(np.bincount(slots.astype(np.int64), minlength=BITMAP_WORDS * 64).astype(np.uint8) & 1).view(np.int64)


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def describe(batches):
        words = kept("word hashes", lambda: WordRows(_word_hashes))
        for batch in slices(batches):
            sets = ngram_sets(words, batch.column(1).to_pylist(), width)
            keys = [tile_keys(s, percent).view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, keys)])
            yield pa.record_batch(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))],
                ["doc_id", "n_shingles", "digest", "tiles"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(describe, "doc_id long, n_shingles long, digest binary, tiles array<long>")


def _sets_of(members: DataFrame, docs: DataFrame, width: int, whole: bool) -> DataFrame:
    """Set sizes with bitmaps, or the ``whole`` sets, of the texts whose ids are in ``members``, and of a few others.

    Every task knows the ids by a filter of fixed size, so texts are not
    shuffled to find them. The fuller the filter, the more others pass.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    held = members.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 32).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toPandas()
    members_of = np.zeros(FILTER_BITS // 32, np.uint32)
    members_of[held["at"].astype(int)] = held["bits"]

    def describe(batches):
        words = kept("word hashes", lambda: WordRows(_word_hashes))
        for batch in slices(batches):
            slots = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((members_of[slots // 32] >> (slots % 32).astype(np.uint32)) & 1 == 1))
            if not batch.num_rows:
                continue
            sets = ngram_sets(words, batch.column(1).to_pylist(), width)
            if whole:
                yield pa.record_batch([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "grams"])
                continue
            bits = np.concatenate([bitmap(s) for s in sets])
            yield pa.record_batch(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BITMAP_WORDS, pa.int32()), pa.array(bits))],
                ["doc_id", "size", "bits"])

    result = "doc_id long, grams binary" if whole else "doc_id long, size long, bits array<long>"
    return docs.select(F.col("doc_id").cast("long"), text_bytes(), slot).mapInArrow(describe, result)


def _may_be_similar(percent: int):
    """Similar sets differ in a bounded number of n-grams, so their bitmaps do as well."""
    differ = F.aggregate(F.zip_with("a.bits", "b.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    sizes = F.col("a.size") + F.col("b.size")
    return (F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent) & (differ * (100 + percent) <= sizes * (100 - percent))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def _similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough, stored."""

    def settle(batches):
        for batch in slices(batches):
            a, b, first, second = (batch.column(i).to_pylist() for i in range(4))
            keep = []
            for x, y in zip(first, second, strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int((x[at] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"]).filter(pa.array(keep))

    pairs = stored(pairs, "pairs-to-settle")
    sets = stored(_sets_of(_ends(pairs), docs, width, whole=True), "whole-sets")
    full = pairs.join(sets.alias("x"), F.col("x.doc_id") == F.col("a")).join(sets.alias("y"), F.col("y.doc_id") == F.col("b"))
    links = stored(full.select("a", "b", F.col("x.grams").alias("of_a"), F.col("y.grams").alias("of_b")).mapInArrow(settle, "a long, b long"), "links")
    discard(sets)
    return links


def similar_texts(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Per document doc_id, n_shingles (its set's size) and component_id.

    Texts link if 100 x common n-grams >= ``percent`` x all n-grams of both.
    component_id is the smallest doc_id reachable by links, itself included.
    Null texts and texts without words have size 0 and no link. ``docs``
    (doc_id, text) is read several times; doc_id must be unique.
    """
    with small_batches(docs.sparkSession):  # a row can carry the whole sets of two long texts
        return _grouped(docs, width, percent)


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    sets = stored(_sets(docs, width, percent), "ngram-sets")
    classes = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.any_value("tiles").alias("tiles"))
    in_tile = Window.partitionBy("tile").orderBy("first")
    tiles = classes.select("first", F.explode("tiles").alias("tile")).withColumn("centre", F.min("first").over(in_tile))
    tiles = stored(tiles.where("centre < first"), "tiles")
    classes = stored(classes.select("digest", "first"), "classes")
    described, sets = sets, stored(sets.select("doc_id", "n_shingles", "digest"), "set-sizes")
    discard(described)  # the tile keys take most of the room

    # First each tile's smallest member against all others.
    pairs = stored(tiles.select(F.col("centre").alias("a"), F.col("first").alias("b")).distinct(), "pairs")
    light = stored(_sets_of(_ends(pairs), docs, width, whole=False), "bitmaps")
    both = pairs.join(light.alias("a"), F.col("a.doc_id") == pairs.a).join(light.alias("b"), F.col("b.doc_id") == pairs.b)
    links = _similar(both.where(_may_be_similar(percent)).select(pairs.a, pairs.b), docs, width, percent)
    found = connected_components(links)

    # Then, in tiles that this has not joined into one component, all others that are still apart.
    own = tiles.join(found, F.col("first") == F.col("node"), "left").select("tile", "first", F.coalesce("component", "first").alias("component"))
    apart = own.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum(F.xxhash64("first").cast("decimal(38,0)")).alias("group")).where("low < high")
    apart = apart.groupBy("group").agg(F.min("tile").alias("tile"))  # tiles with the same members
    rest = own.join(apart.select("tile"), "tile").join(light.withColumnRenamed("doc_id", "first"), "first")
    rest = stored(rest, "tiles-apart")
    left, right = rest.alias("a"), rest.alias("b")
    more = left.join(right, (F.col("a.tile") == F.col("b.tile")) & (F.col("a.first") < F.col("b.first")) & (F.col("a.component") != F.col("b.component")) & _may_be_similar(percent))
    more = more.select(F.col("a.first").alias("a"), F.col("b.first").alias("b")).distinct()
    more = _similar(more, docs, width, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    shared = classes.select("digest", "first").join(found, F.col("first") == F.col("node"), "left")
    shared = shared.select("digest", F.coalesce("component", "first").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "digest").join(shared, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"))
