"""Ranked search by words: the best documents for each text of a query set.

The documents' occurrences of query words are gathered once, with the figures
that the ranking needs of the whole corpus. Each task then turns its documents
into segments: inverted lists in packed blocks, each with its highest score.

A query is answered after Block-Max MaxScore. Its words are taken by their
highest possible score in the segment. While a document that has none of the
words so far could still enter the best, a word's list is essential and read
whole. From then on only documents already found matter: a block's highest
score tells which of them can't enter any more, and blocks that hold none of
the rest are never unpacked. The segments' best are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsmith.llm.common import binary_array, read_table, slices, small_batches, text_bytes
from vaultsmith.sources.scratch import stored

BEST = 10

#: Postings of a block.
BLOCK = 128

#: Documents of a segment. Their places must fit 16 bits.
SEGMENT = 1 << 16

#: Queries that are answered in one pass over the documents.
QUERIES_AT_ONCE = 2000

#: How far a document's length counts, in per cent.
LENGTH_SHARE = 75

_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters; A-Z are lower-cased."""
    return text.lower().translate(_LETTERS).split()


def _occurrences(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and the codes and counts of those that are ``known``."""
    sent, many = docs.sparkSession.sparkContext.broadcast(known), len(known)

    def count(batches):
        code = sent.value
        for batch in slices(batches):
            words = [terms(text) for text in batch.column(1).to_pylist()]
            sizes = np.array([len(w) for w in words], np.int64)
            codes = np.fromiter((code.get(w, -1) for own in words for w in own), np.int64, int(sizes.sum()))
            of = np.repeat(np.arange(len(words)), sizes)
            pairs, times = np.unique((of * many + codes)[codes >= 0], return_counts=True)
            borders = np.searchsorted(pairs, np.arange(1, len(words)) * many)
            columns = [[x.astype(np.int32).tobytes() for x in np.split(values, borders)] for values in (pairs % max(many, 1), times)]
            yield pa.record_batch([batch.column(0), pa.array(sizes), *map(binary_array, columns)], ["doc_id", "size", "codes", "times"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(count, "doc_id long, size long, codes binary, times binary")


def _documents_with(occurrences: DataFrame, many: int) -> np.ndarray:
    """In how many documents each known term occurs."""

    def count(batches):
        total = np.zeros(many, np.int64)
        for batch in slices(batches):
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=many)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["code", "n"])

    found = occurrences.select("codes").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(many, np.int64)
    total[found["code"].to_numpy(int)] = found["n"]
    return total


def saturated(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * times) // (1000 * times + 8 * norm)


class Segment:
    """Inverted lists of up to ``SEGMENT`` documents."""

    def __init__(self, norm: np.ndarray, places: np.ndarray, codes: np.ndarray, times: np.ndarray, many: int):
        self.norm = norm
        order = np.argsort(codes, kind="stable")  # places stay ascending
        codes, places, times = codes[order], places[order], times[order]
        self.begin = np.searchsorted(codes, np.arange(many + 1))
        self.packed = places.astype(np.uint16)
        self.times = times.astype(np.int32)
        scores = saturated(times, norm[places])
        lengths = np.diff(self.begin)
        self.first_block = np.concatenate([[0], np.cumsum(-(-lengths // BLOCK))])
        within = np.arange(self.first_block[-1]) - np.repeat(self.first_block[:-1], np.diff(self.first_block))
        self.block_begin = np.repeat(self.begin[:-1], np.diff(self.first_block)) + within * BLOCK
        self.block_end = np.minimum(self.block_begin + BLOCK, np.repeat(self.begin[1:], np.diff(self.first_block)))
        self.block_last = self.packed[self.block_end - 1].astype(np.int64)
        self.block_best = np.maximum.reduceat(scores, self.block_begin) if len(scores) else np.empty(0, np.int64)
        self.best = np.zeros(many, np.int64)
        held = lengths > 0
        if held.any():
            self.best[held] = np.maximum.reduceat(self.block_best, self.first_block[:-1][held])

    def blocks(self, code: int) -> slice:
        return slice(self.first_block[code], self.first_block[code + 1])

    def unpack(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and saturated counts of the postings in some blocks."""
        sizes = end - begin
        at = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        places = self.packed[at].astype(np.int64)
        return places, saturated(self.times[at].astype(np.int64), self.norm[places])

    def search(self, query: list[tuple[int, int]], best: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that can be among the ``best`` for (code, weight) pairs."""
        bounds = sorted(((int(self.best[code]) * weight, code, weight) for code, weight in query if self.best[code] and weight), reverse=True)
        left = sum(bound for bound, _, _ in bounds)  # what the words not yet read can add
        scores, found, least = np.zeros(len(self.norm), np.int64), None, 1
        for bound, code, weight in bounds:
            own = self.blocks(code)
            begin, end = self.block_begin[own], self.block_end[own]
            if left >= least:  # an essential list: it can bring new documents
                places, values = self.unpack(begin, end)
                scores[places] += weight * values
                held, left = None, left - bound
            else:
                left -= bound
                if found is None:
                    found = np.flatnonzero(scores)
                found = found[scores[found] + left + bound >= least]
                block = np.searchsorted(self.block_last[own], found)
                inside = block < len(begin)
                most = np.zeros(len(found), np.int64)
                most[inside] = weight * self.block_best[own][block[inside]]
                able = scores[found] + left + most >= least
                found, block = found[able], np.unique(block[able & inside])
                if len(block):
                    places, values = self.unpack(begin[block], end[block])
                    held = np.isin(places, found, assume_unique=True)
                    scores[places[held]] += weight * values[held]
            reached = scores if found is None else scores[found]
            if len(reached) > best:
                least = max(least, int(np.partition(reached, -best)[-best]))
        found = np.flatnonzero(scores) if found is None else found
        found = found[scores[found] >= least]
        return found, scores[found]


RESULT = "query int, doc_id long, score long"


def _answers(occurrences: DataFrame, queries: list[list[tuple[int, int]]], many: int, n_docs: int, n_terms: int, best: int) -> DataFrame:
    sent = occurrences.sparkSession.sparkContext.broadcast(queries)

    def answer(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, sizes, codes, times = (pa.concat_arrays([b.column(i) for b in rows]) for i in range(4))
        norm = 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes.to_numpy() * n_docs) // max(n_terms, 1)
        codes, times = codes.to_pylist(), times.to_pylist()
        places = np.repeat(np.arange(len(norm)), [len(c) // 4 for c in codes])
        codes, times = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in (codes, times))
        segment, order = Segment(norm, places, codes, times, many), ids.fill_null(2**63 - 1).to_numpy()
        query, place, score = [], [], []
        for i, own in enumerate(sent.value):
            found, scores = segment.search(own, best)
            first = np.lexsort((order[found], -scores))[:best]
            query.append(np.full(len(first), i))
            place.append(found[first])
            score.append(scores[first])
        query, place, score = (np.concatenate([np.empty(0, np.int64), *x]) for x in (query, place, score))
        return pa.record_batch([pa.array(query.astype(np.int32)), ids.take(pa.array(place)), pa.array(score)], ["query", "doc_id", "score"])

    def search(batches):
        rows, held = [], 0
        for batch in slices(batches):
            if held and held + batch.num_rows > SEGMENT:
                yield answer(rows)
                rows, held = [], 0
            rows.append(batch)
            held += batch.num_rows
        if held:
            yield answer(rows)

    return occurrences.mapInArrow(search, RESULT)


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each row of ``queries`` (item_id, text), as item_id, rank, doc_id and score.

    Only scores above 0 count; equal ones go by ascending doc_id, null last.
    Null texts have no terms. Rows of ``docs`` (doc_id, text) and ``queries``
    that repeat an id are ranked and answered as rows of their own. Queries are
    taken in blocks of about ``QUERIES_AT_ONCE``, each with one pass over the documents.
    """
    spark, parts = docs.sparkSession, []
    own = queries.select(F.col("item_id").cast("long").alias("item_id"), text_bytes().alias("text"))
    shares, before = max(-(-own.count() // QUERIES_AT_ONCE), 1), 0
    with small_batches(spark):
        for share in range(shares):
            items = own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shares)) == share).collect()  # about QUERIES_AT_ONCE
            wanted = [Counter(terms(bytes(item.text))) for item in items]
            known = {term: code for code, term in enumerate(sorted(set().union(*wanted)))}
            occurrences = stored(_occurrences(docs, known), "occurrences")
            n_docs, n_terms = occurrences.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
            weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in _documents_with(occurrences, len(known))]
            asked = [[(known[term], times * weights[known[term]]) for term, times in own.items()] for own in wanted]
            found = stored(_answers(occurrences, asked, len(known), n_docs, n_terms, best), "answers")
            ids = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], "query int, item_id long")
            parts.append(found.join(ids, "query").withColumn("query", F.col("query") + before))
            before += len(items)
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.union(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    return search(docs.select("doc_id", "text"), items.select("item_id", "text"))
