"""Removes passages that occur more than once in a corpus, byte by byte.

A byte goes if a string of ``LEAST`` bytes covers it that also starts somewhere
else. The suffixes of all bytes would take many times the room of the corpus,
so only some are sorted: those at anchors, the places with the least hash of a
short string among all places of a window. Equal windows have an anchor at the
same place, so every repeat shares one.

Anchors whose whole surroundings are equal need no comparison. The rest meet
by their short string, as an enhanced suffix array: sorted by what follows
them, with the lengths of common prefixes between neighbours. A stack scan
walks the tree of common-prefix intervals from the leaves up. The sorted left
contexts of an interval tell how far its members agree to the left, and where
they differ; so each node gives its maximal repeats with all their occurrences.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.llm.common import binary_array, read_table, slices, small_batches, text_bytes
from vaultsmith.sources.scratch import discard, stored

LEAST = 200
SHORT = 64  # bytes of an anchor's string; a power of two
WINDOW = LEAST - SHORT  # places of a window besides the first

#: Anchors of one string that a task compares. Where more have different
#: surroundings, their windows are counted one by one across all tasks.
MOST_TOGETHER = 4000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(200).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of strings from those of their two halves."""
    out = first * _MIX
    out += second
    out ^= out >> np.uint64(29)
    out *= _MIX
    return out


def short_hashes(text: np.ndarray) -> np.ndarray:
    """The hash of the ``SHORT`` bytes from each place on."""
    hashes, size = _BYTES[text], 1
    while size < SHORT:
        hashes, size = _joined(hashes[:-size], hashes[size:]), 2 * size
    return hashes


def _extremes(values: np.ndarray, pick) -> np.ndarray:
    """The least (or greatest) of each run of WINDOW + 1 values."""
    size = 1
    while 2 * size <= WINDOW + 1:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = WINDOW + 1 - size
    return pick(values[: len(values) - rest], values[rest:])


def find_anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """For each anchor its text's number, its place, the hash of its string and that of its surroundings."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    if len(text) < LEAST:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes = short_hashes(text)
    least = _extremes(hashes, np.minimum)
    inside = np.zeros(len(text) + 1, np.int8)  # 1 where a window starts that ends in the same text
    long = sizes >= LEAST
    np.add.at(inside, (ends - sizes)[long], 1)
    np.add.at(inside, ends[long] - LEAST + 1, -1)
    least[np.cumsum(inside[: len(least)]) == 0] = 0
    edge = np.zeros(WINDOW, np.uint64)
    at = np.flatnonzero((_extremes(np.concatenate([edge, least, edge]), np.maximum) == hashes) & (hashes > 0))
    of = np.searchsorted(ends, at, side="right")
    begin, end = ends[of] - sizes[of], ends[of]
    left, right = np.maximum(at - WINDOW, begin), np.minimum(at + LEAST, end)
    around = (at - left).astype(np.uint64) * np.uint64(1000) + (right - left).astype(np.uint64)
    for step in range(0, WINDOW + LEAST, SHORT):
        around = _joined(around, hashes[np.minimum(left + step, right - SHORT)])
    return of, at - begin, hashes[at], around


def _common(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def repeats_of_group(lefts: list[bytes], rights: list[bytes], least: int = LEAST) -> list[tuple[int, int, int]]:
    """(member, bytes to the left, bytes to the right) of the maximal repeats of at least ``least`` bytes.

    ``rights`` holds what each member is followed by, ``lefts`` what comes
    before it, read backwards.
    """
    found: list[tuple[int, int, int]] = []

    def merge(a: list, b: list, depth: int) -> list:
        """Both intervals' left contexts, sorted; neighbours that agree far enough are repeats."""
        if len(a) < len(b):
            a, b = b, a
        for own in b:
            at = bisect_left(a, own)
            for other in a[max(at - 1, 0) : at + 1]:
                back = _common(own[0], other[0])
                if back + depth >= least:
                    found.append((own[1], back, depth))
                    found.append((other[1], back, depth))
            a.insert(at, own)
        return a

    order = sorted(range(len(rights)), key=rights.__getitem__)
    stack: list[tuple[int, list]] = []  # common prefix with the interval below, left contexts
    for before, own in zip([None, *order], order, strict=False):
        shared = 0 if before is None else _common(rights[before], rights[own])
        while len(stack) > 1 and stack[-1][0] >= shared:
            depth, members = stack.pop()
            stack[-1] = (stack[-1][0], merge(stack[-1][1], members, depth))
        stack.append((shared, [(lefts[own], own)]))
    while len(stack) > 1:
        depth, members = stack.pop()
        stack[-1] = (stack[-1][0], merge(stack[-1][1], members, depth))
    return found


SPANS = "row long, start long, end long"


def _anchors(rows: DataFrame) -> DataFrame:
    def describe(batches):
        for batch in slices(batches):
            of, at, short, around = find_anchors(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0).take(pa.array(of)), pa.array(at), pa.array(short.view(np.int64)), pa.array(around.view(np.int64))], ["row", "at", "short", "around"])

    return rows.mapInArrow(describe, "row long, at long, short long, around long")


def _surroundings(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchors`` (row, at and others) with the bytes before, read backwards, and after each."""
    places = anchors.groupBy("row").agg(F.collect_list(F.struct("short", "at", "copies", "together")).alias("anchors"))

    def cut(batches):
        for batch in slices(batches):
            out = []
            for row, text, anchors in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                out += [(a["short"], row, a["at"], a["copies"], a["together"], text[max(a["at"] - WINDOW, 0) : a["at"]][::-1], text[a["at"] : a["at"] + LEAST]) for a in anchors]
            short, row, at, copies, together, before, after = zip(*out, strict=True)
            yield pa.record_batch(
                [*(pa.array(x, pa.int64()) for x in (short, row, at, copies, together)), binary_array(before), binary_array(after)],
                ["short", "row", "at", "copies", "together", "before", "after"])

    return rows.join(places, "row").dropDuplicates(["row"]).select("row", "text", "anchors").mapInArrow(cut, "short long, row long, at long, copies long, together long, before binary, after binary")


def _compared(anchors: DataFrame) -> DataFrame:
    """The repeats among anchors of one string, as spans."""

    def compare(batches):
        held: list[tuple] = []  # the anchors of the last string, of which more may come

        def spans(groups: list[list[tuple]]):
            out = []
            for group in groups:
                if len(group) > 1:
                    for i, back, on in repeats_of_group([g[3] for g in group], [g[4] for g in group]):
                        out.append((group[i][1], group[i][2] - back, group[i][2] + on))
            row, start, end = zip(*set(out), strict=True) if out else ((), (), ())
            return pa.record_batch([pa.array(x, pa.int64()) for x in (row, start, end)], ["row", "start", "end"])

        for batch in slices(batches):
            groups: list[list[tuple]] = [held]
            for own in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if groups[-1] and groups[-1][0][0] != own[0]:
                    groups.append([])
                groups[-1].append(own)
            held = groups.pop()
            yield spans(groups)
        yield spans([held])

    return anchors.select("short", "row", "at", "before", "after").repartition("short").sortWithinPartitions("short").mapInArrow(compare, SPANS)


def _counted(anchors: DataFrame) -> DataFrame:
    """The repeated windows around anchors whose string very many others share, as spans."""

    def windows(batches):
        for batch in slices(batches):
            found = []
            for row, at, copies, before, after in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                text = np.frombuffer(before[::-1] + after, np.uint8)
                many = min(len(text) - LEAST, len(before)) + 1
                if many > 0:
                    hashes = short_hashes(text)
                    whole = hashes[:many]
                    for step in (SHORT, 2 * SHORT, LEAST - SHORT):
                        whole = _joined(whole, hashes[step : step + many])
                    found.append((np.full(many, row), at - len(before) + np.arange(many), np.full(many, copies), whole.view(np.int64)))
            columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 4
            yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["row", "start", "copies", "window"])

    every = stored(anchors.select("row", "at", "copies", "before", "after").mapInArrow(windows, "row long, start long, copies long, window long"), "windows")
    place = F.xxhash64("row", "start")
    repeated = every.groupBy("window").agg(F.min(place).alias("one"), F.max(place).alias("other"), F.max("copies").alias("copies")).where("one < other or copies > 1")
    return every.join(repeated.select("window"), "window", "left_semi").select("row", "start", (F.col("start") + LEAST).alias("end"))


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Spans (row, start, end) that together cover all repeated bytes of ``rows`` (row long, text binary).

    Spans can overlap, and can end behind the text. Rows of equal number must
    have equal texts; each counts as an occurrence. Texts under ``LEAST`` bytes
    have no span.
    """
    anchors = stored(_anchors(rows), "anchors")
    kinds = stored(anchors.groupBy("short", "around").agg(F.count("*").alias("copies"), F.min("row").alias("row"), F.min("at").alias("at")), "anchor-kinds")

    # Equal surroundings: every window around the anchor is repeated.
    equal = stored(anchors.join(kinds.where("copies > 1").select("short", "around"), ["short", "around"], "left_semi"), "equal-anchors")
    discard(anchors)
    spans = equal.select("row", F.greatest(F.col("at") - WINDOW, F.lit(0)).alias("start"), (F.col("at") + LEAST).alias("end"))

    # The same string in different surroundings: one anchor of each kind is compared.
    groups = kinds.groupBy("short").agg(F.count("*").alias("together")).where("together > 1")
    copied = equal.groupBy("short", "around").agg(F.count("*").alias("copies"), F.min(F.struct("row", "at")).alias("first"))
    unlike = kinds.where("copies = 1").select("short", "copies", "row", "at").union(copied.select("short", "copies", "first.row", "first.at"))
    around = stored(_surroundings(rows, unlike.join(groups, "short")), "surroundings")
    discard(kinds)
    compared = stored(_compared(around.where(F.col("together") <= MOST_TOGETHER)), "compared-spans")
    counted = stored(_counted(around.where(F.col("together") > MOST_TOGETHER)), "counted-spans")
    discard(around)
    return spans.union(compared).union(counted)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document doc_id, n_bytes, the ``removed`` spans of bytes and what is ``kept``.

    Removed is each byte of the UTF-8 text that a string of ``LEAST`` bytes
    covers which starts elsewhere too, in the same or another document. A null
    text counts as empty. Rows are told apart by doc_id and text, so ids may be
    null or repeat; equal rows repeat each other. Other columns are ignored.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", text_bytes().alias("text"))

    def cut(batches):
        for batch in slices(batches):
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                sizes.append(len(text))
                runs: list[list[int]] = []
                for span in sorted((s["start"], min(s["end"], len(text))) for s in spans or ()):
                    if runs and span[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span[1])
                    else:
                        runs.append([*span])
                borders = [0, *(x for run in runs for x in run), len(text)]
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), spans, binary_array(kept)], ["doc_id", "n_bytes", "removed", "kept"])

    with small_batches(docs.sparkSession):
        spans = repeated_spans(rows.select("row", "text")).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        cleaned = rows.withColumn("doc_id", F.col("doc_id").cast("long")).join(spans, "row", "left").select("doc_id", "text", "spans")
        return stored(cleaned.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"), "without-repeats")


def documents_without_repeats(spark, base_dir: str) -> DataFrame:
    """How much of every document repeats, and a digest of the rest."""
    cleaned = without_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
