"""Best-fit packing of tokenised documents into sequences of a fixed length.

Pieces of equal length are interchangeable, so each bulk step places a whole
length class: it takes the longest class left, finds the smallest gaps it
fits (the successor in the sorted gaps), fills them rank by rank, and returns
the smaller gaps to the sorted set. The steps need only the number of pieces
per length, at most one number per token position of a sequence; every piece
then finds its place by its length and rank, in parallel. Pieces that fill a
sequence need neither a rank nor a gap.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsmith.llm.common import binary_array, read_table, slices, text_bytes
from vaultsmith.llm.token_ids import word_ids
from vaultsmith.sources.scratch import stored

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"

#: Pieces, about, that are ranked together. A length that a third of all
#: documents have is ranked in as many shares as that takes.
PIECES_OF_A_SHARE = 20_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str = TOKENIZER, longest: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``longest``.

    Each text is followed by ``end_id``; a null or empty text is that id alone.
    ``start`` counts the document's ids before the piece, ``ids`` holds
    little-endian 32-bit integers. Other columns of ``docs`` are ignored.
    """

    def cut(batches):
        ids_of, end, size = word_ids(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * longest
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = ids_of.of_text(text) + end
                rows += [(doc, at // size, at // 4, ids[at : at + size]) for at in range(0, len(ids), size)]
            doc_ids, piece, start, ids = zip(*rows, strict=True)
            yield pa.record_batch(
                [pa.array(doc_ids, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), binary_array(ids)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(cut, PIECES)


def fill_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, first sequence, offset).

    Pieces of a length with ranks from ``first rank`` on go to the sequences
    from ``first sequence`` on, one each, until the next row of that length.
    """
    gaps: dict[int, list[tuple[int, int]]] = {capacity: []}  # free tokens: runs (first sequence, how many)
    sizes: list[int] = []  # of open gaps, sorted
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                gaps.setdefault(capacity, []).append((opened, new))
                insort(sizes, capacity)
                opened += new
                continue
            free = sizes[at]
            first, many = gaps[free].pop()
            placed = min(left, many)
            plan.append((length, rank, first, capacity - free))
            if placed < many:
                gaps[free].append((first + placed, many - placed))
            elif not gaps[free]:
                sizes.pop(at)
            if free > length:
                if not gaps.setdefault(free - length, []):
                    insort(sizes, free - length)
                gaps[free - length].append((first, placed))
            rank, left = rank + placed, left - placed
    return np.array(plan, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` (doc_id, piece, length and others) is read several times, so it
    should be a stored table; names that begin with two underscores are taken. Every length must be from 1 to ``capacity``. Repeated
    rows are placed one by one. The pieces of a sequence lie side by side from
    offset 0. Columns named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sizes = {r["length"]: r["count"] for r in pieces.groupBy("length").count().where(f"length between 1 and {capacity}").collect()}
    if (many := sum(sizes.values())) < pieces.count():
        raise ValueError(f"a piece is empty or longer than {capacity}")
    full = pieces.where(F.col("length") == capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    plan = fill_plan({n: count for n, count in sizes.items() if n < capacity}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    longest_class = max(sizes.values(), default=0) + 1
    keys = plan[:, 0] * longest_class + plan[:, 1]

    def place(batches):
        for batch in batches:
            *kept, rank = (batch.column(name) for name in batch.schema.names)
            length, rank = (x.to_numpy(zero_copy_only=False) for x in (batch.column("length"), rank))
            row = np.searchsorted(keys, length * longest_class + rank, side="right") - 1
            yield pa.record_batch(
                [*kept, pa.array(plan[row, 2] + rank - plan[row, 1]), pa.array(plan[row, 3])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    share, place_in_share, before = (f"__{x}" for x in ("share", "place_in_share", "before"))
    shares = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(-(-many // PIECES_OF_A_SHARE) or 1))
    rest = pieces.where(F.col("length") < capacity).withColumn(share, shares)
    counted = rest.groupBy("length", share).agg(F.count("*").alias(before))
    earlier = Window.partitionBy("length").orderBy(share).rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    ranked = rest.withColumn(place_in_share, F.row_number().over(Window.partitionBy("length", share).orderBy("doc_id", "piece"))).join(counted, ["length", share])
    ranked = ranked.select(*pieces.columns, (F.col(before) + F.col(place_in_share) - 1).alias("__rank"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return full.union(ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: one row each, with the ids of its pieces in order.

    ``doc_ids``, ``starts`` and ``offsets`` tell for each piece its document,
    how many of the document's ids come before it, and its place in ``ids``.
    """
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "ids")))  # at most SEQUENCE_TOKENS pieces
    return packed.groupBy("sequence_id").agg(inside.alias("inside")).select(
        "sequence_id",
        F.col("inside.doc_id").alias("doc_ids"),
        F.col("inside.start").alias("starts"),
        F.col("inside.offset").alias("offsets"),
        F.aggregate("inside.ids", F.lit(b""), lambda ids, more: F.concat(ids, more)).alias("ids"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Every document's pieces with their ids and their place in the packed sequences.

    Returns doc_id, piece, start, length, ids, sequence_id and offset. An empty
    table gives an empty result.
    """
    return pack(stored(token_pieces(docs), "token-pieces"))


def packed_documents(spark, base_dir: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, base_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
