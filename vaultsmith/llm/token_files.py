"""Token ids as Arrow files of equal-length sequences with random access.

A file holds record batches of fixed-size lists: ``ids``, ``mask`` (false for
padding at the end of the file) and ``ends`` (true at each document's last
token). A reader maps the file into memory, and any sequence is a slice of it
without a copy. A second file beside it lists the documents in order.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsmith.llm.common import ROWS_AT_ONCE, read_table, slices, text_bytes
from vaultsmith.llm.token_ids import word_ids
from vaultsmith.session import fresh_folder
from vaultsmith.sources.scratch import stored

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"


def _lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), width)


class SequenceWriter:
    """Writes one file; documents follow each other across sequence borders."""

    def __init__(self, folder: str, wide: bool, width: int):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(root, recursive=True)
        self.path, self.width, self.type = f"{root}/{uuid.uuid4().hex}", width, np.dtype("<u4" if wide else "<u2")
        item = pa.from_numpy_dtype(self.type)
        self.schema = pa.schema([("ids", pa.list_(item, width)), ("mask", pa.list_(pa.bool_(), width)), ("ends", pa.list_(pa.bool_(), width))])
        self.out = self.files.open_output_stream(f"{self.path}.arrow")
        self.writer = pa.ipc.new_file(self.out, self.schema)
        self.docs: list[int] = []
        self.ids, self.ends, self.tokens = np.empty(0, self.type), np.empty(0, bool), 0

    def add(self, docs: list[int], texts: list[np.ndarray]) -> None:
        self.docs += docs
        ends = np.zeros(sum(map(len, texts)), bool)
        ends[np.cumsum([len(x) for x in texts]) - 1] = True
        self.tokens += len(ends)
        self.ids, self.ends = np.concatenate([self.ids, *texts], dtype=self.type, casting="unsafe"), np.concatenate([self.ends, ends])
        self._flush(len(self.ids) // self.width * self.width)

    def _flush(self, n: int, tokens: int | None = None) -> None:
        if n:
            mask = np.arange(n) < (n if tokens is None else tokens)
            self.writer.write_batch(pa.record_batch([_lists(x[:n], self.width) for x in (self.ids, mask, self.ends)], schema=self.schema))
            self.ids, self.ends = self.ids[n:], self.ends[n:]

    def close(self) -> None:
        if rest := len(self.ids):
            self.ids, self.ends = np.pad(self.ids, (0, self.width - rest)), np.pad(self.ends, (0, self.width - rest))
            self._flush(self.width, rest)
        self.writer.close()
        self.out.close()
        with self.files.open_output_stream(f"{self.path}.docs") as out, pa.ipc.new_file(out, pa.schema([("doc_id", pa.int64())])) as index:
            index.write_batch(pa.record_batch([pa.array(self.docs, pa.int64())], ["doc_id"]))


class SequenceReader:
    """Random access to the sequences of one file."""

    def __init__(self, folder: str, name: str):
        files, root = fs.FileSystem.from_uri(folder)
        local = isinstance(files, fs.LocalFileSystem)
        opened = [pa.memory_map(f"{root}/{name}{x}") if local else files.open_input_file(f"{root}/{name}{x}") for x in (".arrow", ".docs")]
        self.batches, self.index = map(pa.ipc.open_file, opened)
        self.doc_ids = self.index.get_batch(0).column(0)

    def batch(self, i: int) -> dict[str, np.ndarray]:
        """ids, mask and ends of a batch, a row for each sequence; ids are not copied."""
        batch = self.batches.get_batch(i)
        width = batch.schema.field("ids").type.list_size
        return {x: batch.column(x).flatten().to_numpy(zero_copy_only=x == "ids").reshape(-1, width) for x in ("ids", "mask", "ends")}

    def documents(self):
        """Each document's id and token ids, in order."""
        at, open_part = 0, []
        for i in range(self.batches.num_record_batches):
            batch = self.batch(i)
            ids = batch["ids"].ravel()[batch["mask"].ravel()]
            begin = 0
            for end in np.flatnonzero(batch["ends"].ravel()) + 1:
                yield self.doc_ids[at].as_py(), np.concatenate([*open_part, ids[begin:end]])
                at, begin, open_part = at + 1, end, []
            open_part.append(ids[begin:])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str = TOKENIZER, end_id: int = 1, width: int = SEQUENCE_TOKENS) -> DataFrame:
    """Writes all documents in ascending doc_id order; returns file, first_doc, n_tokens.

    Files hold consecutive ranges of doc_id and get new names, so a repeated
    task leaves a file that no returned row names. A null text counts as
    empty and gives ``end_id`` alone; an empty table gives no file.
    """

    def write(batches):
        ids_of, end, writer = word_ids(tokenizer), np.array([end_id], "<u4").tobytes(), None
        for batch in slices(batches):
            writer = writer or SequenceWriter(folder, ids_of.tokenizer.get_vocab_size() > 1 << 16, width)
            texts = [np.frombuffer(ids_of.of_text(text) + end, "<u4") for text in batch.column(1).to_pylist()]
            writer.add(batch.column(0).to_pylist(), texts)
        if writer:
            writer.close()
            yield pa.record_batch([[writer.path.rpartition("/")[2]], [writer.docs[0]], [writer.tokens]], ["file", "first_doc", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "file string, first_doc long, n_tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the written files: doc_id, start, ids (little-endian 32-bit).

    ``start`` counts the ids of all documents before it, over all files.
    """
    listed = files.orderBy("first_doc", "n_tokens").collect()  # one row for each file
    starts = np.cumsum([0, *(x.n_tokens for x in listed)])
    spark = files.sparkSession
    rows = spark.createDataFrame([(x.file, int(start)) for x, start in zip(listed, starts, strict=False)], "file string, start long")

    def read(batches):
        for batch in batches:
            for name, start in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                found = []
                for doc, ids in SequenceReader(folder, name).documents():
                    found.append((doc, start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    if len(found) == ROWS_AT_ONCE:
                        yield _documents(found)
                        found = []
                if found:
                    yield _documents(found)

    return rows.repartition(max(1, len(listed))).mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc, start, ids = zip(*rows, strict=True)
    return pa.record_batch([pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def token_file_round_trip(spark, base_dir: str) -> DataFrame:
    """Writes all documents as token files and describes each as read back."""
    folder = fresh_folder(spark, "token-files")
    files = stored(write_token_files(read_table(spark, base_dir, "documents"), folder), "token-file-list")
    return read_token_files(files, folder).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
