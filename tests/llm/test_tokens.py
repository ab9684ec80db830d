"""Token ids, packing, token files and byte pairs against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from vaultsmith.llm import byte_pairs, packing, token_files
from vaultsmith.llm.common import text_bytes
from vaultsmith.llm.token_ids import word_ids
from vaultsmith.session import fresh_folder
from vaultsmith.sources.scratch import stored

PARTS = st.lists(st.sampled_from([
    "a", "the", "ing", " ", "  ", "\n", "\t", "é", "ß", "日本", "İ", "Σ", "23", "'s", "!", "...", "aaaaaaaa", "<|endoftext|>", "\x1c", "\r\n", "\x00", "\x85", "😀"]), max_size=14).map("".join)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return {x: Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{x}") for x in (packing.TOKENIZER, byte_pairs.TOKENIZER)}


@settings(max_examples=400, deadline=None)
@given(PARTS)
def test_ids_equal_the_library(library, text):
    words = np.frombuffer(word_ids(packing.TOKENIZER).of_text(text.encode()), "<u4").tolist()
    assert words == library[packing.TOKENIZER].encode(text, add_special_tokens=False).ids
    codec = byte_pairs.codec(byte_pairs.TOKENIZER)
    ids = np.frombuffer(codec.encode(text), "<i4")
    assert ids.tolist() == library[byte_pairs.TOKENIZER].encode(text, add_special_tokens=False).ids
    assert codec.decode(ids, np.array([len(ids)])) == [text]


def test_packing_places_every_token_once(docs, texts, library):
    pieces = stored(packing.token_pieces(docs, longest=64), "pieces")
    packed = packing.pack(pieces, 64)
    rows = sorted(packed.select("sequence_id", "offset", "length").collect())
    at = {}
    for sequence, offset, length in rows:
        assert offset == at.get(sequence, 0)
        at[sequence] = offset + length
    total = sum(at.values())
    assert max(at.values()) <= 64 and len(at) <= 1.05 * total / 64 + 1
    whole = {r.doc_id: r.parts for r in packed.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("parts")).collect()}
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(p.ids for p in whole[i]), "<u4").tolist()
        assert ids == [*library[packing.TOKENIZER].encode(text or "", add_special_tokens=False).ids, 0]
    assert sum(len(r.ids) for r in packing.packed_sequences(packed).collect()) == 4 * total


def test_token_files_give_back_all_ids(spark, docs, texts, library):
    folder = fresh_folder(spark, "files")
    files = stored(token_files.write_token_files(docs, folder, width=32), "file-list")
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(files, folder).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*library[packing.TOKENIZER].encode(text or "", add_special_tokens=False).ids, 1]
        assert found[i] == (start, ids)
        start += len(ids)


def test_byte_pairs_in_spark(docs, texts):
    ids = docs.select("doc_id", byte_pairs.encode(text_bytes()).alias("found"))
    back = {r.doc_id: r.text for r in ids.select("doc_id", byte_pairs.decode(F.col("found")).alias("text")).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_empty_tables(spark, no_docs):
    assert packing.pack_documents(no_docs).count() == 0
    folder = fresh_folder(spark, "files")
    assert token_files.read_token_files(token_files.write_token_files(no_docs, folder), folder).count() == 0
