"""Byte-pair encoding by longest matches with backtracking, and decoding.

The encoder takes the longest token at each place, found by an Aho-Corasick
automaton. A token may follow another only if no merge across their border
would have come first; where it may not, the next shorter token is tried, and
then the token before. That gives exactly the ids of merging pair by pair, in
time linear in the text.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.llm.common import ROWS_AT_ONCE, read_table, text_bytes, tokenizer_path
from vaultsmith.llm.token_ids import _byte_of_symbol

TOKENIZER = "byte_bpe_50k.json"

#: White space as Unicode defines it, and how byte-level vocabularies split a text.
WHITE = r"\t-\r \x85\xa0  -     　"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)

REMEMBERED_WORDS = 700_000

#: Marks that are pieces of their own after a letter.
MARKS = (".", ",", "!", "?", ";", ":")


class BytePairs:
    """The tokens of a byte-level vocabulary with its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parsed = json.load(file)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        byte = _byte_of_symbol()
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for symbols, i in vocab.items():
            self.tokens[i] = bytes(byte[c] for c in symbols)
        for content, i in self.special.items():
            self.tokens[i] = content.encode()
        #: Rank of the merge that makes a token (-1: a single byte), and its two halves.
        self.made, self.halves, self.rank = [-1] * size, [(-1, -1)] * size, {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            whole = vocab[left + right]
            self.rank[pair] = self.made[whole] = rank
            self.halves[whole] = pair
        self.automaton = ahocorasick.Automaton()
        for i in vocab.values():
            self.automaton.add_word(self.tokens[i].decode("latin-1"), i)
        self.automaton.make_automaton()
        self.length = [len(t) for t in self.tokens]
        number = {self.tokens[i]: i for i in vocab.values()}
        #: The longest token that begins a token and is shorter, or -1.
        self.shorter = [next((number[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in number), -1) for t in self.tokens]
        self.compatible: dict[tuple[int, int], bool] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """True if pair-by-pair merging leaves the two tokens side by side.

        Undoes the merges at the border from the last to the first. A merge
        across the border of what is then there must not come before the one
        just undone; of equal merges, the one further left comes first.
        """
        before = len(self.rank)
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            if self.made[left] > self.made[right]:
                before, left = self.made[left], self.halves[left][1]
            elif self.made[right] >= 0:
                before, right = self.made[right] + 1, self.halves[right][0]
            else:
                return True

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece of text that no merge may leave."""
        length, shorter, compatible, size = self.length, self.shorter, self.compatible, len(piece)
        longest = [0] * size
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - length[token]] = token  # ends ascend, so the longest comes last
        token = longest[0]
        end = length[token]
        if end == size:
            return [token]
        out: list[int] = []
        dead: set[int] = set()
        at, last = 0, -1
        while True:
            if end not in dead:
                fits = last < 0 or compatible.get((last, token))
                if fits is None:
                    fits = compatible[last, token] = self.stays_apart(last, token)
                if fits:
                    out.append(token)
                    if end == size:
                        return out
                    at, last, token = end, token, longest[end]
                    end = at + length[token]
                    continue
            token = shorter[token]
            if token < 0:
                dead.add(at)
                token = out.pop()
                last = out[-1] if out else -1
                at -= length[token]
            end = at + length[token]


class UnevenSpace(Exception):
    """A text has more white space than single spaces and line ends between words."""


class WordIds(dict):
    """Ids of words, as 32-bit integers, each with the text that precedes it."""

    def __init__(self, codec: TextCodec, lead: str):
        super().__init__()
        self.codec, self.lead = codec, lead

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = array("i", self.codec.pairs.encode((self.lead + word).encode())).tobytes()
        elif word[-1:] in MARKS and word[:-1].isalpha():
            ids = self[word[:-1]] + self.codec.marks[word[-1]]
        elif not word or word != word.strip() or any(s in word for s in self.codec.pairs.special):
            raise UnevenSpace
        else:
            ids = self.codec.piecewise(self.lead + word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids


class TextCodec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, path: str):
        self.pairs = BytePairs(path)
        self.first, self.later = WordIds(self, ""), WordIds(self, " ")
        self.pieces: dict[str, bytes] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.pairs.special)) + ")") if self.pairs.special else None
        #: All tokens' bytes end to end, with the offset of each.
        self.table = pa.array(self.pairs.tokens, pa.large_binary())
        self.line_end = self.piecewise("\n")
        self.marks = {x: self.piecewise(x) for x in MARKS}

    def piecewise(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        out = []
        for piece in PIECES.findall(text):
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.pieces) >= REMEMBERED_WORDS // 4:
                    self.pieces.clear()
                ids = self.pieces[piece] = array("i", self.pairs.encode(piece.encode())).tobytes()
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. A single space or line end between two words always begins a new piece."""
        try:
            out = []
            for line in text.split("\n"):
                words = line.split(" ")
                out += (self.line_end, self.first[words[0]])
                out += map(self.later.__getitem__, words[1:])
            return b"".join(out[1:])
        except UnevenSpace:
            parts = self.special.split(text) if self.special else [text]
            return b"".join(np.array([self.pairs.special[x]], "<i4").tobytes() if i % 2 else self.piecewise(x) for i, x in enumerate(parts))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ids; ``ends`` holds where each run ends."""
        found = self.table.take(pa.array(ids))
        if not len(found):
            return [""] * len(ends)
        _, offsets, data = found.buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(ids) + 1][np.concatenate([[0], ends])]
        return [str(memoryview(data)[a:b], "utf-8", "replace") if b > a else "" for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


@lru_cache(maxsize=2)
def codec(name: str) -> TextCodec:
    """The codec of a Python worker, kept for its later tasks."""
    return TextCodec(tokenizer_path(name))


def encode(text: Column, tokenizer: str = TOKENIZER) -> Column:
    """Array of the token ids of a text column (UTF-8 bytes; null counts as empty)."""

    def ids_of(batch: pa.Array) -> pa.Array:
        encoder = codec(tokenizer)
        ids = [encoder.encode((x or b"").decode("utf-8", "replace")) for x in batch.to_pylist()]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))

    return F.arrow_udf(ids_of, "array<int>")(text)


def decode(ids: Column, tokenizer: str = TOKENIZER) -> Column:
    """The text of an array of token ids, special tokens included; null stays null."""

    def text_of(batch: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            ends = np.cumsum([len(x) if x is not None else 0 for x in part])
            texts = codec(tokenizer).decode(part.flatten().to_numpy(), ends)
            parts.append(pa.array([t if ok else None for t, ok in zip(texts, part.is_valid().to_pylist(), strict=True)], pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.arrow_udf(text_of, "string")(ids)


def byte_pair_round_trip(spark, base_dir: str) -> DataFrame:
    """Encodes every document, decodes the ids again and gives digests of both."""
    encoded = read_table(spark, base_dir, "documents").select("doc_id", encode(text_bytes()).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
