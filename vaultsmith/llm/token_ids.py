"""Token ids of whole texts, for tokenizers that drop white space.

Such a tokenizer never joins characters across white space, so the ids of a
text are those of its white-space separated words, one after the other. Each
distinct word is encoded once and then looked up.
"""

from __future__ import annotations

import json
import os
from array import array

from vaultsmith.llm.common import kept, tokenizer_path

#: Words a Python worker remembers (about 50 MB) before it starts afresh.
REMEMBERED_WORDS = 300_000

#: Stands for the end of a word in the merge table; words that hold it are
#: left to the tokenizers library.
END_OF_WORD = "\0"


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each printable symbol of a byte-level vocabulary means."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordIds(dict):
    """Maps a word's UTF-8 bytes to its ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if encode("A b.") != encode("a") + encode("b."):
            raise ValueError(f"{path} keeps white space or case; its words can't be encoded one by one")
        self._latin, self._id_of_rank = self._merger(path)

    @staticmethod
    def _merger(path: str):
        """The merges of a vocabulary with word ends, as a faster rank table."""
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix = model.get("end_of_word_suffix")
        if not suffix:
            return None, []
        byte, ranks, ids = _byte_of_symbol(), {bytes([b]): b for b in range(256)}, [0] * 256
        for symbols, token in sorted(model["vocab"].items(), key=lambda item: item[1]):
            ended = symbols.endswith(suffix)
            piece = bytes(byte[c] for c in (symbols[: -len(suffix)] if ended else symbols))
            piece += END_OF_WORD.encode() * ended
            if len(piece) == 1:
                ids[piece[0]] = token
            elif piece not in ranks:
                ranks[piece] = len(ids)
                ids.append(token)
        return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}), ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if len(text) > 1 and text[-1] in ".,!?|;:" and text[-2].isalpha() and text[-2] <= "ÿ":
            found = self[text[:-1].encode()] + self[text[-1].encode()]  # marks are tokens of their own
        elif self._latin and text.isalpha() and max(text) <= "ÿ":
            found = array("I", [self._id_of_rank[r] for r in self._latin.encode_ordinary(text.lower() + END_OF_WORD)]).tobytes()
        else:
            found = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found

    def of_text(self, text: bytes) -> bytes:
        """The ids of a whole text. Special tokens keep their case, all else is lower-cased."""
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))


def word_ids(name: str) -> WordIds:
    """The encoder of a Python worker, kept for its later tasks."""
    return kept(("word ids", name), lambda: WordIds(tokenizer_path(name)))
