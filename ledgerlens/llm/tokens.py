"""Token ids of texts, word by word, with a memory of the words seen."""

from __future__ import annotations

import functools
import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Words remembered by each Python worker, some 200 bytes each.
MEMORY = 400_000
_WORD_END = "</w>"
_MARK = "\0"


def _byte_of() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordTokenizer:
    """Ids of a tokenizer file of the kind: lower case, white space dropped, byte-pair
    merges within words, word ends marked.

    White space always ends a token, so the ids of a text are those of its words
    one after the other.  Printable words within Latin-1 are merged by ``tiktoken``, which
    takes the same merges with a mark in the place of the word end; all others go
    through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = _byte_of()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token.removesuffix(_WORD_END))
                 + _MARK.encode() * token.endswith(_WORD_END): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.merges = tiktoken.Encoding("words", pat_str=rf"[^{_MARK}]+{_MARK}",
                                        mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.known: dict[bytes, bytes] = {}

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isprintable() and max(text) <= "\xff":
            ids = self.merges.encode_ordinary(
                "".join([part + _MARK for part in self.split(text.lower())]))
        else:
            ids = self.whole.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def ids(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        words = text.split()
        known = self.known
        new = set(words).difference(known)
        if len(known) + len(new) > MEMORY:
            known.clear()
            new = set(words)
        for word in new:
            known[word] = self._word(word)
        return b"".join([known[word] for word in words])


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and Python worker."""
    return WordTokenizer(path)
