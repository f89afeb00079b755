"""Token ids of whole texts as packed bytes, with a cache of the words already encoded."""

from __future__ import annotations

import re
import string
import struct
from functools import lru_cache

#: A space between two other characters: byte-level pre-tokenizers always start a new piece there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_TWO_SPACES = re.compile(r"\s\s")


def _byte_characters() -> dict[int, str]:
    """The printable stand-ins of byte-level BPE: a byte that prints stands for itself, the
    others follow from U+0100 on in byte order."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Marks(dict):
    """Ids of runs of punctuation that follow a word."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, mark: str) -> bytes:
        ids = self.encode(mark)
        if len(self) < 10_000:
            self[mark] = ids
        return ids


class TokenBytes(dict):
    """Maps a chunk of text to its ids, each four bytes, little-endian.

    `of(text)` cuts a text at single spaces, where the tokenizer cuts too, and joins the chunks'
    ids.  Most chunks are words seen before.  A new plain word goes straight to the tokenizer's
    BPE model and everything else through the whole tokenizer, with equal ids.  A text that holds one of
    the tokenizer's special tokens goes there whole.  The cache is
    emptied when it holds `limit` chunks, so its memory is bounded.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, special))) if special else None
        self.model = self.tokenizer.model
        self.limit = limit
        self.marks = _Marks(self.encode)
        self.bytes_as_text = _byte_characters()
        self.space_counts = self.encode(" a") != self.encode("a")
        self.lower_cased = self.encode("A") == self.encode("a")
        self.plain_words = all(self.word(w) == self.encode(w) for w in ("Hello", " élan", "Straße"))

    def encode(self, text: str) -> bytes:
        return _pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def word(self, word: str) -> bytes:
        """Ids of a word of letters, with a space before it where spaces count."""
        if self.lower_cased:
            word = word.lower()
        if not self.space_counts:
            word = word.lstrip(" ")
        mapped = word.encode().decode("latin-1").translate(self.bytes_as_text)
        return _pack([t.id for t in self.model.tokenize(mapped)])

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(string.punctuation)
        if self.plain_words and word.isalpha() and (word.isascii() or max(word) < "İ"):
            mark = chunk[len(word) :]
            ids = self[word] + self.marks[mark] if mark else self.word(f" {word}")
        elif self.space_counts and chunk[:1] != "\n":
            ids = self.encode(f" {chunk}")
        else:
            ids = self.encode(chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.added and self.added.search(text):
            return self.encode(text)
        if not self.space_counts:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if _TWO_SPACES.search(text):
            first, *rest = _CUT.split(text)
            return self.encode(first) + b"".join(map(self.__getitem__, rest))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> TokenBytes:
    """The worker's own cache for one tokenizer file."""
    return TokenBytes(path)
