"""Token ids of whole texts by a word-level BPE tokenizer file, fast on repeated words.

The tokenizer drops white space and never joins letters across it, so a text's
ids are the ids of its words in order. Each distinct word is encoded once and
then looked up.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib

import numpy as np
import pyarrow as pa

from metercraft.llm.words import Words, blocks, runs, split_words

CACHED_WORDS = 800_000
TOKENIZER_FILE = "word_bpe_49k.json"
MARKS = ".,;:!?"
# Plain words are cut into letters, single digits and marks; apostrophes and control strings have rules of their own.
PLAIN_PARTS = re.compile(r"[A-Za-z]+|[0-9]|[^A-Za-z0-9]+")
SPECIAL = re.compile(r"['\x00-\x20\x7f]|<\|")

_ENCODERS: dict[str, "WordEncoder"] = {}


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file: ``path``, or the word-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def shown_bytes() -> dict[int, str]:
    """The printable character by which byte-level BPE vocabularies show each byte.

    Bytes 33-126, 161-172 and 174-255 show as themselves, the others in order from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class WordEncoder(dict):
    """Ids by word, as little-endian 16-bit or 32-bit numbers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letter = "H" if self.kind.itemsize == 2 else "I"
        self.shown = shown_bytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isascii() and text.isalpha():
            ids = [t.id for t in self.model.tokenize(text.lower())]
        elif len(text) > 1 and (parts := self.parts(text)):
            self[word] = out = b"".join([self[part.encode()] for part in parts])
            return out
        elif text.isalpha() and max(text) < "ɐ" and "İ" not in text and unicodedata.is_normalized("NFC", text):
            ids = [t.id for t in self.model.tokenize(text.lower().encode().decode("latin-1").translate(self.shown))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = out = struct.pack(f"<{len(ids)}{self.letter}", *ids)
        return out

    def parts(self, text: str) -> list[str]:
        """The pieces that the tokenizer makes of a word, if they are plain and more than one."""
        if text.isascii():
            parts = [] if SPECIAL.search(text) else PLAIN_PARTS.findall(text)
        else:
            # Letters and the one mark after them are pieces of their own.
            parts = [text[:-1], text[-1]] if text[-1] in MARKS and text[-2].isascii() and text[-2].isalpha() else []
        return parts if len(parts) > 1 else []

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and for each text where its ids start (one more entry: the end)."""
        if len(self) > CACHED_WORDS:
            self.clear()
        code, example = words.distinct()
        ids = [self[words.data[a:b]] for a, b in zip(words.start[example].tolist(), words.end[example].tolist())]
        n = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind.itemsize
        each = n[code]
        flat = np.frombuffer(b"".join(ids), self.kind)[runs((np.cumsum(n) - n)[code], each)]
        return flat, np.concatenate([[0], np.cumsum(each)])[words.first]

    def encode(self, texts: pa.Array):
        """For each block of ``texts``: its first index, the ids of all its texts, and where each text's ids start."""
        for begin, part in blocks(texts):
            # Control strings are case-sensitive, so a block that may hold one keeps its case.
            plain = split_words(part, lower=False)
            words = plain if b"<|" in plain.data else split_words(part)
            yield begin, *self.encode_words(words)


def encoder(path: str) -> WordEncoder:
    """This process's encoder for the file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text's, and the new starts."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def crc_of(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
