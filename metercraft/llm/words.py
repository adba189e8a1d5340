"""Words of many texts at once, as arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled in blocks of a few megabytes, so a
task needs memory for one block (or one longer text), not for its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
# The eight bytes after the last text that a read of eight bytes may touch.
PADDING = b" " * 8
SPACES = b"\t\n\v\f\r "
AS_SPACE = bytes(32 if b in SPACES else b for b in range(256))
AS_SPACE_LOWER = bytes(b + 32 if 65 <= b <= 90 else AS_SPACE[b] for b in range(256))
KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits."""
    values = (values ^ (values >> HALF)) * SECOND
    values = (values ^ (values >> HALF)) * SECOND
    return values ^ (values >> HALF)


@dataclass
class Words:
    """Words of a block of texts.

    ``data`` holds the texts' bytes with each white space byte as a space;
    word i is ``data[start[i]:end[i]]``, and text t has the words
    ``first[t]`` to ``first[t + 1]``. ``feeds`` are the places of line feeds.
    """

    data: bytes
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    feeds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        at = np.frombuffer(self.data, np.uint8)
        eight = np.ndarray((len(at) - 7,), "<u8", self.data, strides=(1,))
        size = self.end - self.start
        out = mixed((eight[self.start] & KEEP_BYTES[np.minimum(size, 8)]) + FIRST * size.astype(np.uint64))
        longer, done = np.flatnonzero(size > 8), 8
        while len(longer):
            rest = np.minimum(size[longer] - done, 8)
            out[longer] = mixed(out[longer] * FIRST + (eight[self.start[longer] + done] & KEEP_BYTES[rest]))
            done += 8
            longer = longer[size[longer] > done]
        return out

    def same_as(self, other: np.ndarray) -> bool:
        """Whether each word i has the same bytes as word ``other[i]``."""
        size = self.end - self.start
        if not np.array_equal(size[other], size):
            return False
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        head = eight[self.start] & KEEP_BYTES[np.minimum(size, 8)]
        tail = eight[np.maximum(self.end - 8, self.start)]
        if not (np.array_equal(head[other], head) and (tail[other] == tail)[size > 8].all()):
            return False
        longer = np.flatnonzero(size > 16)
        data, size = np.frombuffer(self.data, np.uint8), size[longer]
        return np.array_equal(data[runs(self.start[other[longer]], size)], data[runs(self.start[longer], size)])

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word a number that equal words share, and for each number the index of a word."""
        code, found = pd.factorize(self.hashes())
        example = np.zeros(len(found), np.int64)
        example[code[::-1]] = np.arange(len(code))[::-1]
        if self.same_as(example[code]):
            return code, example
        # Two words have one hash.
        return np.arange(len(code)), np.arange(len(code))

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """The words of ``texts`` (null: no words), with A to Z lower-cased if asked."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = bytes(memoryview(data)[at[0] : at[-1]]) if data is not None and len(texts) else b""
    at = at - at[0] if len(texts) else np.zeros(1, np.int64)
    feeds = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10)
    raw = raw.translate(AS_SPACE_LOWER if lower else AS_SPACE)
    inside = np.frombuffer(raw, np.uint8) != 32
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A text's first byte opens a word, and its last byte closes one, whatever the neighbouring text has there.
    full = at[:-1][np.diff(at) > 0]
    opens[full] = inside[full]
    full = at[1:][np.diff(at) > 0] - 1
    closes[full] = inside[full]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(raw + PADDING, at, start, end, np.searchsorted(start, at), feeds)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of ``texts`` of about ``size`` bytes (one text at least), each with its first index."""
    reach = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(texts):
        before = reach[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(reach, before + size, "right")))
        yield begin, texts.slice(begin, stop - begin)
        begin = stop


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + sizes[i]`` of every i, one run after the other."""
    total = int(sizes.sum())
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(total)
