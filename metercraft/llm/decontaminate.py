"""Find passages of a benchmark in a corpus.

A document holds a benchmark item if some run of its words, as long as the
item, has nearly the same five-word shingles; so does a text that is an item
but for a few missing words. Both are compared by SimHash
first: 128 bits cut into 16 blocks of eight. Two fingerprints within 31 bits
differ in at most one bit in some block, so looking up each block, with its
one-bit neighbours, finds every item within that radius. Shingles of the
candidates are then compared exactly, each weighted by how often it occurs.

Windows that share too few shingles with any item of their length to pass that
comparison are left out from the start.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.llm.store import table
from metercraft.llm.words import FIRST, SECOND, blocks, mixed, split_words

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
MOST_BITS = 31
# Benchmark text that one pass over the corpus looks for.
PASS_CHARS = 8 << 20

FOUND = "doc_id long, item_id long, first_word int, last_word int, start int, stop int, similarity double"
NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= 1


def shingle_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """A hash of each run of five words."""
    out = np.zeros(max(0, len(word_hashes) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        out = mixed(out * FIRST + word_hashes[i : len(out) + i])
    return out


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """16 bytes, whose bits tell what more than half of the shingles have set."""
    both = np.stack([shingles, mixed(shingles * SECOND + FIRST)], axis=1)
    bits = np.unpackbits(both.view(np.uint8).reshape(-1, 16), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits))


def similarity(a: Counter, b: Counter) -> float:
    """Shared weight of two multisets, as a part of their joint weight."""
    return (a & b).total() / (a | b).total()


@dataclass
class Item:
    item_id: int | None
    shingles: Counter


class Items:
    """Benchmark items by their number of shingles, with a block index for each number."""

    def __init__(self, rows: list[tuple[int | None, str]]):
        self.items: dict[int, list[Item]] = {}
        prints: dict[int, list[np.ndarray]] = {}
        texts = pa.array([text for _, text in rows], pa.string())
        known = []
        for begin, part in blocks(texts):
            words = split_words(part)
            hashes = words.hashes()
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                shingles = shingle_hashes(hashes[a:b])
                if len(shingles):
                    self.items.setdefault(len(shingles), []).append(Item(rows[begin + i][0], Counter(shingles.tolist())))
                    prints.setdefault(len(shingles), []).append(fingerprint(shingles))
                    known.append(shingles)
        self.shingles = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        # A bit for each shingle, by which most others are told apart at once.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.shingles >> np.uint64(42)] = True
        self.prints = {size: np.stack(found) for size, found in prints.items()}
        # By size, block and value of the block: the items within one bit there.
        self.blocks = {size: [[np.flatnonzero(NEAR_BYTES[value, found[:, block]]) for value in range(256)] for block in range(16)] for size, found in self.prints.items()}

    def known(self, shingles: np.ndarray) -> np.ndarray:
        """Which of the shingles some item has."""
        out = self.seen[shingles >> np.uint64(42)]
        at = np.flatnonzero(out)
        if len(at):
            out[at] = self.shingles[np.minimum(np.searchsorted(self.shingles, shingles[at]), len(self.shingles) - 1)] == shingles[at]
        return out

    def near(self, size: int, window: np.ndarray) -> np.ndarray:
        """Items of the given size whose fingerprint is within the radius of the window's."""
        found = fingerprint(window)
        candidates = np.unique(np.concatenate([self.blocks[size][block][value] for block, value in enumerate(found)]))
        return candidates[np.bitwise_count(self.prints[size][candidates] ^ found).sum(axis=1) <= MOST_BITS]

    def best_windows(self, shingles: np.ndarray, known: np.ndarray) -> Iterator[tuple[Item, int, int, float]]:
        """For each item that a text holds: the item, its first shingle there, its size and the greatest similarity."""
        reach = np.concatenate([[0], np.cumsum(known)])
        for size, items in self.items.items():
            # A text shorter than the item is compared as a whole.
            width = min(size, len(shingles))
            # Of width + size shingles that are s alike, a part of s / (1 + s) is shared.
            least = (width + size) * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)
            if width < least - 1e-9:
                continue
            best: dict[int, tuple[float, int]] = {}
            for at in np.flatnonzero(reach[width:] - reach[:-width] >= least - 1e-9).tolist():
                window = shingles[at : at + width]
                near = self.near(size, window)
                weights = Counter(window.tolist()) if len(near) else None
                for i in near.tolist():
                    alike = similarity(weights, items[i].shingles)
                    if alike >= LEAST_SIMILARITY and alike > best.get(i, (0.0, 0))[0]:
                        best[i] = (alike, at)
            for i, (alike, at) in best.items():
                yield items[i], at, width, alike


def passes(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The items, in runs of bounded length that are small enough to send to every task."""
    rows, chars = [], 0
    for row in benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        rows.append((row.item_id, row.text))
        chars += len(row.text)
        if chars >= PASS_CHARS:
            yield rows
            rows, chars = [], 0
    yield rows


def contaminated_windows(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each item that a document holds: its words and bytes there, and how alike they are.

    Items of fewer than five words have no shingle and are not looked for. A text
    a little shorter than an item holds it if the whole text is nearly the item.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    out = None
    for rows in passes(benchmark):
        sent = documents.sparkSession.sparkContext.broadcast(rows)

        def windows(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = Items(sent.value)
            for batch in batches:
                found = []
                for begin, part in blocks(batch.column("text")):
                    words = split_words(part)
                    shingles = shingle_hashes(words.hashes())
                    known = items.known(shingles)
                    for text in np.unique(np.searchsorted(words.first, np.flatnonzero(known), "right") - 1).tolist():
                        a, b = words.first[text], max(words.first[text], words.first[text + 1] - SHINGLE_WORDS + 1)
                        for item, at, size, alike in items.best_windows(shingles[a:b], known[a:b]):
                            last = at + size + SHINGLE_WORDS - 2
                            start, stop = words.start[a + at] - words.text_start[text], words.end[a + last] - words.text_start[text]
                            found.append((batch.column("doc_id")[begin + text].as_py(), item.item_id, at, last, int(start), int(stop), alike))
                names = [column.split()[0] for column in FOUND.split(", ")]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
                columns = list(zip(*found)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

        part = texts.mapInArrow(windows, FOUND)
        out = part if out is None else out.union(part)
    return out


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Rows with one doc_id go together."""
    held = contaminated_windows(documents, benchmark).select("doc_id").distinct()
    return documents.join(held, documents["doc_id"].eqNullSafe(held["doc_id"]), "left_anti")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold items of the benchmark, word for word or nearly so."""
    return contaminated_windows(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
