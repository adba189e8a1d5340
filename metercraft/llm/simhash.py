"""Near-duplicate documents by the SimHash of their words.

A document's 64-bit fingerprint holds, bit by bit, what more than half of its
word shingles have set. Documents link if their fingerprints differ in few
bits, and each document gets the smallest doc_id that links lead to.

Equal fingerprints are brought together first. To find the others, 64 bits are
seen as eight blocks of eight: fingerprints that differ in r bits agree on at
least 8 - r blocks, so every choice of r blocks to leave out makes a group of
all fingerprints that agree on the rest. At radius 2 such a group has at most
65,536 members, whatever the corpus. In a group, fingerprints are
compared bit by bit: each bit of all members lies in a plane of its own, one
operation compares 8 pairs for each byte, and carry-save counters hold their
distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.llm.components import components
from metercraft.llm.store import stored, table
from metercraft.llm.words import Words, blocks, split_words

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
# Shingles of a block are held as 64 separate bits, so its texts are kept few.
TEXT_BYTES = 1 << 18


def single_spaced(words: Words) -> Words:
    """The same words with one space between them."""
    data = np.frombuffer(words.data, np.uint8)
    keep = data != 32
    keep[np.minimum(words.end, len(data) - 1)] = True
    place = np.cumsum(keep) - keep
    return Words(data[keep].tobytes(), place[words.text_start], place[words.start], place[words.start] + words.end - words.start, words.first, place[words.feeds])


def fingerprints_of(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Unsigned 64-bit fingerprint of each text (no word: zero)."""
    from xxhash import xxh64_intdigest

    out = np.zeros(len(texts), np.uint64)
    for begin, part in blocks(texts, TEXT_BYTES):
        words = split_words(part)
        count = np.diff(words.first)
        spaced = single_spaced(words) if spaces_needed(words) else words
        shingles = np.where(count == 0, 0, np.maximum(count - shingle_words + 1, 1))
        last = np.minimum(count, shingle_words) - 1
        text = np.repeat(np.arange(len(count)), shingles)
        begins = np.cumsum(shingles) - shingles
        at = words.first[:-1][text] + np.arange(len(text)) - begins[text]
        data = spaced.data
        hashes = np.fromiter(
            (xxh64_intdigest(data[a:b], SEED) for a, b in zip(spaced.start[at].tolist(), spaced.end[at + last[text]].tolist())), "<u8", len(at)
        )
        full = np.flatnonzero(shingles)
        if len(full):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, begins[full], axis=0, dtype=np.int64)
            out[begin + full] = np.packbits(2 * ones > shingles[full, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def spaces_needed(words: Words) -> bool:
    """Whether some neighbouring words of a text have more than one white space between them."""
    gap = words.start[1:] - words.end[:-1]
    inner = np.ones(len(gap), bool)
    edge = words.first[1:-1] - 1
    inner[edge[(edge >= 0) & (edge < len(gap))]] = False
    return bool((gap[inner] != 1).any())


def fingerprinted(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row, the fingerprint as a signed number."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints_of(batch.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(fingerprints, "doc_id long, fingerprint long")


def near_pairs(prints: np.ndarray, sizes: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs in the same group that differ in at most ``most_bits`` bits.

    ``prints`` holds the groups one after the other, of the given ``sizes``,
    largest first. Neighbour distance 1, 2, ... within groups is handled in turn,
    so the members with such a neighbour are always a prefix.
    """
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    # Plane k moved by 0 to 7 members, so that any distance is a whole number of bytes.
    planes = [np.packbits(bits[:, shift:], axis=1) for shift in range(8)]
    group_end = np.repeat(np.cumsum(sizes), sizes)
    member = np.arange(len(prints))
    width = (most_bits + 1).bit_length()
    left, right = [], []
    for apart in range(1, int(sizes.max(initial=1))):
        lanes = int(sizes[sizes > apart].sum())
        size = -(-min(lanes, len(prints) - apart) // 8)
        skip, moved = apart // 8, planes[apart % 8]
        far = np.full(size, 255, np.uint8)
        inside = np.packbits(member[: size * 8] + apart < group_end[: size * 8])
        far[: len(inside)] = ~inside
        counts = [np.zeros(size, np.uint8) for _ in range(width)]
        for k in range(64):
            carry = planes[0][k, :size] ^ moved[k, skip : skip + size]
            for i in range(width):
                counts[i], carry = counts[i] ^ carry, counts[i] & carry
            far |= carry
            if k % 8 == 7:
                over = far.copy()
                for value in range(most_bits + 1, 1 << width):
                    over |= np.bitwise_and.reduce([c if value >> i & 1 else ~c for i, c in enumerate(counts)])
                far |= over
                if (far == 255).all():
                    break
        near = np.flatnonzero(np.unpackbits(~far))
        left.append(near)
        right.append(near + apart)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between the ``least`` documents of all different fingerprints within ``most_bits`` bits."""
    masks = [(1 << 64) - 1 - sum(255 << 8 * block for block in left_out) for left_out in combinations(range(8), most_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])).alias("choice", "rest")
    grouped = (
        distinct.select("fingerprint", "least", keys)
        .groupBy("choice", "rest")
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("least").alias("least"))
        .where(F.size("prints") > 1)
        .select("prints", "least")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("prints").value_lengths().to_numpy()
            batch = batch.take(pa.array(np.argsort(-sizes, kind="stable")))
            least = batch.column("least").flatten().to_numpy()
            a, b = near_pairs(batch.column("prints").flatten().to_numpy().view(np.uint64), -np.sort(-sizes), most_bits)
            found = np.unique(np.stack([least[a], least[b]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return grouped.mapInArrow(links, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of each row.

    A null text has no words, like an empty one, and such texts link to each
    other. Rows without a doc_id are fingerprinted but lead to no other.
    """
    prints = stored(fingerprinted(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    found = components(near_links(distinct.where("least IS NOT NULL"), most_bits))
    named = distinct.join(found, F.col("least") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "least").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, linked by the SimHash of their words."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))
