"""Token ids of a corpus in compact files that can be read from any document on.

Documents are written in ascending order of doc_id. Each stored row is a shard:
the ids of consecutive documents, compressed by a grammar (Re-Pair). A round
replaces the most frequent pairs of neighbouring symbols by new symbols; the
shard keeps the pair behind each new symbol and the number of ids it stands
for. With these lengths a reader finds the symbols of one document and expands
no others.

Columns of a shard:

- ``part``, ``shard``: its place in the order; ``tokens``: its number of ids
- ``doc_ids``: its documents; ``ends``: where each one's ids end in the shard
- ``alphabet``: the distinct ids of the shard, 32 bits each; symbol number s
  below their count is the id ``alphabet[s]``, and the others are the rules'
- ``pairs``: left and right symbol of each rule; ``symbols``: the compressed
  ids, both with ``width`` bytes a symbol
- ``lengths``: ids behind each rule's symbol, 64 bits each
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metercraft.llm.store import stored, table
from metercraft.llm.tokens import crc_of, encoder, tokenizer_path, with_end

END_ID = 1
ROUNDS = 6
PAIRS_A_ROUND = 4096
LEAST_COUNT = 8
MARK_BITS, ODD = 20, 0x9E3779B1

SHARDS = "part int, shard int, tokens long, doc_ids array<long>, ends array<long>, width int, alphabet binary, pairs binary, lengths binary, symbols binary"


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grammar of ``ids``: rules as (left, right) rows, ids behind each rule, remaining symbols."""
    symbols = ids.astype(np.uint32)
    pairs, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        # Two symbols side by side as one number, of half the size while symbols are few.
        bits, kind = (16, np.uint32) if first_symbol + len(pairs) <= 1 << 16 else (32, np.uint64)
        codes = (symbols[:-1].astype(kind) << kind(bits)) | symbols[1:]
        ordered = np.sort(codes)
        edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        count = np.diff(np.append(edge, len(ordered)))
        often = np.flatnonzero(count >= LEAST_COUNT)
        often = often[np.argsort(-count[often], kind="stable")[:PAIRS_A_ROUND]]
        if not len(often):
            break
        chosen = np.sort(ordered[edge[often]])
        # Few places hold a chosen pair, and a table of marks rules out most of the others.
        slots = (codes * kind(ODD)) >> kind(2 * bits - MARK_BITS)
        marks = np.zeros(1 << MARK_BITS, bool)
        marks[(chosen * kind(ODD)) >> kind(2 * bits - MARK_BITS)] = True
        hit = np.flatnonzero(marks[slots])
        near = np.minimum(np.searchsorted(chosen, codes[hit]), len(chosen) - 1)
        same = chosen[near] == codes[hit]
        hit, near = hit[same], near[same]
        # Of pairs that overlap, every second one is replaced.
        opens = np.concatenate([[True], np.diff(hit) > 1])
        order = np.arange(len(hit))
        taken = (order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0
        hit, near = hit[taken], near[taken]
        made = np.stack([chosen >> kind(bits), chosen & kind((1 << bits) - 1)], axis=1).astype(np.uint32)
        symbols[hit] = first_symbol + len(pairs) + near
        symbols = np.delete(symbols, hit + 1)
        lengths = np.concatenate([lengths, symbol_lengths(made, lengths, first_symbol).sum(axis=1)])
        pairs = np.concatenate([pairs, made])
    return pairs, lengths, symbols


def symbol_lengths(symbols: np.ndarray, lengths: np.ndarray, first_symbol: int) -> np.ndarray:
    """Ids behind each symbol."""
    known = np.append(lengths, 1)
    return known[np.where(symbols < first_symbol, len(lengths), symbols.astype(np.int64) - first_symbol)]


def expand(symbols: np.ndarray, pairs: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids behind ``symbols``."""
    while len(made := np.flatnonzero(symbols >= first_symbol)):
        size = np.ones(len(symbols), np.int64)
        size[made] = 2
        both = pairs[symbols[made] - first_symbol]
        symbols = np.repeat(symbols, size)
        at = made + np.arange(len(made))
        symbols[at], symbols[at + 1] = both[:, 0], both[:, 1]
    return symbols


def read_ids(shard: dict, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a shard, expanding only the symbols that hold them."""
    kind, alphabet = f"<u{shard['width']}", np.frombuffer(shard["alphabet"], "<u4")
    pairs = np.frombuffer(shard["pairs"], kind).reshape(-1, 2)
    symbols = np.frombuffer(shard["symbols"], kind)
    ends = np.cumsum(symbol_lengths(symbols, np.frombuffer(shard["lengths"], "<i8"), len(alphabet)))
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    skipped = start - (ends[first - 1] if first else 0)
    return alphabet[expand(symbols[first : last + 1], pairs, len(alphabet))[skipped : skipped + stop - start]]


def shard_of(ids: np.ndarray) -> dict:
    """The columns of a shard that hold its ids."""
    used = np.zeros(int(ids.max(initial=0)) + 1, bool)
    used[ids] = True
    alphabet = np.flatnonzero(used)
    pairs, lengths, symbols = compress((np.cumsum(used) - 1)[ids], len(alphabet))
    width = 2 if len(alphabet) + len(pairs) <= 1 << 16 else 4
    return {
        "tokens": len(ids),
        "width": width,
        "alphabet": alphabet.astype("<u4").tobytes(),
        "pairs": pairs.astype(f"<u{width}").tobytes(),
        "lengths": lengths.astype("<i8").tobytes(),
        "symbols": symbols.astype(f"<u{width}").tobytes(),
    }


def token_shards(documents: DataFrame, path: str, end_id: int = END_ID) -> DataFrame:
    """The shards of a corpus. A null or empty text is its end id alone."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for begin, ids, starts in encoder(path).encode(batch.column("text")):
                ids, starts = with_end(ids, starts, end_id)
                row = shard_of(ids) | {
                    "part": part,
                    "shard": shard,
                    "doc_ids": doc_ids.slice(begin, len(starts) - 1).to_pylist(),
                    "ends": starts[1:].tolist(),
                }
                yield pa.RecordBatch.from_pylist([row], schema=layout)
                shard += 1

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    layout = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in SHARDS.split(", "))])
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, SHARDS)


def read_documents(shards: DataFrame) -> DataFrame:
    """Per document of a stored corpus: where its ids start in the whole, their number, and their crc32."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = read_ids(shard, 0, shard["tokens"])
                ends = np.array(shard["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                same = np.full(len(ends), 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(same * shard["part"], pa.int32()),
                        pa.array(same * shard["shard"], pa.int32()),
                        pa.array(shard["doc_ids"], pa.int64()),
                        pa.array(starts),
                        pa.array(ends - starts),
                        pa.array([crc_of(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                    ],
                    ["part", "shard", "doc_id", "start_in_shard", "n_tokens", "ids_crc32"],
                )

    kinds = "part int, shard int, doc_id long, start_in_shard long, n_tokens long, ids_crc32 long"
    sizes = shards.select("part", "shard", "tokens")
    in_part = F.sum("tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("tokens")
    # One row for each part, so this window is small at any size of the corpus.
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("size"))
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    before = sizes.withColumn("in_part", in_part).join(parts, "part")
    before = before.select("part", "shard", (F.col("part_start") + F.col("in_part")).alias("shard_start"))
    return (
        shards.mapInArrow(digests, kinds)
        .join(before, ["part", "shard"])
        .select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to shard files, and describe each document as read back from them."""
    documents = table(spark, data_dir, "documents")
    return read_documents(stored(token_shards(documents, tokenizer_path()), "token-shards"))
