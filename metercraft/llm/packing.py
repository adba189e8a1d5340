"""Pack documents into as few training sequences of a fixed length as possible.

Every document is encoded and cut into pieces no longer than a sequence. Pieces
are then dealt evenly into groups, and each group is packed by bin completion:
the largest piece left opens a sequence, the fillings of the rest of it are
tried, fullest first, and a branch ends once the room it has wasted rules out
beating the best packing so far. The first such packing is best-fit
decreasing. A group of many thousand pieces loses at most one partly filled
sequence against packing all pieces together.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.llm.store import stored, table
from metercraft.llm.tokens import crc_of, encoder, tokenizer_path, with_end

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 16_384
# Search effort for a group: fillings tried in one sequence, and sequences opened after going back.
FILLINGS = 24
STEPS_BACK = 4_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


def fillings(sizes: list[int], left: dict[int, int], room: int) -> list[tuple[int, ...]]:
    """Ways to fill ``room`` with pieces that are left, fullest first, each in falling order.

    ``sizes`` are the sizes in ``left`` in rising order. A filling in which one
    more piece fits is dominated by the filling with that piece, so only those
    in which none fits are made.
    """
    found: dict[int, tuple[int, ...]] = {}
    tried = 0

    def extend(chosen: tuple[int, ...], room: int, most: int) -> None:
        nonlocal tried
        at = bisect_right(sizes, min(room, most)) - 1
        fits = False
        while at >= 0 and tried < FILLINGS and 0 not in found:
            size = sizes[at]
            if left[size] > chosen.count(size):
                fits = True
                extend((*chosen, size), room - size, size)
            elif not fits and chosen.count(size) == left[size]:
                at -= 1
                continue
            at -= 1
            if len(chosen) >= 2:  # deeper down the largest that fits is enough
                break
        if not fits:
            tried += 1
            found.setdefault(room, chosen)

    extend((), room, room)
    return [found[waste] for waste in sorted(found)]


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each piece, largest first, goes where it leaves the least room."""
    rooms: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_right(rooms, (size, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if room > size:
            rest = (room - size, b)
            rooms.insert(bisect_right(rooms, rest), rest)
    return bins


def complete_bins(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences, each a list of indexes into ``lengths``; none is longer than ``capacity``."""
    best = best_fit(lengths, capacity)
    total = int(lengths.sum())
    least = -(-total // capacity)
    if len(best) == least:
        return best
    left: dict[int, int] = {}
    for size in lengths.tolist():
        left[size] = left.get(size, 0) + 1
    sizes = sorted(left)

    def take(chosen: tuple[int, ...]) -> None:
        for size in chosen:
            left[size] -= 1
            if not left[size]:
                sizes.pop(bisect_right(sizes, size) - 1)

    def put_back(chosen: tuple[int, ...]) -> None:
        for size in chosen:
            if not left[size]:
                sizes.insert(bisect_right(sizes, size), size)
            left[size] += 1

    # One entry for each open sequence: the untried fillings, the one in use, and the room wasted up to it.
    stack: list[list] = []
    wasted, back = 0, 0
    found: list[tuple[int, ...]] | None = None
    while back < STEPS_BACK:
        allowed = (len(best) - 1) * capacity - total
        if not sizes and len(stack) < len(best):
            found = [entry[1] for entry in stack]
            break
        if sizes and wasted <= allowed:
            largest = sizes[-1]
            take((largest,))
            ways = [(largest, *way) for way in fillings(sizes, left, capacity - largest)][::-1]
            put_back((largest,))
            stack.append([ways, (), wasted])
        else:
            back += 1
        while stack:
            ways, used, before = stack[-1]
            put_back(used)
            if ways:
                stack[-1][1] = way = ways.pop()
                take(way)
                wasted = before + capacity - sum(way)
                break
            stack.pop()
        if not stack:
            break
    if found is None:
        return best
    by_size: dict[int, list[int]] = {}
    for i, size in enumerate(lengths.tolist()):
        by_size.setdefault(size, []).append(i)
    return [[by_size[size].pop() for size in way] for way in found]


def cut_pieces(documents: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of each document; all but a document's last piece fill a sequence."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for begin, ids, starts in encoder(path).encode(batch.column("text")):
                ids, starts = with_end(ids, starts, end_id)
                rows = [
                    (text, at // capacity, at, min(capacity, stop - first - at), crc_of(ids[first + at : min(stop, first + at + capacity)]))
                    for text, (first, stop) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist()))
                    for at in range(0, stop - first, capacity)
                ]
                text, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.take(pa.array(np.array(text) + begin)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a sequence and its place there.

    ``pieces`` has to be stored, as it is counted first: groups are as many as
    keep them near ``group_pieces``.
    """
    groups = max(1, round(pieces.count() / group_pieces))

    def packed(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, members in enumerate(complete_bins(lengths, capacity)):
            at = lengths[members]
            sequence[members] = number
            offset[members] = np.cumsum(at) - at
        number = group.column("packing_group")[0].as_py()
        return group.drop(["packing_group"]).append_column("sequence_id", pa.array(sequence + (number << 32))).append_column("offset", pa.array(offset))

    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("packing_group", spread).groupBy("packing_group").applyInArrow(packed, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences.

    A null or empty text is its end token alone. Rows that repeat are packed
    each for itself.
    """
    return pack_table(table(spark, data_dir, "documents"))


def pack_table(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Cut and pack a table with the columns doc_id and text; other columns play no part."""
    return pack(stored(cut_pieces(documents, tokenizer_path(path)), "pieces"))
