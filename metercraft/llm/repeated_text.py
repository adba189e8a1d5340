"""Remove passages that a corpus has already had.

Texts are cut into units: lines, and within lines clauses. Where a line goes on
without a mark, its own words say where units end, so the same words are cut
alike whatever stands around them. Letter case and the amount of white space don't count. Units with equal digests are brought
together over the whole corpus, and all but the first (by doc_id, then place)
are repeats. Repeated units that follow one another are removed if together
they have at least ``LEAST_WORDS`` words; so a repeated greeting or licence
line stays, and a repeated passage goes wherever it was put in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metercraft.llm.store import stored, table
from metercraft.llm.words import FIRST, SECOND, blocks, mixed, split_words

LEAST_WORDS = 20
# A clause shorter than this belongs to the unit of the next one.
CLAUSE_WORDS = 4
# A word with no clause end this near may end a unit itself.
UNMARKED_WORDS = 4
CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?,;:"))

UNITS = "doc_id long, version int, unit int, digest_a long, digest_b long, again boolean"


def unmarked_ends(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words that end a unit inside a long stretch without ``ends``: those with the least hash among their neighbours."""
    least = np.ones(len(hashes), bool)
    for away in range(1, CLAUSE_WORDS):
        least[away:] &= hashes[away:] < hashes[:-away]
        least[:-away] &= hashes[:-away] <= hashes[away:]
    before, at = np.concatenate([[0], np.cumsum(ends)]), np.flatnonzero(least)
    near = before[np.minimum(at + UNMARKED_WORDS + 1, len(ends))] - before[np.maximum(at - UNMARKED_WORDS, 0)]
    return at[near == 0]


def units_of(texts: pa.Array) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Units of each block of texts, with the block's first index: text, number in the text, digest, words, and place in bytes."""
    for begin, part in blocks(texts):
        words = split_words(part)
        if not len(words.start):
            continue
        text = words.text_of()
        after = np.append(words.start[1:], words.text_start[-1])
        last_in_text = np.append(text[1:] != text[:-1], True)
        line_ends = np.searchsorted(words.feeds, after) > np.searchsorted(words.feeds, words.end)
        ends = CLAUSE_ENDS[np.frombuffer(words.data, np.uint8)[words.end - 1]] | line_ends | last_in_text
        hashes = words.hashes()
        ends[unmarked_ends(hashes, ends)] = True
        stops = np.flatnonzero(ends)
        long_enough = np.diff(stops, prepend=-1) >= CLAUSE_WORDS
        stops = stops[long_enough | last_in_text[stops]]
        starts = np.concatenate([[0], stops[:-1] + 1])
        count = stops - starts + 1
        place = np.arange(len(text)) - np.repeat(starts, count)
        digests = [mixed(np.add.reduceat(mixed(hashes * odd + place.astype(np.uint64)), starts) + count.astype(np.uint64)) for odd in (FIRST, SECOND)]
        owner = text[starts]
        first = np.searchsorted(owner, owner)
        at = words.text_start[owner]
        yield begin, {
            "text": owner,
            "unit": np.arange(len(owner)) - first,
            "digest_a": digests[0].view(np.int64),
            "digest_b": digests[1].view(np.int64),
            "words": count,
            "start": words.start[starts] - at,
            "stop": words.end[stops] - at,
        }


def corpus_units(documents: DataFrame) -> DataFrame:
    """The units of all documents, by doc_id and ``version``, a hash that tells texts with one doc_id apart.

    ``again`` marks units that their own text has had before.
    """

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, found in units_of(batch.column("text")):
                of = pa.array(found["text"] + begin)
                again = pd.DataFrame({name: found[name] for name in ("text", "digest_a", "digest_b")}).duplicated()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(of),
                        batch.column("version").take(of),
                        pa.array(found["unit"], pa.int32()),
                        pa.array(found["digest_a"]),
                        pa.array(found["digest_b"]),
                        pa.array(again),
                    ],
                    ["doc_id", "version", "unit", "digest_a", "digest_b", "again"],
                )

    return documents.select("doc_id", "version", F.col("text").cast("string")).mapInArrow(units, UNITS)


def repeated_units(units: DataFrame) -> DataFrame:
    """``(doc_id, version, repeats)``: the numbers of each document's units that came before. ``units`` has to be stored."""
    # Counted before the exchange, so a unit that a third of all documents share is a few rows.
    repeated = units.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("times")).where("times > 1")
    later = units.join(repeated.drop("times"), ["digest_a", "digest_b"]).where("again OR doc_id > first_doc")
    return later.groupBy("doc_id", "version").agg(F.collect_list("unit").alias("repeats"))


def repeated_spans(texts: pa.Array, repeats: pa.Array, least_words: int) -> dict[int, list[tuple[int, int]]]:
    """For each text with passages to remove, their start and stop in bytes. ``repeats`` has each text's repeated units."""
    spans: dict[int, list[tuple[int, int]]] = {}
    some = np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False))
    texts, repeats = texts.take(pa.array(some)), repeats.take(pa.array(some))
    for begin, found in units_of(texts):
        text, first = np.unique(found["text"], return_index=True)
        lists = repeats.take(pa.array(text + begin))
        gone = np.zeros(len(found["unit"]) + 2, bool)
        gone[1 + np.repeat(first, lists.value_lengths().to_numpy()) + lists.flatten().to_numpy()] = True
        edge = np.zeros(len(gone), bool)
        edge[1 + first] = True
        opens = np.flatnonzero(gone[1:-1] & (~gone[:-2] | edge[1:-1]))
        closes = np.flatnonzero(gone[1:-1] & (~gone[2:] | edge[2:]))
        reach = np.concatenate([[0], np.cumsum(found["words"])])
        for a, b in zip(opens.tolist(), closes.tolist()):
            if reach[b + 1] - reach[a] >= least_words:
                spans.setdefault(int(some[begin + found["text"][a]]), []).append((int(found["start"][a]), int(found["stop"][b])))
    return spans


def without_spans(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[dict]]:
    """The text without the spans (in bytes), and the spans in characters."""
    data, kept, removed, at, chars = text.encode(), [], [], 0, 0
    for start, stop in spans:
        before, gone = data[at:start].decode(), data[start:stop].decode()
        kept.append(before)
        removed.append({"start": chars + len(before), "stop": chars + len(before) + len(gone)})
        at, chars = stop, removed[-1]["stop"]
    return "".join([*kept, data[at:].decode()]), removed


def remove_repeats(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with repeated passages removed from text, and a column ``removed`` with their places.

    ``removed`` lists the start and stop of each removed passage in the original
    text, in characters, and is null where nothing was removed. Passages stay in
    the document with the smallest doc_id; an input column called ``removed`` is replaced. Rows with one doc_id are not repeats of
    each other, and a row without a doc_id loses only what it repeats itself. A
    null text stays null.
    """
    text_version = F.hash(F.col("text").cast("string"))
    units = corpus_units(documents.select("doc_id", text_version.alias("version"), "text"))
    repeats = repeated_units(stored(units, "text-units"))
    repeats = repeats.select(*[F.col(name).alias(f"__{name}") for name in repeats.columns])
    same = documents["doc_id"].eqNullSafe(F.col("__doc_id")) & (text_version == F.col("__version"))
    joined = documents.join(repeats, same, "left").drop("__doc_id", "__version")
    place = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = repeated_spans(batch.column("text"), batch.column("__repeats"), least_words)
            texts, removed = batch.column("text").to_pylist(), [None] * len(batch)
            for i, found in spans.items():
                texts[i], removed[i] = without_spans(texts[i], found)
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("removed", "__repeats")}
            columns |= {"text": pa.array(texts, pa.string()), "removed": pa.array(removed, place)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    layout = T.StructType([field for field in joined.schema if field.name not in ("removed", "__repeats")])
    places = T.ArrayType(T.StructType().add("start", "integer").add("stop", "integer"))
    return joined.mapInArrow(cut, layout.add("removed", places))


def documents_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier ones: the text without them, and where they were."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).where("removed IS NOT NULL")
