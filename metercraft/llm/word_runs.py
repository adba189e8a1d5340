"""Find stretches of a text that say the same words over and over, and cut them to one turn.

A run is a stretch of words that repeats with some smallest period: words that
far apart are the same. It counts if it holds the period ``LEAST_TURNS`` times
and has ``LEAST_WORDS`` words, and it reaches as far as the period holds.

Runs come from a suffix automaton. Its suffix links form a tree in which the path
from a prefix of the text to the root holds all endings of that prefix. Word by
word, the path of the newest prefix is coloured with the word's place, as a
link-cut tree does when a node is accessed. A segment that had one colour before
tells where its endings occurred last; if that was no further back than they are
long, the two occurrences touch or overlap and make a square, and squares of one
period and start are one run that still grows.

The automaton reads only stretches in which every few words come again soon,
since no run can lie anywhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metercraft.llm.words import FIRST, Words, blocks, mixed, runs, split_words

LEAST_WORDS = 6
LEAST_TURNS = 4
# Words looked at together when searching for places where a text repeats itself.
GRAM = 4

FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


class LastOccurrences:
    """The tree of suffix links as preferred paths, each with the place of the word that it was made for.

    Each path is a splay tree ordered by depth. A path's place is kept at the tree's root.
    """

    def __init__(self, parent: list[int], longest: list[int]):
        # Node 0 stands for none.
        self.up, self.longest = parent, longest
        self.left, self.right, self.place = ([0] * len(parent) for _ in range(3))

    def rotate(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[node]
        above = up[parent]
        if left[parent] == node:
            left[parent] = moved = right[node]
            right[node] = parent
        else:
            right[parent] = moved = left[node]
            left[node] = parent
        if moved:
            up[moved] = parent
        up[parent], up[node] = node, above
        if left[above] == parent and above:
            left[above] = node
        elif right[above] == parent and above:
            right[above] = node
        else:
            self.place[node] = self.place[parent]

    def to_root(self, node: int) -> None:
        """Make a node the root of its path's splay tree."""
        up, left, right = self.up, self.left, self.right
        while (parent := up[node]) and (left[parent] == node or right[parent] == node):
            above = up[parent]
            if above and (left[above] == parent or right[above] == parent):
                self.rotate(parent if (left[above] == parent) == (left[parent] == node) else node)
            self.rotate(node)

    def access(self, node: int, place: int) -> Iterator[tuple[int, int]]:
        """Make the way from a node to the root one path for ``place``.

        Yields each earlier place that a part of the way belonged to, with the
        length of the longest ending that occurred there last.
        """
        up, right, below = self.up, self.right, 0
        while node:
            self.to_root(node)
            if self.place[node]:
                yield self.place[node], self.longest[node]
            if cut := right[node]:
                self.place[cut] = self.place[node]
            right[node], below = below, node
            node = up[node]
        self.place[below] = place


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of some words: each state's link and longest ending, and the state of each prefix."""
    link, longest, after = [0, 0], [0, 0], [{}, {}]
    last, prefixes = 1, []
    for word in words:
        state = len(link)
        link.append(1)
        longest.append(longest[last] + 1)
        after.append({})
        while last and word not in after[last]:
            after[last][word] = state
            last = link[last]
        if last:
            other = after[last][word]
            if longest[other] == longest[last] + 1:
                link[state] = other
            else:
                copy = len(link)
                link.append(link[other])
                longest.append(longest[last] + 1)
                after.append(dict(after[other]))
                while last and after[last].get(word) == other:
                    after[last][word] = copy
                    last = link[last]
                link[state] = link[other] = copy
        last = state
        prefixes.append(state)
    return link, longest, prefixes


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run, by start and period."""
    link, longest, prefixes = suffix_links(words)
    tree = LastOccurrences(link, longest)
    stops: dict[tuple[int, int], int] = {}
    for stop, state in enumerate(prefixes, 1):
        for earlier, length in tree.access(state, stop):
            period = stop - earlier
            if length >= (LEAST_TURNS - 1) * period and length + period >= LEAST_WORDS:
                stops[earlier - length, period] = stop
    return sorted((start, stop - start, period) for (start, period), stop in stops.items())


def repeating_stretches(words: Words, codes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words, none across two texts, that together hold every run in full.

    In a run of period q, any few words come again within q words, but for those at
    its end. So at one power of two from q on, a long row of places is near its next
    occurrence. Row and distance bound the stretch.
    """
    grams = max(0, len(codes) - GRAM + 1)
    text = words.text_of()
    keys = mixed(text[:grams].astype(np.uint64))
    for i in range(GRAM):
        keys = mixed(keys * FIRST + codes[i : i + grams].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    distance = np.full(grams, len(codes) + 1)
    distance[order[again]] = order[again + 1] - order[again]
    found = []
    for power in range(int(np.diff(words.first).max(initial=0)).bit_length()):
        # The shortest run of a period above half this power has so many places with a near next one.
        period = (1 << power >> 1) + 1
        least = max(LEAST_WORDS, LEAST_TURNS * period) - period - GRAM + 1
        edges = np.diff(np.concatenate([[0], distance <= 1 << power, [0]]).astype(np.int8))
        opens, closes = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
        enough = closes - opens >= least
        opens, closes = opens[enough], closes[enough] + (1 << power) + GRAM - 1
        found += zip(opens.tolist(), closes.tolist())
    stretches: list[tuple[int, int]] = []
    for start, stop in sorted(found):
        if stretches and start <= stretches[-1][1]:
            stretches[-1] = stretches[-1][0], max(stop, stretches[-1][1])
        else:
            stretches.append((start, stop))
    cut = []
    for start, stop in stretches:
        first, last = np.searchsorted(words.first, [start, min(stop, len(codes)) - 1], "right") - 1
        for t in range(first, last + 1):
            a, b = max(start, words.first[t]), min(stop, words.first[t + 1])
            if b - a >= LEAST_WORDS:
                cut.append((int(a), int(b)))
    return cut


def without_turns(texts: pa.Array) -> pa.StructArray:
    """The runs of each text, and its words without the later turns of any run, with one space between them."""
    words = split_words(texts, lower=False)
    codes, _ = words.distinct()
    keep = np.ones(len(codes), bool)
    found, owners = [], []
    for a, b in repeating_stretches(words, codes):
        owner = int(np.searchsorted(words.first, a, "right")) - 1
        for start, length, period in find_runs(codes[a:b].tolist()):
            keep[a + start + period : a + start + length] = False
            found.append((a + start - int(words.first[owner]), length, period))
            owners.append(owner)
    place = pa.StructArray.from_arrays([pa.array([run[i] for run in found], pa.int64()) for i in range(3)], ["start", "length", "period"])
    bounds = np.searchsorted(np.array(owners, np.int64), np.arange(len(texts) + 1)).astype(np.int32)

    kept = np.flatnonzero(keep)
    text = words.text_of()[kept]
    # Each kept word is copied with the byte after it, which becomes a space, but for the last one of a text.
    size = words.end[kept] - words.start[kept] + 1
    size[np.flatnonzero(np.append(text[1:] != text[:-1], True)[: len(text)])] -= 1
    data = np.frombuffer(words.data, np.uint8)[runs(words.start[kept], size)]
    reach = np.append(0, np.cumsum(size))
    spaced = np.append(text[1:] == text[:-1], False)[: len(text)]
    data[reach[1:][spaced] - 1] = 32
    offsets = reach[np.searchsorted(text, np.arange(len(texts) + 1))].astype(np.int32)
    collapsed = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), place), collapsed], ["runs", "collapsed"])


def collapse_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` of each row.

    ``runs`` lists start, length and period of each run, in words from 0, by start and
    period. ``collapsed`` has the words of the text but for the later turns of runs,
    with one space between them. A null, empty or blank text has no runs and collapses
    to an empty one. Repeated rows and rows without a doc_id are treated like any other.
    """

    @F.arrow_udf(FOUND)
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [without_turns(part) for _, part in blocks(batch)]
            yield pa.concat_arrays(parts) if parts else without_turns(batch)

    return documents.select("doc_id", collapse(F.col("text").cast("string")).alias("found")).select("doc_id", "found.runs", "found.collapsed")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with the most turns, and digests of all runs and of the collapsed text."""
    found = collapse_repeats(documents)
    ranked = F.transform("runs", lambda run: F.struct((run["length"] / run["period"]).alias("turns"), -run["start"], -run["period"], run.alias("run")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    described = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_max(ranked)["run"].alias("most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    milli = F.expr("1000 * most.length div most.period")
    return described.select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period", milli.alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
