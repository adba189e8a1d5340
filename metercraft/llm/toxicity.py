"""Score documents for toxicity by a lexicon that also catches misspelled terms.

The lexicon is learned: words and stems that labelled toxic documents have far
more often than others. Its terms form a trie. Each distinct word of the corpus
becomes a Levenshtein automaton, and the paths that trie and automaton share
lead to the terms within a few edits. How much a term tells, spelled right or
not, comes from the labelled documents that have it.

Where a term occurs, its neighbourhood decides: a term inside quotation marks
counts for less, several terms close together for more. The strongest
neighbourhood gives the document's score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress, product
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.llm.labelled import held_out, training_texts
from metercraft.llm.store import table
from metercraft.llm.words import blocks, split_words

FOLDS, HELD_OUT_FOLD = 4, 2
# Labelled texts of each class that the lexicon is learned from, at most.
TRAINING_TEXTS = 1_500
THRESHOLD = 0.3

STEM_LETTERS = range(4, 9)
MOST_TERMS = 2_000
# Many ordinary words are one edit away from terms of these lengths.
SHORT_TERMS = range(4, 6)
NEAR_WORDS = 12
# What is assumed of misspelled and quoted terms, as documents that were seen already.
ASSUMED = 2.0
MISSPELLED, QUOTED = 0.6, 0.2
CACHED_WORDS = 400_000

LETTERS = re.compile(r"[^\W\d_]+")
PAIRED_QUOTES = {"“": "”", "«": "»", "„": "“", "‘": "’"}
OPENED_BY = {'"': ['"']} | {closing: [opening] for opening, closing in PAIRED_QUOTES.items()}
# An apostrophe before a letter closes nothing.
QUOTE_MARKS = re.compile(r'["“”«»„‘\n]|’(?![^\W\d_])')


def edits_allowed(letters: int) -> int:
    """How many edits a term of this length may have. Neighbouring letters that changed places are one."""
    return 0 if letters < SHORT_TERMS[0] else 1 if letters < 10 else 2


@dataclass
class Node:
    """A place in the trie; ``word`` and ``stem`` name the terms that end here."""

    next: dict[str, Node] = field(default_factory=dict)
    word: str | None = None
    stem: str | None = None
    longest: int = 0


class Lexicon:
    """Terms in a trie. A term that ends in ``*`` stands for all words that begin with it.

    ``ordinary`` words are never taken for a misspelled short term.
    """

    def __init__(self, terms: list[str], ordinary: set[str] = frozenset()):
        self.root, self.ordinary = Node(), ordinary
        # What some part of a word has to be, by its place, for any term to be near: in words that
        # may be a misspelled short term, and in longer ones.
        self.parts: dict[bool, dict[tuple[int, int], set[str]]] = {True: defaultdict(set), False: defaultdict(set)}
        for term in terms:
            letters, node = term.rstrip("*"), self.root
            for letter in letters:
                node.longest = max(node.longest, len(letters))
                node = node.next.setdefault(letter, Node())
            node.longest = max(node.longest, len(letters))
            if term.endswith("*"):
                node.stem = term
            else:
                node.word = term
            short = len(letters) in SHORT_TERMS
            if short and node.stem:
                self.parts[False][0, len(letters)].add(letters)
            # Of a term cut into one part more than it may have edits, some part is spelled right.
            edits = edits_allowed(len(letters))
            cuts = [len(letters) * i // (edits + 1) for i in range(edits + 2)]
            # Letters that changed places across a cut spoil both sides, so each side is also known that way.
            for swapped in product((False, True), repeat=edits):
                spelled = list(letters)
                for cut in compress(cuts[1:-1], swapped):
                    spelled[cut - 1 : cut + 1] = spelled[cut], spelled[cut - 1]
                for a, b in zip(cuts, cuts[1:]):
                    # Edits before a part move it; nothing is before the first one.
                    for moved in range(-edits, edits + 1) if a else (0,):
                        for parts in (self.parts[True],) if short else self.parts.values():
                            parts[a + moved, b + moved].add("".join(spelled[a:b]))

    def may_match(self, word: str) -> bool:
        parts = self.parts[len(word) <= SHORT_TERMS[-1] + edits_allowed(SHORT_TERMS[-1])]
        return any(word[a:b] in known for (a, b), known in parts.items())

    def nearest(self, word: str) -> tuple[str, int] | None:
        """The term with the fewest edits to the word, and their number; None if no term is near enough."""
        if not self.may_match(word):
            return None
        found: list[tuple[int, int, str]] = []
        ordinary = word in self.ordinary

        def walk(node: Node, state: list[int], letters: int, last: str, earlier: list[int]) -> None:
            # state[i]: edits between the path so far and the first i letters of the word;
            # earlier: the same before the path's last letter.
            allowed = 0 if ordinary and letters in SHORT_TERMS else edits_allowed(letters)
            if node.word and state[-1] <= allowed:
                found.append((state[-1], -letters, node.word))
            # Many words begin nearly like a short stem, so if it is misspelled, nothing may follow it.
            edits = state[-1] if letters in SHORT_TERMS and min(state) else min(state)
            if node.stem and edits <= allowed:
                found.append((edits, -letters, node.stem))
            for letter, child in node.next.items():
                after = [state[0] + 1]
                for i, other in enumerate(word):
                    after.append(min(after[i] + 1, state[i + 1] + 1, state[i] + (letter != other)))
                    if i and letter == word[i - 1] and other == last:
                        after[-1] = min(after[-1], earlier[i - 1] + 1)
                # If the next letter changed places with this one, the count goes on from the row before.
                most = edits_allowed(child.longest)
                if min(after) <= most or any(edits < most and letter == other for edits, other in zip(state, word[1:])):
                    walk(child, after, letters + 1, letter, state)

        walk(self.root, list(range(len(word) + 1)), 0, "", [])
        return (min(found)[2], min(found)[0]) if found else None


def spellings(word: str) -> list[str]:
    """What a word between white space may be read as: its runs of letters, and all of it without outer marks."""
    runs = LETTERS.findall(word)
    whole = word[word.find(runs[0]) : word.rfind(runs[-1]) + len(runs[-1])] if runs else ""
    return runs if len(runs) < 2 else [*runs, whole]


def distinct_texts(texts: list[tuple[str, int]]) -> list[tuple[set[str], int, str]]:
    """Words, label and text of each labelled document that isn't a near copy of an earlier one."""
    seen: set[int] = set()
    out = []
    for text, label in texts:
        words = LETTERS.findall(text.lower())
        least = sorted({crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))})[:4]
        if words and seen.isdisjoint(least):
            out.append((set(words), label, text))
        seen.update(least)
    return out


def learn_terms(documents: list[tuple[set[str], int, str]]) -> list[str]:
    """Words and stems that toxic documents have more often than chance explains."""
    counts = {0: Counter(), 1: Counter()}
    for words, label, _ in documents:
        counts[label].update(words)
        counts[label].update({f"{word[:n]}*" for word in words for n in STEM_LETTERS if len(word) >= n})
    toxic = sum(label for _, label, _ in documents)
    if not toxic or toxic == len(documents):
        return []
    share = toxic / len(documents)
    scored = []
    for term, t in counts[1].items():
        c = counts[0][term]
        precision = t / (t + c)
        if precision > 0.7:
            gain = t * math.log(precision / share) + (c * math.log((1 - precision) / (1 - share)) if c else 0)
            # Among so many terms, a chance gain of this size is to be expected once.
            if gain > math.log(len(counts[1])):
                scored.append((-gain, -len(term.rstrip("*")), term))
    terms: list[str] = []
    kept: set[str] = set()
    for _, _, term in sorted(scored):
        letters = term.rstrip("*")
        if not any(letters[:n] in kept for n in range(4, len(letters) + 1)) and not any(other.startswith(letters) for other in kept):
            terms.append(term)
            kept.add(letters)
        if len(terms) == MOST_TERMS:
            break
    return terms


def quotations(text: str) -> list[int]:
    """Where quotations open and close, in turn. Marks pair up within a line, however long; a mark without a partner opens nothing."""
    pairs: list[tuple[int, int]] = []
    opened: dict[str, int] = {}
    for found in QUOTE_MARKS.finditer(text):
        mark, at = found[0], found.start()
        if mark == "\n":
            opened.clear()
            continue
        closed = [opened.pop(opening) for opening in OPENED_BY.get(mark, ()) if opening in opened]
        pairs += [(start, at) for start in closed]
        if not closed and (mark in PAIRED_QUOTES or mark == '"'):
            opened.setdefault(mark, at)
    edges: list[int] = []
    for start, stop in sorted(pairs):
        if edges and start <= edges[-1]:
            edges[-1] = max(edges[-1], stop)
        else:
            edges += [start, stop]
    return edges


def is_quoted(text: str, edges: list[int], start: int, stop: int) -> bool:
    """Whether the letters of a word lie inside a quotation; its marks may touch them."""
    return bisect(edges, LETTERS.search(text, start, stop).start()) % 2 == 1


class ToxicityModel:
    """A learned lexicon with what each term tells, by (term, misspelled, quoted)."""

    def __init__(self, terms: list[str], ordinary: set[str] = frozenset()):
        self.lexicon = Lexicon(terms, ordinary)
        # By kind of occurrence: toxic documents that have it, and all that do.
        self.seen: dict[tuple[str, bool, bool], tuple[int, int]] = {}
        self.without = 0.0
        self.known: dict[bytes, tuple[str, bool] | None] = {}

    def term_of(self, word: bytes) -> tuple[str, bool] | None:
        """The term that a word is or misspells, and whether it is misspelled."""
        if word not in self.known:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            near = [found for reading in spellings(word.decode("utf-8", "replace").lower()) if (found := self.lexicon.nearest(reading))]
            best = min(near, key=lambda found: found[1], default=None)
            self.known[word] = best and (best[0], best[1] > 0)
        return self.known[word]

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, tuple[str, bool, bool]]]]]:
        """Index of each text with terms, and their places, in words, with what they are."""
        for begin, part in blocks(texts):
            words = split_words(part)
            if not len(words.start):
                continue
            code, distinct = pd.factorize(words.hashes())
            example = np.zeros(len(distinct), np.int64)
            example[code[::-1]] = np.arange(len(code))[::-1]
            terms = [self.term_of(words.data[a:b]) for a, b in zip(words.start[example].tolist(), words.end[example].tolist())]
            at = np.flatnonzero(np.array([term is not None for term in terms])[code])
            owner = np.searchsorted(words.first, at, "right") - 1
            for text in np.unique(owner).tolist():
                raw = part[text].as_py()
                data, edges = raw.encode(), quotations(raw)
                found = []
                for word in at[owner == text].tolist():
                    a, b = (int(place[word] - words.text_start[text]) for place in (words.start, words.end))
                    a, b = len(data[:a].decode("utf-8", "replace")), len(data[:b].decode("utf-8", "replace"))
                    found.append((word, (*terms[code[word]], is_quoted(raw, edges, a, b))))
                yield begin + text, found

    def learn_weights(self, documents: list[tuple[set[str], int, str]]) -> None:
        """How often documents with each kind of occurrence are toxic, and those with none."""
        having: dict[tuple[str, bool, bool], list[int]] = defaultdict(list)
        left = dict(enumerate(label for _, label, _ in documents))
        for i, found in self.occurrences(pa.array([text for _, _, text in documents], pa.string())):
            label = left.pop(i)
            plain = any(not wrong and not quoted for _, (_, wrong, quoted) in found)
            for kind in {kind for _, kind in found}:
                # Documents that also have a plain term say nothing of the misspelled or quoted ones.
                if not plain or not (kind[1] or kind[2]):
                    having[kind].append(label)
        # A text without any term is never called toxic, however many such texts were labelled so.
        self.without = min(THRESHOLD / 2, (sum(left.values()) + 0.1) / (len(left) + 1))
        self.seen = {kind: (sum(labels), len(labels)) for kind, labels in having.items()}

    def weight(self, kind: tuple[str, bool, bool]) -> float:
        toxic, total = self.seen.get(kind, (0, 0))
        assumed = (MISSPELLED if kind[1] else 0.9) * (QUOTED / 0.9 if kind[2] else 1)
        return (toxic + ASSUMED * assumed) / (total + ASSUMED)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; null and empty texts get that of texts without any term."""
        out = np.full(len(texts), self.without)
        for i, found in self.occurrences(texts):
            places = np.array([word for word, _ in found])
            clean = np.log1p(-np.minimum([self.weight(kind) for _, kind in found], 0.99))
            reach = np.concatenate([[0.0], np.cumsum(clean)])
            window = reach[np.searchsorted(places, places + NEAR_WORDS, "right")] - reach[: len(places)]
            out[i] = max(out[i], 1 - math.exp(window.min()))
        return out


def learn(documents: DataFrame, labels: DataFrame, training_size: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model from up to ``training_size`` labelled texts of each class that are not held out."""
    known = distinct_texts(training_texts(documents, labels, "toxic", FOLDS, HELD_OUT_FOLD, training_size))
    ordinary = {reading for _, label, text in known if not label for word in set(text.lower().split()) for reading in spellings(word)}
    model = ToxicityModel(learn_terms(known), ordinary)
    model.learn_weights(known)
    model.known.clear()
    return model


def with_toxicity(documents: DataFrame, labels: DataFrame, column: str = "toxicity") -> DataFrame:
    """``documents`` with their scores in ``column``; an input column of that name is replaced."""
    texts = documents.select("doc_id", F.col("text").cast("string"))
    sent = documents.sparkSession.sparkContext.broadcast(learn(texts, labels))

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(sent.value.scores(batch))

    return documents.withColumn(column, toxicity(F.col("text").cast("string")))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns, whatever these are called.

    Null and empty texts stay, repeated rows stay or go together, and an empty table stays empty.
    """
    score = "toxicity"
    while score in (name.lower() for name in documents.columns):
        score += "_"
    return with_toxicity(documents, labels, score).where(F.col(score) < threshold).drop(score)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; held-out documents took no part in learning."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_toxicity(documents, table(spark, data_dir, "labels")).select(
        "doc_id",
        held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
