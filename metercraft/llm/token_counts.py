"""Count the tokens of whole texts without making token ids.

A byte-pair tokenizer starts from single bytes and joins neighbours, always the
pair that its merge list has first. Each join makes one token less, so a text
has as many tokens as it has bytes less the joins. Pairs wait in a heap, and the
symbols are a linked list, so a stretch of n letters takes n log n steps however
long it is.

Joins never cross the borders at which the tokenizer's own splitting rule cuts a
text. What lies between two white space characters is cut the same way wherever
it stands, given whether a single space comes before it, so each distinct
stretch is counted once and then looked up.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.llm.store import table
from metercraft.llm.words import PADDING, blocks, split_words

TOKENIZER_FILE = "byte_bpe_50k.json"
MOST_TOKENS = 512
CACHED_STRETCHES = 400_000

# White space that does not end a word here but may be white space to the tokenizer.
OTHER_SPACE = re.compile(r"[^\S\t\n\v\f\r ]")

_COUNTERS: dict[str, "TokenCounter"] = {}


class TokenCounter:
    """Counts tokens by the merge list of a byte-level tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(rules["model"]["merges"])}
        self.controls = [token["content"] for token in rules["added_tokens"]]
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.pieces: dict[str, int] = {}
        self.stretches: dict[bytes, int] = {}

    def merged(self, symbols: list[str]) -> int:
        """How many symbols are left when no neighbours can be joined any more."""
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        ranks, left = self.ranks, end
        # Of two pairs with one rank, the first in the text is joined first.
        waiting = [(rank, i) for i in range(end - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if not symbols[i] or j == end or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two was joined to another neighbour meanwhile
            symbols[i] += symbols[j]
            symbols[j] = ""
            left -= 1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(waiting, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(waiting, (rank, h))
        return left

    def count(self, text: str) -> int:
        """Tokens of a text without control strings."""
        total = 0
        for piece, _ in self.splitter.pre_tokenize_str(text):
            found = self.pieces.get(piece)
            if found is None:
                if len(self.pieces) > CACHED_STRETCHES:
                    self.pieces.clear()
                found = self.pieces[piece] = self.merged(list(piece))
            total += found
        return total

    def count_whole(self, text: str) -> int:
        """Tokens of any text; a control string is one token and parts what is around it."""
        for control in self.controls:
            if control in text:
                parts = text.split(control)
                return len(parts) - 1 + sum(map(self.count_whole, parts))
        return self.count(text)

    def count_stretch(self, stretch: bytes) -> int:
        """Tokens of white space and the word after it; -1 if they depend on what stands around them."""
        found = self.stretches.get(stretch)
        if found is None:
            text = stretch.decode()
            found = self.stretches[stretch] = -1 if OTHER_SPACE.search(text) else self.count(text)
        return found

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        out = np.zeros(len(texts), np.int64)
        for begin, part in blocks(texts):
            if len(self.stretches) > CACHED_STRETCHES:
                self.stretches.clear()
            out[begin : begin + len(part)] = self.block_counts(part)
        return out

    def block_counts(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, lower=False)
        each = [text or "" for text in texts.to_pylist()]
        data = "".join(each).encode() + PADDING
        # A stretch reaches from the end of the word before, or the start of the text, to the end of a word.
        opens = np.append(0, words.end[:-1])[: len(words.end)]
        opens = np.maximum(opens, words.text_start[words.text_of()])
        code, example = replace(words, data=data, start=opens).distinct()
        tokens = np.array([self.count_stretch(data[a:b]) for a, b in zip(opens[example].tolist(), words.end[example].tolist())], np.int64)[code]
        reach = np.append(0, np.cumsum(tokens))
        out = reach[words.first[1:]] - reach[words.first[:-1]]
        unsure = np.zeros(len(texts), bool)
        unsure[words.text_of()[tokens < 0]] = True
        # White space at the end of a text belongs to no stretch.
        last = np.append(0, words.end)[words.first[1:]]
        last = np.maximum(last, words.text_start[:-1])
        for i in np.flatnonzero(~unsure & (last < words.text_start[1:])).tolist():
            out[i] += self.count(data[last[i] : words.text_start[i + 1]].decode())
        if any(control.encode() in data for control in self.controls):
            unsure |= [any(control in text for control in self.controls) for text in each]
        for i in np.flatnonzero(unsure).tolist():
            out[i] = self.count_whole(each[i])
        return out


def counter(path: str) -> TokenCounter:
    """This process's counter for the file at ``path``."""
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


def counted(documents: DataFrame, path: str | None = None, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of each row.

    ``path`` is a byte-level tokenizer file; by default the one in the folder that
    TOKENIZER_DIR names. A null text counts as an empty one, with no bytes and no
    tokens. Repeated rows and rows without a doc_id are counted like any other.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(counter(path).counts(batch))

    text = F.col("text").cast("string")
    rows = documents.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > most_tokens)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training window."""
    return counted(table(spark, data_dir, "documents"))
