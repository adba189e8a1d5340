"""Score documents by how much better a target domain's language model predicts them than a general one.

Both models see texts as tokens of one vocabulary. They are matched: each
predicts a token from the one before it, is smoothed in the same way, and is
counted over all texts it stands for. What a document itself adds to the counts
is taken off before it is scored, so one that a model has learned from is no
better known to it than others. A document's score is its mean loss under the
general model less that under the target model.

The counts of token pairs grow with the corpus and stay a table. Documents are
dealt into chunks; each chunk gets the counts of the pairs that it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.llm.store import stored, table
from metercraft.llm.tokens import encoder, tokenizer_path, with_end
from metercraft.llm.words import blocks

SMOOTHING = 4.0
TOKEN_BITS = 32
LOSSES = "doc_id long, n_tokens long, target_loss double, general_loss double, score double"


def token_pairs(ids: pa.Array, kind: np.dtype, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """The code of each token with the one before it, and where texts start. ``mark`` stands around each text."""
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64)]) // kind.itemsize
    tokens, starts = with_end(np.frombuffer(b"".join(ids.to_pylist()), kind).astype(np.int64), starts, mark)
    # Every text ends with the mark, so the next one has it before its first token.
    return np.roll(tokens, 1) << TOKEN_BITS | tokens, starts


def chunked_ids(documents: DataFrame, target: DataFrame, path: str) -> DataFrame:
    """``(chunk, doc_id, is_target, ids)``: the token ids of each text, in chunks of a few megabytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, ids, starts in encoder(path).encode(batch.column("text")):
                found = pa.array([ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, len(found)), found], ["doc_id", "ids"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, part in blocks(batch.column("ids")):
                rows = batch.slice(begin, len(part))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), chunk)), *rows.columns], ["chunk", *rows.schema.names])
                chunk += 1

    ids = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")
    # The list of targets grows with the corpus, so it is merged at any size and never sent to every task.
    marked = ids.join(target.select("doc_id", F.lit(True).alias("is_target")).distinct().hint("merge"), "doc_id", "left")
    marked = marked.select("doc_id", F.coalesce("is_target", F.lit(False)).alias("is_target"), "ids")
    return marked.mapInArrow(number, "chunk long, doc_id long, is_target boolean, ids binary")


def pair_counts(texts: DataFrame, kind: np.dtype, mark: int) -> DataFrame:
    """``(chunk, code, target, general)``: how often each chunk has a pair in target texts and in all."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = batch.column("chunk").to_numpy()
            edges = np.flatnonzero(np.diff(chunk, prepend=-1, append=-1))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                codes, starts = token_pairs(batch.column("ids").slice(a, b - a), kind, mark)
                is_target = np.repeat(batch.column("is_target").slice(a, b - a).to_numpy(zero_copy_only=False), np.diff(starts))
                found, place = np.unique(codes, return_inverse=True)
                times = [np.bincount(some, minlength=len(found)) for some in (place[is_target], place)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), chunk[a])), *map(pa.array, (found, *times))], ["chunk", "code", "target", "general"])

    return texts.mapInArrow(counts, "chunk long, code long, target long, general long")


def text_losses(codes: np.ndarray, starts: np.ndarray, own: np.ndarray, known: np.ndarray, pairs: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Summed loss of each text in bits.

    ``pairs`` and ``tokens`` are a model's counts, of the pairs ``known`` (in order) and of
    each token; ``own`` tells which texts they include.
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    found, times = np.unique(text * len(known) + np.searchsorted(known, codes), return_counts=True)
    text_of, pair = np.divmod(found, len(known))
    used, uses = np.unique(text * len(tokens) + (codes & ((1 << TOKEN_BITS) - 1)), return_counts=True)
    before, token = known[pair] >> TOKEN_BITS, known[pair] & ((1 << TOKEN_BITS) - 1)
    mine = own[text_of]

    def others(of: np.ndarray) -> np.ndarray:
        return tokens[of] - mine * uses[np.searchsorted(used, text_of * len(tokens) + of)]

    alone = (others(token) + SMOOTHING / len(tokens)) / (tokens.sum() - mine * np.diff(starts)[text_of] + SMOOTHING)
    chance = (pairs[pair] - mine * times + SMOOTHING * alone) / (others(before) + SMOOTHING)
    return np.bincount(text_of, -times * np.log2(chance), len(starts) - 1)


def with_domain_loss(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, target_loss, general_loss, score)`` of each row of ``documents``.

    The target model learns from the documents whose doc_id is in ``target``, the general one from all.
    A null or empty text has no tokens, no losses and the score zero.
    """
    path = tokenizer_path()
    kind, mark = encoder(path).kind, encoder(path).tokenizer.get_vocab_size()
    texts = stored(chunked_ids(documents, target, path), "token-chunks")
    found = pair_counts(texts, kind, mark)
    totals = stored(found.groupBy("code").agg(F.sum("target").alias("target"), F.sum("general").alias("general")), "pair-counts")
    # One row for each token of the vocabulary, whatever the corpus.
    single = totals.groupBy(F.shiftright("code", TOKEN_BITS).alias("token")).agg(F.sum("target").alias("target"), F.sum("general").alias("general")).toArrow()
    tokens = np.zeros((2, mark + 1), np.int64)
    tokens[:, single.column("token").to_numpy()] = single.column("target").to_numpy(), single.column("general").to_numpy()
    sent = documents.sparkSession.sparkContext.broadcast(tokens)

    def losses(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        codes, starts = token_pairs(chunk.column("ids").combine_chunks(), kind, mark)
        counts = counts.sort_by("code")
        known, *pairs = (counts.column(name).to_numpy() for name in ("code", "target", "general"))
        is_target = chunk.column("is_target").to_numpy().astype(np.int64)
        size = np.diff(starts)
        total = [text_losses(codes, starts, own, known, *model) for own, *model in zip((is_target, np.ones_like(is_target)), pairs, sent.value)]
        none = size == 1
        mean = np.where(none, 0, np.array(total) / size)
        columns = [pa.array(size - 1), *(pa.array(loss, mask=none) for loss in mean), pa.array(mean[1] - mean[0])]
        return pa.Table.from_arrays([chunk.column("doc_id"), *columns], [column.split()[0] for column in LOSSES.split(", ")])

    known = found.select("chunk", "code").join(totals, "code")
    return texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(losses, LOSSES)


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good."""
    good = table(spark, data_dir, "labels").where("quality = 1")
    return with_domain_loss(table(spark, data_dir, "documents"), good)
