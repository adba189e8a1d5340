"""Nearest neighbours among many vectors by cosine, through cross-polytope hashing.

Each table of the index turns all vectors by a pseudo-random rotation (three
rounds of random signs and a fast Hadamard transform) and files a vector under
the signed axis that is nearest to it. A query looks under its few nearest
axes in every table; what it finds is compared exactly.

A filed group that is large is split into pieces, and its queries visit each.
Of vectors that are equal, only as many as can appear in an answer are filed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metercraft.llm.store import stored, table

NEAREST = 5
TABLES = 16
PROBES = 4
ROUNDS = 3
PIECE_VECTORS, PIECE_QUERIES = 16_384, 4_096
QUERY_BLOCK = 256
# Cosines closer than this are computed again in one fixed order before they are ranked.
ROUNDING = 1e-9

KEYS = ["size", "hash_table", "axis", "vector_piece", "query_piece"]
FOUND = "query_id long, vec_id long, score double"


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Each row, its length a power of two, times the Hadamard matrix of that size."""
    step = 1
    while step < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), -1)
        step *= 2
    return rows


def nearest_axes(rows: np.ndarray, probes: int, tables: int = TABLES) -> np.ndarray:
    """For each row and table the nearest signed axes, nearest first; axis 2i is +i, and 2i + 1 is -i."""
    width = 1 << max(0, rows.shape[1] - 1).bit_length()
    padded = np.zeros((len(rows), width))
    padded[:, : rows.shape[1]] = rows
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (tables, ROUNDS, width))
    out = np.zeros((len(rows), tables, min(probes, 2 * width)), np.int32)
    for number in range(tables):
        turned = padded
        for flips in signs[number]:
            turned = hadamard(turned * flips)
        both = np.stack([turned, -turned], axis=2).reshape(len(rows), -1)
        out[:, number] = np.argsort(-both, axis=1, kind="stable")[:, : out.shape[2]]
    return out


def as_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as the rows of a matrix."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def comparable(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vector, size)`` of vectors that have a direction.

    Vectors that are null, empty, zero or hold a null or non-finite number take
    no part, nor do rows without a vec_id. Of rows with one vec_id the least vector counts.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return usable.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))


def filed(vectors: DataFrame, probes: int) -> DataFrame:
    """One row for each vector, table and probe, with the axis it is filed or looked for under."""

    def axes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                rows = as_rows(some.column("vector"))
                near = nearest_axes(rows / np.linalg.norm(rows, axis=1, keepdims=True), probes)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(near.reshape(-1)), near.shape[1] * near.shape[2]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*some.columns, lists], [*some.schema.names, "axes"])

    listed = vectors.mapInArrow(axes, "vec_id long, vector array<double>, size int, axes array<int>")
    each = listed.select("vec_id", "vector", "size", F.size("axes").alias("places"), F.posexplode("axes").alias("place", "axis"))
    return each.withColumn("hash_table", F.floor(F.col("place") * TABLES / F.col("places")).cast("int")).drop("place", "places")


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, nearest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query, vector and cosine of each query's nearest rows, itself left out and ties to the smaller id."""
    length, query_length = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    for at in range(0, len(queries), QUERY_BLOCK):
        some, some_ids = queries[at : at + QUERY_BLOCK], query_ids[at : at + QUERY_BLOCK]
        cosines = some @ (rows / length[:, None]).T / query_length[at : at + QUERY_BLOCK, None]
        cosines[some_ids[:, None] == ids] = -np.inf
        last = max(0, len(ids) - nearest)
        least = np.partition(cosines, last, axis=1)[:, last]
        query, row = np.nonzero((cosines >= least[:, None] - ROUNDING) & (cosines > -np.inf))
        exact = (some[query] * rows[row]).sum(axis=1) / (query_length[at + query] * length[row])
        order = np.lexsort((ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < nearest
        yield some_ids[query[keep]], ids[row[keep]], exact[keep]


def nearest_neighbours(embeddings: DataFrame, is_query: F.Column, nearest: int = NEAREST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the vectors nearest to each row for which ``is_query`` holds, by cosine.

    Vectors of different sizes aren't compared. A query that meets fewer than ``nearest``
    vectors under its axes is compared with all of them, so it has fewer rows only if
    there are no more vectors. Of equal vectors, those with the smallest vec_id count.
    """
    vectors = stored(comparable(embeddings), "vectors")
    among_equals = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = vectors.withColumn("among_equals", among_equals).where(F.col("among_equals") <= nearest + 1).drop("among_equals")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def ranked(found: DataFrame) -> DataFrame:
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", best).where(F.col("rank") <= nearest)

    met = compared(stored(filed(members, 1), "filed-vectors"), stored(filed(vectors.where(is_query), PROBES), "probes"), nearest)
    met = stored(ranked(met), "neighbours")
    enough = met.where(F.col("rank") == nearest).select(F.col("query_id").alias("vec_id"))
    # These and all members lie under one axis of a table of their own. Without such queries no vector is moved.
    one_axis = ("vec_id", "vector", "size", F.lit(0).alias("axis"), F.lit(-1).alias("hash_table"))
    lacking = stored(vectors.where(is_query).join(enough, "vec_id", "left_anti").select(*one_axis), "lacking-neighbours")
    more = compared(members.select(*one_axis), lacking, nearest)
    return ranked(met.select("query_id", "vec_id", "score").union(more)).select("query_id", "rank", "vec_id", "score")


def compared(members: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """``(query_id, vec_id, score)``: the nearest members that each query has under each axis."""

    def pieces(rows: DataFrame, name: str, most: int) -> DataFrame:
        # One row for each table and axis.
        return rows.groupBy(KEYS[:3]).agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    split = pieces(members, "vector_pieces", PIECE_VECTORS).join(pieces(queries, "query_pieces", PIECE_QUERIES), KEYS[:3])

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one piece of its kind, to meet each piece of the other."""
        placed = rows.join(F.broadcast(split), KEYS[:3])
        placed = placed.withColumn(f"{own}_piece", F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_pieces")).cast("int"))
        placed = placed.withColumn(f"{other}_piece", F.explode(F.sequence(F.lit(0), F.col(f"{other}_pieces") - 1)))
        return placed.select(*KEYS, "vec_id", "vector")

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(queries) and len(members):
            sides = [(as_rows(side.column("vector").combine_chunks()), side.column("vec_id").to_numpy()) for side in (queries, members)]
            for found in best_of(*sides[0], *sides[1], nearest):
                for column, values in zip(columns, found):
                    column.append(values)
        return pa.table([np.concatenate(column) for column in columns], ["query_id", "vec_id", "score"])

    asked, there = dealt(queries, "query", "vector").groupBy(KEYS), dealt(members, "vector", "query").groupBy(KEYS)
    return asked.cogroup(there).applyInArrow(compare, FOUND)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
