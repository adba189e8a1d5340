"""Nearest vectors of small tables against all cosines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metercraft.llm.neighbours import nearest_neighbours


@pytest.mark.parametrize("count", [1, 3, 8, 60])
def test_queries_get_as_many_neighbours_as_there_are(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 16))
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(900, None), (901, [0.0] * 16)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 2 == 0).collect()
    scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = scaled @ scaled.T
    np.fill_diagonal(cosines, -2)
    for query in range(0, count, 2):
        got = [(row.vec_id, row.score) for row in sorted(found, key=lambda row: row.rank) if row.query_id == query]
        assert len(got) == min(5, count - 1)
        assert all(abs(score - cosines[query, vec_id]) < 1e-12 for vec_id, score in got)
        if count <= 8:
            assert [vec_id for vec_id, _ in got] == np.argsort(-cosines[query])[: len(got)].tolist()
