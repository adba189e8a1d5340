"""A table with one current row per key that takes batches of new rows.

Rows lie in slices by a hash of their key. A batch reads and writes only the
slices that its keys fall in, in a folder of its own, and a slice's newest folder
is its current state. Nothing is changed in place: readers never meet a
half-written slice, and a batch that is repeated writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICES = 64


class KeyedTable:
    """``slices`` is fixed for the table's life. Only slice and batch numbers ever reach the driver."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, slices: int = SLICES):
        self.spark, self.path, self.schema, self.key, self.slices = spark, path, schema, key, slices

    def sliced(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("slice", F.pmod(F.xxhash64(self.key), F.lit(self.slices)).cast("int"))

    def newest(self, before: int | None = None) -> dict[int, int]:
        """The batch that wrote each slice last, among those before ``before``."""
        written = self.spark.read.schema("slice int, batch_id int").parquet(f"{self.path}_slices")
        if before is not None:
            written = written.where(F.col("batch_id") < before)
        return dict(map(tuple, written.groupBy("slice").agg(F.max("batch_id")).collect()))

    def read(self, newest: dict[int, int] | None = None) -> DataFrame:
        """The current rows, or those of the given slices as the given batches wrote them."""
        newest = self.newest() if newest is None else newest
        folders = [f"{self.path}/batch_id={batch}/slice={part}" for part, batch in newest.items()]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Bring a batch in; batches are numbered from 0.

        ``merge`` makes the new state of the touched slices from their stored rows and ``rows``.
        """
        rows = rows.persist()
        touched = {row[0] for row in self.sliced(rows).select("slice").distinct().collect()}
        stored = self.newest(before=batch_id) if batch_id else {}
        merged = merge(self.read({part: batch for part, batch in stored.items() if part in touched}), rows)
        self.sliced(merged).hint("rebalance", F.col("slice")).write.mode("overwrite").partitionBy("slice").parquet(f"{self.path}/batch_id={batch_id}")
        # Written last: a slice is current only when all of it is there.
        slices = self.spark.createDataFrame([(part, batch_id) for part in sorted(touched)], "slice int, batch_id int")
        slices.coalesce(1).write.mode("overwrite").parquet(f"{self.path}_slices/of={batch_id}")
        rows.unpersist()
