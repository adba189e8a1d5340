"""Results that grow by micro-batch, merged in tiers of growing size.

Each micro-batch writes only the rows that its own events make. Every eighth one
also merges the last eight folders into one of the next tier, every 64th merges
eight of those, and so on. So each row is rewritten once per tier, what a
micro-batch costs does not grow with the history, and a reader merges few
folders. Folders are named by the micro-batch that wrote them, so a repeated
micro-batch writes the same again; no folder is changed afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDERS = 8


def folder(path: str, batches: int, last: int) -> str:
    return f"{path}/batches={batches}/last={last}"


def folders_up_to(path: str, batch_id: int) -> list[str]:
    """The folders that together hold the micro-batches 0 to ``batch_id``, each once."""
    found, done, batches = [], 0, 1
    while batches * FOLDERS <= batch_id + 1:
        batches *= FOLDERS
    while done <= batch_id:
        if done + batches <= batch_id + 1:
            done += batches
            found.append(folder(path, batches, done - 1))
        else:
            batches //= FOLDERS
    return found


def add_tiered(rows: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Store the rows of a micro-batch, and merge the tiers that are full with it."""
    spark, schema, batches = rows.sparkSession, rows.schema, 1
    rows.write.mode("overwrite").parquet(folder(path, 1, batch_id))
    while (batch_id + 1) % (batches * FOLDERS) == 0:
        full = [folder(path, batches, batch_id - i * batches) for i in range(FOLDERS)]
        batches *= FOLDERS
        merged = merge(spark.read.schema(schema).parquet(*full)).select(*schema.names)
        merged.write.mode("overwrite").parquet(folder(path, batches, batch_id))
    # Written last: readers use what a micro-batch wrote only when all of it is there.
    spark.range(1).select(F.lit(batch_id).alias("batch_id")).write.mode("overwrite").parquet(f"{path}_complete/of={batch_id}")


def read_tiered(spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The merged rows of all complete micro-batches."""
    last = spark.read.schema("batch_id int").parquet(f"{path}_complete").agg(F.max("batch_id")).first()[0]
    return merge(spark.read.schema(schema).parquet(*folders_up_to(path, last)))
