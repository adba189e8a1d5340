"""The ids of all messages that a job has taken, kept in a table instead of streaming state.

The table is partitioned by micro-batch and publish day, and bucketed by id. A
micro-batch brings its own ids into the same buckets and meets the stored ones
there, so what is stored is never shuffled. Copies of a message share their
publish time, so only days that the micro-batch holds are read, and a copy is
found however late it comes.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.operators.parse import one_per_message


class MessageIds:
    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        # Buckets are known to the session's catalog only; the name follows from the folder.
        self.name = f"message_ids_{sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (message_id BIGINT, batch_id INT, publish_day DATE) USING parquet "
            f"PARTITIONED BY (batch_id, publish_day) CLUSTERED BY (message_id) SORTED BY (message_id) "
            f"INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def earlier(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Ids that earlier micro-batches had on the publish days of ``rows``."""
        first, last = rows.agg(F.min("publish_day"), F.max("publish_day")).first()
        days = F.col("publish_day").between(F.lit(first), F.lit(last))
        return self.spark.table(self.name).where((F.col("batch_id") < batch_id) & days).select("message_id")

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows whose message no earlier micro-batch had. ``rows`` comes from ``in_buckets``."""
        return rows.join(self.earlier(rows, batch_id), "message_id", "left_anti")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the ids of a micro-batch; one that is repeated replaces its own."""
        rows.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION (batch_id = {batch_id}, publish_day) "
            "SELECT message_id, publish_day FROM {rows}",
            rows=rows,
        )

    def in_buckets(self, messages: DataFrame) -> DataFrame:
        """One row per message with its publish day, placed as the table is and persisted there.

        Copies of a message meet in its bucket, so that messages are shuffled once.
        """
        once = one_per_message(messages.repartition(self.buckets, "message_id"))
        return once.withColumn("publish_day", F.to_date("publish_time")).persist()
