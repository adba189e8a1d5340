"""The message stream: files of prepared messages, or of plain texts with a time attribute."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.functions.parsing import strict_long
from metercraft.functions.timecols import instant
from metercraft.sources.tables import MESSAGE_SCHEMA


def read_message_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Stream message files (Parquet) below ``path`` with the declared schema.

    ``path`` may be a folder that senders keep adding files to, a glob, or one
    file; files are taken in modification order, at most
    ``max_files_per_trigger`` per micro-batch. No schema is inferred.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        # The file source reads a single file only through a glob; a one-character
        # class matches exactly this file.
        path = f"{path[:-1]}[{path[-1]}]"
        base_path = base_path or os.path.dirname(path)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def read_text_stream(
    spark: SparkSession, path: str, time_attribute: str = "timestamp_ms", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream text messages that have no id, only a time attribute in epoch milliseconds.

    Files hold one JSON object a line, with the text as ``payload`` and a map of texts as
    ``attributes``. The result has the message schema with ids left null. The
    message time is null if the attribute is missing or no such number. Where a line
    isn't such an object, it is taken as the text, without attributes.
    """
    reader = spark.readStream.schema("payload string, attributes map<string, string>, broken string")
    reader = reader.option("columnNameOfCorruptRecord", "broken")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    unknown = F.lit(None)
    return reader.json(path).select(
        unknown.cast("bigint").alias("message_id"),
        F.coalesce("payload", "broken", F.lit("")).alias("line"),
        instant(strict_long(F.col("attributes")[time_attribute])).alias("message_time"),
        unknown.cast("timestamp").alias("publish_time"),
        unknown.cast("string").alias("ordering_key"),
    )
