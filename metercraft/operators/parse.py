"""Turn raw usage lines into typed metered events or quarantined rejects.

The same functions serve batch tables and streaming DataFrames. Parsing is a
single projection of built-in expressions; rows repeating a ``message_id`` are
copies of one message delivered again, so every public result keeps one row
per message. Deduplication is placed after the filters of each job so that only
the surviving, projected rows are shuffled by ``message_id``, and the map-side
partial aggregate collapses copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metercraft.functions import parsing as P
from metercraft.functions.timecols import in_billable_range, instant

EVENT_COLUMNS = (
    "message_id",
    "message_time",
    "id",
    "event_name",
    "workflow_name",
    "user_name",
    "subscription_id",
    "correlation_id",
    "timestamp_ms",
)


def parse_lines(messages: DataFrame, keep: tuple[str, ...] = ("message_id", "message_time")) -> DataFrame:
    """Parse every line, keeping copies: the kept message columns, the seven
    fields (null where the line does not parse) and ``reason`` (null when it parses).

    The pieces are produced by ``inline`` of a one-element array. Filters of
    later steps stay above that generator instead of being rewritten in terms of
    ``split(line)``, so each line is split once rather than once per reference.
    """
    pieces = P.split_line(F.col("line"))
    split = messages.select(*keep, F.col("line"), F.inline(F.array(F.struct(pieces.alias("_pieces")))))
    timestamp_text = P.field_at(F.col("_pieces"), P.FIELD_COUNT - 1)
    with_ts = split.select(
        *keep,
        "line",
        "_pieces",
        F.when(F.size("_pieces") >= P.FIELD_COUNT, P.strict_long(timestamp_text)).alias("timestamp_ms"),
    )
    reason = P.reject_reason(F.col("_pieces"), F.col("timestamp_ms"))
    fields = [
        F.when(reason.isNull(), P.field_at(F.col("_pieces"), i)).alias(name)
        for i, name in enumerate(P.TEXT_FIELDS)
    ]
    return with_ts.select(*keep, "line", *fields, "timestamp_ms", reason.alias("reason"))


def parsed_rows(messages: DataFrame, keep: tuple[str, ...] = ("message_id", "message_time")) -> DataFrame:
    """Rows whose line parses, copies kept, as metered-event columns."""
    parsed = parse_lines(messages, keep)
    return parsed.where(F.col("reason").isNull()).select(*keep, *P.TEXT_FIELDS, "timestamp_ms")


def one_per_message(df: DataFrame) -> DataFrame:
    """One row per ``message_id``; copies of a message are identical rows."""
    return df.dropDuplicates(["message_id"])


def parse_events(messages: DataFrame) -> DataFrame:
    """Typed metered events, one per message whose line parses."""
    return one_per_message(parsed_rows(messages)).select(*EVENT_COLUMNS)


def reject_lines(messages: DataFrame) -> DataFrame:
    """Lines that do not parse, one per message, with the original line and its cause."""
    parsed = parse_lines(messages)
    rejected = parsed.where(F.col("reason").isNotNull()).select("message_id", "line", "message_time", "reason")
    return one_per_message(rejected)


def parse_error_count(messages: DataFrame) -> DataFrame:
    """One row: messages that fail to parse, all distinct messages, and those that parse."""
    reasons = one_per_message(
        parse_lines(messages, keep=("message_id",)).select("message_id", F.col("reason").isNotNull().alias("bad"))
    )
    counts = reasons.agg(
        F.count_if("bad").alias("parse_errors"),
        F.count(F.lit(1)).alias("total_messages"),
    )
    return counts.select(
        "parse_errors",
        "total_messages",
        (F.col("total_messages") - F.col("parse_errors")).alias("parsed"),
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop events whose timestamp cannot be billed."""
    return events.where(in_billable_range(F.col("timestamp_ms"))).withColumn(
        "event_time", instant(F.col("timestamp_ms"))
    )
