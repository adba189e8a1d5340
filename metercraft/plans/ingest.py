"""Intake jobs: typed events, quarantine, parse-error totals and input-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.config import DAY_MS, DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import parsing as P
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.operators import parse as OP
from metercraft.plans.parsed_sql import PARSED_MESSAGES_CTE
from metercraft.session import use_utc
from metercraft.sources.tables import Tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed metered events, one per message whose line parses."""
    return OP.parse_events(_tables(spark, data_dir).messages())


PARSE_EVENTS_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT message_id, message_time, id, event_name, workflow_name, user_name, subscription_id,
       correlation_id, timestamp_ms
FROM events
"""
)


def reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with the original line, message time and cause."""
    return OP.reject_lines(_tables(spark, data_dir).messages())


REJECT_LINES_SQL = PARSED_MESSAGES_CTE + "SELECT message_id, line, message_time, reason FROM rejects"


def parse_error_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's parse-error counter over the whole input, with totals."""
    return OP.parse_error_count(_tables(spark, data_dir).messages())


PARSE_ERROR_COUNT_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT count(*) FILTER (WHERE timestamp_ms IS NULL)::BIGINT AS parse_errors,
       count(*)::BIGINT AS total_messages,
       count(*) FILTER (WHERE timestamp_ms IS NOT NULL)::BIGINT AS parsed
FROM rows
"""
)


def billable_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events whose name is exactly a billable catalog name."""
    t = _tables(spark, data_dir)
    rows = OB.billable_filter(OP.parsed_rows(t.messages()), t.catalog())
    return OP.one_per_message(rows).select(*OP.EVENT_COLUMNS)


BILLABLE_FILTER_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT message_id, message_time, id, event_name, workflow_name, user_name, subscription_id,
       correlation_id, timestamp_ms
FROM events
WHERE event_name IN (SELECT event_name FROM event_catalog WHERE billable)
"""
)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the service delivered more than once, with their number of copies."""
    messages = _tables(spark, data_dir).messages()
    per_message = messages.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("line").alias("line"),
        F.any_value("message_time").alias("message_time"),
    )
    return per_message.where(F.col("copies") >= 2)


REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*)::BIGINT AS copies, any_value(line) AS line,
       any_value(message_time AT TIME ZONE 'UTC') AS message_time
FROM usage_lines GROUP BY message_id HAVING count(*) >= 2
"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rejected lines by cause, with their share of the day's messages.

    One aggregate per day counts all messages and each cause at once; the
    causes are then unpivoted into rows.
    """
    messages = _tables(spark, data_dir).messages()
    parsed = OP.parse_lines(messages, keep=("message_id", "message_time")).select(
        "message_id", "message_time", "reason"
    )
    per_message = OP.one_per_message(parsed).withColumn("day", F.to_date("message_time"))
    per_day = per_message.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason") == P.TOO_FEW_FIELDS).alias("too_few"),
        F.count_if(F.col("reason") == P.BAD_TIMESTAMP).alias("bad_ts"),
    )
    long = per_day.select(
        "day",
        "messages",
        F.explode(
            F.array(
                F.struct(F.lit(P.TOO_FEW_FIELDS).alias("reason"), F.col("too_few").alias("rejects")),
                F.struct(F.lit(P.BAD_TIMESTAMP).alias("reason"), F.col("bad_ts").alias("rejects")),
            )
        ).alias("r"),
    )
    return long.where(F.col("r.rejects") > 0).select(
        "day",
        F.col("r.reason").alias("reason"),
        F.col("r.rejects").alias("rejects"),
        "messages",
        (F.col("r.rejects") / F.col("messages")).alias("share"),
    )


QUARANTINE_SUMMARY_SQL = (
    PARSED_MESSAGES_CTE
    + """
, daily AS (SELECT CAST(message_time AS DATE) AS day, count(*) AS messages FROM rows GROUP BY 1)
SELECT d.day, r.reason, count(*)::BIGINT AS rejects, any_value(d.messages)::BIGINT AS messages,
       (count(*) / any_value(d.messages))::DOUBLE AS share
FROM rejects r JOIN daily d ON CAST(r.message_time AS DATE) = d.day
GROUP BY d.day, r.reason
"""
)


def hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, messages, redeliveries, rejects, bytes and publish lag per hour of arrival.

    Copies are folded per message first (counting them), then per hour, so
    every figure comes from two aggregates with map-side combining.
    """
    messages = _tables(spark, data_dir).messages()
    parsed = OP.parse_lines(messages, keep=("message_id", "message_time", "publish_time"))
    rows = parsed.select(
        "message_id",
        F.date_trunc("hour", "publish_time").alias("hour_start"),
        F.col("reason").isNotNull().alias("rejected"),
        F.octet_length("line").alias("bytes"),
        (TC.millis(F.col("publish_time")) - TC.millis(F.col("message_time"))).alias("lag_ms"),
    )
    per_message = rows.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("hour_start").alias("hour_start"),
        F.any_value("rejected").alias("rejected"),
        F.any_value("bytes").alias("bytes"),
        F.max("lag_ms").alias("lag_ms"),
    )
    return per_message.groupBy("hour_start").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count_if("rejected").alias("rejects"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


HOURLY_INTAKE_SQL = (
    PARSED_MESSAGES_CTE
    + """
, raw AS (
    SELECT date_trunc('hour', publish_time AT TIME ZONE 'UTC') AS hour_start, count(*) AS n,
           max(epoch_us(publish_time) // 1000 - epoch_us(message_time) // 1000) AS lag
    FROM usage_lines GROUP BY 1
),
per AS (
    SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS messages,
           count(*) FILTER (WHERE timestamp_ms IS NULL) AS rejects,
           sum(octet_length(encode(line))) AS bytes
    FROM rows GROUP BY 1
)
SELECT raw.hour_start, raw.n::BIGINT AS rows, per.messages::BIGINT AS messages,
       (raw.n - per.messages)::BIGINT AS redelivered, per.rejects::BIGINT AS rejects,
       per.bytes::BIGINT AS bytes, raw.lag::BIGINT AS max_lag_ms
FROM raw JOIN per USING (hour_start)
"""
)


def out_of_range_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events whose timestamp lies outside years 1 to 9999: archived, never billed."""
    rows = OP.parsed_rows(_tables(spark, data_dir).messages())
    outside = rows.where(~TC.in_billable_range(F.col("timestamp_ms")))
    return OP.one_per_message(outside).select(
        "message_id", "id", "subscription_id", "event_name", "timestamp_ms", "message_time"
    )


OUT_OF_RANGE_TIMESTAMPS_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT message_id, id, subscription_id, event_name, timestamp_ms, message_time
FROM events WHERE timestamp_ms NOT BETWEEN -62135596800000 AND 253402300799999
"""
)


def clock_skew_quarantine(spark: SparkSession, data_dir: str, bound_ms: int = DAY_MS) -> DataFrame:
    """Events whose payload time runs ahead of their message time by more than a bound."""
    rows = OP.with_event_time(OP.parsed_rows(_tables(spark, data_dir).messages()))
    skew_us = F.unix_micros("event_time") - F.unix_micros("message_time")
    skewed = rows.where(skew_us > F.lit(bound_ms * 1000))
    return OP.one_per_message(skewed).select(
        "message_id",
        "id",
        "subscription_id",
        "event_name",
        "event_time",
        "message_time",
        (F.col("timestamp_ms") - TC.millis(F.col("message_time"))).alias("skew_ms"),
    )


CLOCK_SKEW_QUARANTINE_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT message_id, id, subscription_id, event_name, event_time, message_time,
       (timestamp_ms - epoch_us(message_time) // 1000)::BIGINT AS skew_ms
FROM timed
WHERE epoch_us(event_time) - epoch_us(message_time) > 86400000000
"""
)


def duplicate_event_ids(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Event ids sent in more than one message, which are therefore charged more than once.

    Messages are folded per (id, subscription) first and then per id, so a
    heavily repeated id is combined on the map side and distinct subscriptions
    are counted without a separate distinct aggregate.
    """
    t = _tables(spark, data_dir)
    rows = OP.parsed_rows(t.messages()).where(F.col("id") != "")
    events = OB.flag_billable(OP.one_per_message(rows), t.catalog())
    fields = F.struct(*[F.col(c) for c in P.TEXT_FIELDS], F.col("timestamp_ms"))
    chargeable = F.col("billable") & TC.in_billable_range(F.col("timestamp_ms"))
    per_sub = events.groupBy("id", "subscription_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(chargeable).alias("billable_messages"),
        F.min(fields).alias("lo"),
        F.max(fields).alias("hi"),
    )
    per_id = per_sub.groupBy("id").agg(
        F.sum("messages").alias("messages"),
        F.sum("billable_messages").alias("billable_messages"),
        F.count(F.lit(1)).alias("subscriptions"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    extra = F.when(F.col("billable_messages") >= 1, F.col("billable_messages") - 1).otherwise(F.lit(0))
    return per_id.where(F.col("messages") >= 2).select(
        "id",
        "messages",
        "billable_messages",
        B.cost(extra, settings.unit_cost).alias("extra_cost"),
        "subscriptions",
        (F.col("lo") == F.col("hi")).alias("identical"),
    )


DUPLICATE_EVENT_IDS_SQL = (
    PARSED_MESSAGES_CTE
    + """
, flagged AS (
    SELECT *, (event_name IN (SELECT event_name FROM event_catalog WHERE billable)
               AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999) AS chargeable
    FROM events WHERE id <> ''
)
SELECT id, count(*)::BIGINT AS messages, count(*) FILTER (WHERE chargeable)::BIGINT AS billable_messages,
       (CASE WHEN count(*) FILTER (WHERE chargeable) >= 1
             THEN (count(*) FILTER (WHERE chargeable) - 1) * 1050.0 ELSE 0 END)::DOUBLE AS extra_cost,
       count(DISTINCT subscription_id)::BIGINT AS subscriptions,
       count(DISTINCT (event_name, workflow_name, user_name, subscription_id, correlation_id, timestamp_ms)) = 1
           AS identical
FROM flagged GROUP BY id HAVING count(*) >= 2
"""
)
