"""Batch bills over the whole message table.

Each function takes a session and the folder holding the input tables and
returns the bill as a DataFrame; nothing is collected. The reference SQL
constants restate each bill in DuckDB over the same tables and are used by
the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.config import DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.plans.parsed_sql import PARSED_MESSAGES_CTE, WINDOW_BILL_SELECT
from metercraft.session import new_work_dir, use_utc
from metercraft.sources import sinks
from metercraft.sources.tables import Tables


def _billable(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, data_dir)
    return OB.billable_events(t.messages(), t.catalog())


def backfill_bill(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """What each subscription owes per event name and workflow in each 10-minute
    event-time window, over every billable message, with no lateness rule."""
    return OB.window_bill(_billable(spark, data_dir), settings)


WINDOW_BILL_SQL = PARSED_MESSAGES_CTE + ", src AS (SELECT * FROM windowed)\n" + WINDOW_BILL_SELECT


def count_only_bill(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The 10-minute bill without id lists: counts and costs only, so busy keys
    stay small rows and the aggregate is fully combined on the map side."""
    return OB.window_bill(_billable(spark, data_dir), settings, with_ids=False)


COUNT_ONLY_BILL_SQL = (
    "SELECT * EXCLUDE (ids) FROM ("
    + PARSED_MESSAGES_CTE
    + ", src AS (SELECT * FROM windowed)\n"
    + WINDOW_BILL_SELECT
    + ")"
)


def distinct_id_bill(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The 10-minute bill charging each event id once per key.

    Ids are first reduced per key and id (a partial aggregate on the map side),
    then counted per key, so a resent id costs one row per key, not one per copy.
    """
    events = OB.with_window(_billable(spark, data_dir), settings.window_ms)
    keys = ["window_start", *OB.KEY_COLUMNS]
    per_id = events.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("copies"))
    grouped = per_id.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("event_count"),
        (F.sum("copies") - F.count(F.lit(1))).alias("charged_repeats"),
        B.collected_ids("id").alias("ids"),
    )
    cycle = TC.billing_cycle(F.col("window_start"))
    cycle_id = B.cycle_id(TC.label(F.col("window_start")), cycle)
    return grouped.select(
        "window_start",
        *OB.KEY_COLUMNS,
        B.entity_key(cycle_id, F.col("subscription_id"), F.col("event_name"), F.col("workflow_name")).alias(
            "entity_key"
        ),
        "event_count",
        "charged_repeats",
        B.cost(F.col("event_count"), settings.unit_cost).alias("cost"),
        "ids",
    )


DISTINCT_ID_BILL_SQL = (
    PARSED_MESSAGES_CTE
    + r"""
SELECT window_start, subscription_id, event_name, workflow_name,
       strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || strftime(window_start, '%m-%Y') || ','
           || subscription_id || ',' || event_name || ',' || workflow_name AS entity_key,
       count(DISTINCT id)::BIGINT AS event_count,
       (count(*) - count(DISTINCT id))::BIGINT AS charged_repeats,
       (count(DISTINCT id) * 1050.0)::DOUBLE AS cost,
       string_agg(DISTINCT id, ',' ORDER BY id) AS ids
FROM windowed
GROUP BY window_start, subscription_id, event_name, workflow_name
"""
)


def zoned_billing_cycle(
    spark: SparkSession, data_dir: str, zone: str = "America/Chicago", settings: BillingSettings = DEFAULTS
) -> DataFrame:
    """The 10-minute bill with labels and billing months read in a named zone."""
    return OB.zoned_window_bill(_billable(spark, data_dir), zone, settings)


ZONED_BILLING_CYCLE_SQL = (
    PARSED_MESSAGES_CTE
    + r"""
SELECT window_start, window_end,
       strftime(timezone('America/Chicago', timezone('UTC', event_time)), '%m-%Y') AS billing_cycle,
       strftime(timezone('America/Chicago', timezone('UTC', window_start)), '%Y-%m-%d %H:%M:%S.%g')
           || strftime(timezone('America/Chicago', timezone('UTC', event_time)), '%m-%Y') AS billing_cycle_id,
       strftime(timezone('America/Chicago', timezone('UTC', window_start)), '%Y-%m-%d %H:%M:%S.%g')
           || strftime(timezone('America/Chicago', timezone('UTC', event_time)), '%m-%Y') || ','
           || subscription_id || ',' || event_name || ',' || workflow_name AS entity_key,
       subscription_id, event_name, workflow_name,
       count(*)::BIGINT AS event_count,
       (count(*) * 1050.0)::DOUBLE AS cost,
       string_agg(id, ',' ORDER BY id) AS ids
FROM windowed
GROUP BY window_start, window_end, 3, 4, 5, subscription_id, event_name, workflow_name
"""
)


def _in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return OB.in_range_events(Tables(spark, data_dir).messages())


def short_window_billing(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Bill every parsed event, billable or not, per 2-minute window of message time."""
    return OB.short_window_bill(_in_range(spark, data_dir), settings)


SHORT_WINDOW_BILLING_SQL = (
    PARSED_MESSAGES_CTE
    + r"""
, sw AS (
    SELECT *,
           make_timestamp((epoch_us(message_time) // 1000 - ((epoch_us(message_time) // 1000) % 120000 + 120000) % 120000) * 1000) AS window_start,
           strftime(event_time, '%m-%Y') AS billing_cycle
    FROM timed
)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, billing_cycle,
       strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || billing_cycle AS billing_cycle_id,
       strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || billing_cycle || ','
           || subscription_id || ',' || event_name || ',' || workflow_name AS entity_key,
       subscription_id, event_name, workflow_name,
       count(*)::BIGINT AS event_count,
       (count(*) * 1050.0)::DOUBLE AS cost,
       string_agg(id, ',' ORDER BY id) AS ids
FROM sw
GROUP BY window_start, billing_cycle, subscription_id, event_name, workflow_name
"""
)


def billing_export(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Append the short-window bills to ``<prefix>_BillingRecord``, which has no window or cycle, and read it back."""
    rows = sinks.billing_record_rows(short_window_billing(spark, data_dir, settings))
    path = sinks.append_table(rows, new_work_dir(spark, "billing-export"), settings.table_prefix, sinks.BILLING_RECORD)
    return spark.read.schema(sinks.schema_ddl(sinks.billing_record_spec())).parquet(path)


BILLING_EXPORT_SQL = (
    "SELECT subscription_id AS SubscriptionId, event_name AS EventName, workflow_name AS WorkflowName, "
    "cost AS Cost, ids AS Ids FROM (" + SHORT_WINDOW_BILLING_SQL + ")"
)


def monthly_invoice(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Invoice lines per UTC calendar month of event time, subscription, event name and workflow."""
    return OB.month_bill(_billable(spark, data_dir), settings)


MONTHLY_INVOICE_SQL = (
    PARSED_MESSAGES_CTE
    + r"""
SELECT date_trunc('month', event_time) AS month_start,
       strftime(date_trunc('month', event_time), '%m-%Y') AS billing_cycle,
       strftime(date_trunc('month', event_time), '%Y-%m-%d %H:%M:%S.%g')
           || strftime(date_trunc('month', event_time), '%m-%Y') AS billing_cycle_id,
       subscription_id, event_name, workflow_name,
       count(*)::BIGINT AS event_count,
       (count(*) * 1050.0)::DOUBLE AS cost,
       string_agg(id, ',' ORDER BY id) AS ids
FROM billable
GROUP BY 1, subscription_id, event_name, workflow_name
"""
)


def peak_windows(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Each subscription's busiest 10-minute window per month by billable events.

    Counts per window are combined on the map side; the peak per subscription
    and month is a ``max_by`` aggregate over window counts (ties to the earliest
    window through an ordering struct), not a sort of all windows.
    """
    events = OB.with_window(_billable(spark, data_dir), settings.window_ms)
    per_window = events.groupBy("subscription_id", "window_start").agg(F.count(F.lit(1)).alias("n"))
    per_window = per_window.withColumn("billing_cycle", TC.billing_cycle(F.col("window_start")))
    best = F.max(F.struct(F.col("n"), F.negative(F.unix_micros("window_start")).alias("neg_start")))
    per_cycle = per_window.groupBy("subscription_id", "billing_cycle").agg(
        best.alias("best"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("n").alias("events"),
    )
    return per_cycle.select(
        "subscription_id",
        "billing_cycle",
        F.timestamp_micros(F.negative(F.col("best.neg_start"))).alias("window_start"),
        F.col("best.n").alias("peak_events"),
        "windows",
        (F.col("events") / F.col("windows")).alias("mean_events"),
    )


PEAK_WINDOWS_SQL = (
    PARSED_MESSAGES_CTE
    + r"""
, pw AS (
    SELECT subscription_id, window_start, strftime(window_start, '%m-%Y') AS billing_cycle, count(*) AS n
    FROM windowed GROUP BY subscription_id, window_start
)
SELECT subscription_id, billing_cycle,
       arg_max(window_start, (n, -epoch_us(window_start))) AS window_start,
       max(n)::BIGINT AS peak_events,
       count(*)::BIGINT AS windows,
       (sum(n) / count(*))::DOUBLE AS mean_events
FROM pw GROUP BY subscription_id, billing_cycle
"""
)


def invoice_line_ids(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The event ids behind each monthly invoice line, one row per billed message.

    The normalized companion of ``monthly_invoice``: a busy key's month of ids
    is spread over many rows (and tasks) instead of one list, and the rows can
    be written partitioned by month.
    """
    events = _billable(spark, data_dir).withColumn("month_start", TC.month_start(F.col("event_time")))
    return events.select(
        "month_start",
        TC.billing_cycle(F.col("month_start")).alias("billing_cycle"),
        *OB.KEY_COLUMNS,
        "message_id",
        "id",
        "event_time",
    )


INVOICE_LINE_IDS_SQL = (
    PARSED_MESSAGES_CTE
    + r"""
SELECT date_trunc('month', event_time) AS month_start, strftime(date_trunc('month', event_time), '%m-%Y') AS billing_cycle,
       subscription_id, event_name, workflow_name, message_id, id, event_time
FROM billable
"""
)
