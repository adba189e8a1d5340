"""Single stages of the billing pipeline, each run over the whole message table.

The live job chains these stages; exposing each one on its own lets a data
team inspect or reuse an intermediate result: events re-stamped with their
event time, events assigned to windows, the billing key of every event, the id
lists per key, the priced records, and the generic column mappings that shape
output tables.
"""

from __future__ import annotations

import datetime as dt
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.config import DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.operators import parse as OP
from metercraft.operators.pseudonyms import with_pseudonyms
from metercraft.plans.parsed_sql import PARSED_MESSAGES_CTE, WINDOW_BILL_SELECT
from metercraft.session import new_work_dir, use_utc
from metercraft.sources import sinks
from metercraft.sources.tables import Tables


def _billable(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, data_dir)
    return OB.billable_events(t.messages(), t.catalog())


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable events re-stamped with their payload time (the billing branch's clock)."""
    return _billable(spark, data_dir).select(
        "message_id", "id", *OB.KEY_COLUMNS, "timestamp_ms", "event_time", "message_time"
    )


EVENT_TIME_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT message_id, id, subscription_id, event_name, workflow_name, timestamp_ms, event_time, message_time
FROM billable
"""
)


def tumbling_window(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Billable events assigned to epoch-aligned, half-open 10-minute windows of event time."""
    events = OB.with_window(_billable(spark, data_dir), settings.window_ms)
    return events.select("message_id", "id", *OB.KEY_COLUMNS, "event_time", "window_start", "window_end")


TUMBLING_WINDOW_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT message_id, id, subscription_id, event_name, workflow_name, event_time, window_start, window_end
FROM windowed
"""
)


def billing_key(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The billing key of every billable event (cycle id, subscription, event name, workflow) and its id."""
    events = OB.with_window(_billable(spark, data_dir), settings.window_ms)
    cycle_id = B.cycle_id(TC.label(F.col("window_start")), TC.billing_cycle(F.col("window_start")))
    return events.select(
        "message_id",
        cycle_id.alias("billing_cycle_id"),
        *OB.KEY_COLUMNS,
        B.entity_key(cycle_id, F.col("subscription_id"), F.col("event_name"), F.col("workflow_name")).alias(
            "entity_key"
        ),
        "id",
    )


BILLING_KEY_SQL = (
    PARSED_MESSAGES_CTE
    + r"""
SELECT message_id,
       strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || strftime(window_start, '%m-%Y') AS billing_cycle_id,
       subscription_id, event_name, workflow_name,
       strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || strftime(window_start, '%m-%Y') || ','
           || subscription_id || ',' || event_name || ',' || workflow_name AS entity_key,
       id
FROM windowed
"""
)


def group_event_ids(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Event ids per window and key, repeats kept, in code-point order."""
    events = OB.with_window(_billable(spark, data_dir), settings.window_ms)
    grouped = events.groupBy("window_start", "window_end", *OB.KEY_COLUMNS).agg(
        F.array_sort(F.collect_list("id")).alias("event_ids")
    )
    return grouped.select(
        "window_start",
        "window_end",
        TC.billing_cycle(F.col("window_start")).alias("billing_cycle"),
        *OB.KEY_COLUMNS,
        "event_ids",
    )


GROUP_EVENT_IDS_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT window_start, window_end, strftime(window_start, '%m-%Y') AS billing_cycle,
       subscription_id, event_name, workflow_name, list(id ORDER BY id) AS event_ids
FROM windowed GROUP BY window_start, window_end, subscription_id, event_name, workflow_name
"""
)


def rate_usage(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """One billing record per window and key from the grouped ids: cost is the unit price times their number."""
    grouped = group_event_ids(spark, data_dir, settings)
    priced = grouped.select(
        "window_start",
        "window_end",
        "billing_cycle",
        *OB.KEY_COLUMNS,
        F.size("event_ids").cast("bigint").alias("event_count"),
        F.array_join("event_ids", ",").alias("ids"),
    )
    return OB.finish_bill(priced, settings)


RATE_USAGE_SQL = PARSED_MESSAGES_CTE + ", src AS (SELECT * FROM windowed)\n" + WINDOW_BILL_SELECT


def event_archive(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Every parsed event, billable or not, in the archive layout of seven text columns."""
    use_utc(spark)
    return sinks.archive_rows(OP.parse_events(Tables(spark, data_dir).messages()))


EVENT_ARCHIVE_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT id AS Id, event_name AS EventName, workflow_name AS WorkflowName, user_name AS UserName,
       subscription_id AS SubscriptionId, correlation_id AS CorrelationId, CAST(timestamp_ms AS VARCHAR) AS Timestamp
FROM events
"""
)


def append_table(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Append the event archive rows to ``<prefix>_MeteredEvent``, created on first write, and read it back."""
    root = new_work_dir(spark, "append-table")
    path = sinks.append_table(event_archive(spark, data_dir, settings), root, settings.table_prefix, sinks.ARCHIVE)
    return spark.read.schema(sinks.schema_ddl(sinks.archive_spec())).parquet(path)


APPEND_TABLE_SQL = EVENT_ARCHIVE_SQL


def archive_pseudonym_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
    secret: str | None = None,
    settings: BillingSettings = DEFAULTS,
) -> DataFrame:
    """Write an event archive without the user names of events before ``cutoff``, and read it back.

    To go on from the table with a later cutoff, pass a secret and keep it; without
    one, a random secret is used and forgotten.
    """
    rows = with_pseudonyms(event_archive(spark, data_dir, settings), cutoff, secret or token_hex(32))
    path = sinks.append_table(rows, new_work_dir(spark, "pseudonyms"), settings.table_prefix, sinks.ARCHIVE)
    return spark.read.schema(sinks.schema_ddl(sinks.archive_spec())).parquet(path)


def map_columns(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The 10-minute bill mapped to the billing-record layout through its ordered column spec."""
    return sinks.map_columns(OB.window_bill(_billable(spark, data_dir), settings), sinks.billing_record_spec())


MAP_COLUMNS_SQL = (
    "SELECT subscription_id AS SubscriptionId, event_name AS EventName, workflow_name AS WorkflowName, "
    "cost AS Cost, ids AS Ids FROM ("
    + PARSED_MESSAGES_CTE
    + ", src AS (SELECT * FROM windowed)\n"
    + WINDOW_BILL_SELECT
    + ")"
)


def map_window_columns(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The 10-minute bill mapped to the invoice layout, whose spec also reads the row's window."""
    bill = OB.window_bill(_billable(spark, data_dir), settings).withColumn("revision", F.lit(1).cast("bigint"))
    return sinks.map_columns(bill, sinks.invoice_spec())


MAP_WINDOW_COLUMNS_SQL = (
    "SELECT subscription_id AS SubscriptionId, event_name AS EventName, workflow_name AS WorkflowName, "
    "cost AS Cost, ids AS Ids, strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') AS WindowStart, "
    "1::BIGINT AS Revision FROM ("
    + PARSED_MESSAGES_CTE
    + ", src AS (SELECT * FROM windowed)\n"
    + WINDOW_BILL_SELECT
    + ")"
)
