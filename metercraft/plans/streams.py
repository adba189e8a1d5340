"""Streaming jobs run over the message table, returning the tables they leave behind.

Each function runs a job from :mod:`metercraft.streaming.jobs` on the message
table read as a stream (all available input, then stop), in a fresh folder
below the cluster's checkpoint folder, and returns the job's final output read
back from storage. The results equal the batch queries of the same name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from metercraft.config import DAY_MS, DEFAULTS, BillingSettings
from metercraft.operators import billing as OB
from metercraft.plans.bills import BILLING_EXPORT_SQL, SHORT_WINDOW_BILLING_SQL
from metercraft.plans.bills import MONTHLY_INVOICE_SQL as _MONTHLY_INVOICE_SQL
from metercraft.plans.ingest import REJECT_LINES_SQL
from metercraft.plans.lateness import LIVE_LEDGER_SQL
from metercraft.plans.parsed_sql import ACCEPTED_CTE, PARSED_MESSAGES_CTE
from metercraft.plans.rates import PERIOD_PRICE_SQL
from metercraft.session import new_work_dir, use_utc
from metercraft.sources.tables import Tables, table_path
from metercraft.streaming import jobs as J
from metercraft.streaming import live as L
from metercraft.streaming import outcomes as O
from metercraft.streaming import service as S


def _setup(spark: SparkSession, data_dir: str, purpose: str) -> tuple[Tables, str, J.StreamPaths]:
    use_utc(spark)
    work = new_work_dir(spark, purpose)
    return Tables(spark, data_dir), table_path(data_dir, "usage_lines"), J.StreamPaths(
        f"{work}/tables", f"{work}/checkpoints"
    )


def ingest_stream(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Raw lines read as a stream, one per message, with their message time."""
    _, source, paths = _setup(spark, data_dir, "ingest-stream")
    return spark.read.parquet(L.ingest_messages(spark, source, paths, settings)).select("message_id", "line", "message_time")


INGEST_STREAM_SQL = """
SELECT message_id, any_value(line) AS line, any_value(message_time AT TIME ZONE 'UTC') AS message_time
FROM usage_lines GROUP BY message_id
"""


def archive_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The event archive after streaming the whole message table."""
    _, source, paths = _setup(spark, data_dir, "archive-job")
    return J.read_archive(spark, J.archive_job(spark, source, paths, settings, state_partitions=settings.state_partitions))


ARCHIVE_JOB_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT id AS Id, event_name AS EventName, workflow_name AS WorkflowName, user_name AS UserName,
       subscription_id AS SubscriptionId, correlation_id AS CorrelationId, CAST(timestamp_ms AS VARCHAR) AS Timestamp
FROM events
"""
)


def quarantine_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The quarantine table after streaming the whole message table."""
    _, source, paths = _setup(spark, data_dir, "quarantine-job")
    return J.read_quarantine(spark, J.quarantine_job(spark, source, paths, settings, state_partitions=settings.state_partitions))


QUARANTINE_JOB_SQL = REJECT_LINES_SQL


def billing_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The live job over the message stream; returns its final ledger."""
    t, source, paths = _setup(spark, data_dir, "billing-job")
    return L.read_ledger(spark, L.billing_job(spark, source, t.catalog(), paths, settings)["ledger"], settings)


BILLING_JOB_SQL = LIVE_LEDGER_SQL


def short_window_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The short-window ledger after streaming the whole message table."""
    _, source, paths = _setup(spark, data_dir, "short-window-job")
    return S.read_stored(spark, L.short_window_job(spark, source, paths, settings)["ledger"], S.BILL_SCHEMA)


SHORT_WINDOW_JOB_SQL = SHORT_WINDOW_BILLING_SQL


def monthly_invoice_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Monthly invoices kept from the stream, each month closed a lateness after its end."""
    t, source, paths = _setup(spark, data_dir, "monthly-invoice-job")
    return J.read_invoices(spark, J.monthly_invoice_job(spark, source, t.catalog(), paths, settings, state_partitions=settings.state_partitions))


MONTHLY_INVOICE_JOB_SQL = _MONTHLY_INVOICE_SQL.replace(
    "FROM billable\n",
    "FROM billable WHERE message_time < date_trunc('month', event_time) + INTERVAL 1 MONTH + INTERVAL 3 DAY\n",
)


def final_bills_stream(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Each 10-minute bill emitted once, after its window closed on the message clock."""
    t, source, paths = _setup(spark, data_dir, "final-bills")
    tables = J.final_bills_job(
        spark, source, t.catalog(), paths, settings, input_ended=True, state_partitions=settings.state_partitions
    )
    return J.read_final_bills(spark, tables, settings)


FINAL_BILLS_STREAM_SQL = LIVE_LEDGER_SQL

DEFAULT_CUTOFF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def backfill_then_stream(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, settings: BillingSettings = DEFAULTS
) -> DataFrame:
    """Bill history before a publish-time cutoff in batch, then continue the ledger on the stream."""
    t, source, paths = _setup(spark, data_dir, "backfill-then-stream")
    ledger = J.backfill_then_stream_job(spark, t.messages(), source, t.catalog(), paths, cutoff, settings, state_partitions=settings.state_partitions)
    return ledger.select(*OB.BILL_COLUMNS)


BACKFILL_THEN_STREAM_SQL = LIVE_LEDGER_SQL


def approx_active_users_stream(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Approximate monthly active users per subscription, kept up to date by the stream."""
    _, source, paths = _setup(spark, data_dir, "user-sketches")
    sketches = J.active_user_sketch_job(
        spark, source, paths, settings, state_partitions=settings.state_partitions
    )
    return J.active_user_estimates(spark, sketches)


def metering_service_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Control totals of every table that the whole metering service keeps from one message stream."""
    t, source, paths = _setup(spark, data_dir, "metering-service")
    return S.control_totals(spark, S.metering_service(spark, source, t.catalog(), paths, settings))


METERING_SERVICE_JOB_SQL = f"""
SELECT 'MeteredEvent' AS output, count(*)::BIGINT AS records, NULL::DOUBLE AS cost FROM ({ARCHIVE_JOB_SQL})
UNION ALL
SELECT 'BillingRecord', count(*), coalesce(sum(Cost), 0.0) FROM ({BILLING_EXPORT_SQL})
UNION ALL
SELECT 'Invoice', count(*), coalesce(sum(cost), 0.0) FROM ({LIVE_LEDGER_SQL})
UNION ALL
SELECT 'Ledger', count(*), coalesce(sum(cost), 0.0) FROM ({LIVE_LEDGER_SQL})
UNION ALL
SELECT 'Rejects', count(*), NULL FROM ({REJECT_LINES_SQL})
"""


def rated_ledger_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The live ledger with each event at the negotiated price valid at its event time."""
    t, source, paths = _setup(spark, data_dir, "rated-ledger")
    table = S.rated_ledger(spark, source, t.catalog(), t.rate_periods(), paths, settings)
    return S.read_stored(spark, table, S.RATED_BILL_SCHEMA)


RATED_LEDGER_JOB_SQL = (
    PARSED_MESSAGES_CTE
    + ACCEPTED_CTE
    + f", priced AS (SELECT a.*, ({PERIOD_PRICE_SQL}) AS price FROM accepted a)"
    + r"""
SELECT window_start, window_end, strftime(window_start, '%m-%Y') AS billing_cycle,
       strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || strftime(window_start, '%m-%Y') AS billing_cycle_id,
       strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || strftime(window_start, '%m-%Y') || ','
           || subscription_id || ',' || event_name || ',' || workflow_name AS entity_key,
       subscription_id, event_name, workflow_name, count(*)::BIGINT AS event_count,
       count(price)::BIGINT AS priced_events, sum(coalesce(price, 1050.0000))::DOUBLE AS cost,
       string_agg(id, ',' ORDER BY id) AS ids
FROM priced GROUP BY window_start, window_end, subscription_id, event_name, workflow_name
"""
)


def subscription_cycle_invoice_job(
    spark: SparkSession,
    data_dir: str,
    zone: str = "America/Chicago",
    lateness_ms: int = DEFAULTS.month_lateness_ms,
    settings: BillingSettings = DEFAULTS,
) -> DataFrame:
    """Invoices by each subscription's own monthly cycle, in a named time zone."""
    t, source, paths = _setup(spark, data_dir, "cycle-invoices")
    table = S.subscription_cycle_invoices(
        spark, source, t.catalog(), t.subscriptions(), paths, zone, lateness_ms, settings
    )
    return S.read_stored(spark, table, S.CYCLE_INVOICE_SCHEMA)


# Tries the cycle start of the event's month and of the months beside it; the event
# belongs to the one cycle that holds its day.
SUBSCRIPTION_CYCLE_INVOICE_JOB_SQL = (
    PARSED_MESSAGES_CTE
    + """
, local AS (
    SELECT b.*, (timezone('America/Chicago', timezone('UTC', b.event_time)))::DATE AS day,
           coalesce(day(timezone('America/Chicago', s.opened_at)), 1) AS first_day
    FROM billable b LEFT JOIN subscriptions s USING (subscription_id)
),
months AS (
    SELECT *, (date_trunc('month', day) + to_months(k::INTEGER))::DATE AS this_month,
           (date_trunc('month', day) + to_months(k::INTEGER + 1))::DATE AS next_month
    FROM local, range(-1, 1) r(k)
),
cycles AS (
    SELECT *, this_month + (least(first_day, day(last_day(this_month))) - 1)::INTEGER AS cycle_start,
           next_month + (least(first_day, day(last_day(next_month))) - 1)::INTEGER AS next_start
    FROM months
)
SELECT cycle_start, subscription_id, event_name, workflow_name, count(*)::BIGINT AS event_count,
       (count(*) * 1050.0)::DOUBLE AS cost
FROM cycles
WHERE day >= cycle_start AND day < next_start
  AND timezone('UTC', message_time) < timezone('America/Chicago', next_start::TIMESTAMP) + INTERVAL 72 HOUR
GROUP BY cycle_start, subscription_id, event_name, workflow_name
"""
)


def spend_alert_job(
    spark: SparkSession, data_dir: str, limit: float = 31500.0, settings: BillingSettings = DEFAULTS
) -> DataFrame:
    """When each subscription's charge for a month reached the spending limit."""
    t, source, paths = _setup(spark, data_dir, "spend-alerts")
    return S.read_stored(spark, S.spend_alerts(spark, source, t.catalog(), paths, limit, settings), S.ALERT_SCHEMA)


SPEND_ALERT_JOB_SQL = (
    PARSED_MESSAGES_CTE
    + ACCEPTED_CTE
    + r"""
, running AS (
    SELECT subscription_id, strftime(event_time, '%m-%Y') AS billing_cycle, message_time,
           count(*) OVER (PARTITION BY subscription_id, strftime(event_time, '%m-%Y') ORDER BY message_time) AS n
    FROM accepted
)
SELECT subscription_id, billing_cycle, min(message_time) AS reached_at, min(n)::BIGINT AS event_count,
       (min(n) * 1050.0)::DOUBLE AS cost
FROM running WHERE n * 1050.0 >= 31500.0 GROUP BY subscription_id, billing_cycle
"""
)


def stored_ledger_stream_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The stored ledger with every newly billed event of the message stream added to its record."""
    t, source, paths = _setup(spark, data_dir, "stored-ledger")
    return L.read_carried_ledger(spark, L.stored_ledger_job(spark, source, t.catalog(), t.stored_ledger(), paths, settings), settings)


STORED_LEDGER_STREAM_JOB_SQL = f"""
WITH new AS ({LIVE_LEDGER_SQL}),
both_sides AS (
    SELECT coalesce(n.entity_key, s.entity_key) AS entity_key, n.entity_key IS NOT NULL AS billed,
           coalesce(n.billing_cycle_id, s.billing_cycle_id) AS billing_cycle_id,
           coalesce(n.subscription_id, s.subscription_id) AS subscription_id,
           coalesce(n.event_name, s.event_name) AS event_name,
           coalesce(n.workflow_name, s.workflow_name) AS workflow_name, s.cost, s.ids,
           list_sort(list_concat(string_split(n.ids, ','),
                                 list_filter(string_split(coalesce(s.ids, ''), ','), lambda x: x <> ''))) AS items
    FROM new n FULL OUTER JOIN ledger_entities s ON n.entity_key = s.entity_key
)
SELECT entity_key, billing_cycle_id, subscription_id, event_name, workflow_name,
       CASE WHEN billed THEN (len(items) * 1050.0)::DOUBLE ELSE cost END AS cost,
       CASE WHEN billed THEN array_to_string(items, ',') ELSE ids END AS ids
FROM both_sides
"""


def message_outcome_job(
    spark: SparkSession, data_dir: str, bound_ms: int = DAY_MS, settings: BillingSettings = DEFAULTS
) -> DataFrame:
    """What became of every message, with the window it was billed in and what it cost."""
    t, source, paths = _setup(spark, data_dir, "outcomes")
    tables = O.message_outcomes(spark, source, t.catalog(), paths, bound_ms, settings)
    return S.read_stored(spark, tables["outcomes"], O.OUTCOME_SCHEMA)


MESSAGE_OUTCOME_JOB_SQL = (
    PARSED_MESSAGES_CTE
    + """
, found AS (
    SELECT m.message_id, m.message_time, e.id, e.subscription_id, w.window_start, CASE
        WHEN e.message_id IS NULL THEN 'rejected'
        WHEN e.event_name NOT IN (SELECT event_name FROM event_catalog WHERE billable) THEN 'free'
        WHEN w.message_id IS NULL THEN 'out_of_range'
        WHEN w.event_time > m.message_time + INTERVAL 24 HOUR THEN 'skewed'
        WHEN m.message_time < w.window_end THEN 'on_time'
        WHEN m.message_time < w.window_end + INTERVAL 10 MINUTE THEN 'late' ELSE 'dropped' END AS outcome
    FROM msg m LEFT JOIN events e USING (message_id) LEFT JOIN windowed w USING (message_id)
)
SELECT message_id, message_time, id, subscription_id, outcome, window_start,
       CASE WHEN outcome IN ('on_time', 'late') THEN 1050.0 ELSE 0.0 END::DOUBLE AS cost
FROM found
"""
)
