"""Lateness, revisions and the ledger as published over message time.

The live job accepts an event into its 10-minute window while the message
clock is before the window's end plus the allowed lateness, and publishes a
cumulative revision of a bill in each 2-minute slice of message time in which
the bill gained events. These batch queries replay that history from the
message table with the same rules, so they double as audits of the live job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metercraft.config import DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.plans.parsed_sql import ACCEPTED_CTE, PARSED_MESSAGES_CTE, WINDOW_BILL_SELECT
from metercraft.session import new_work_dir, use_utc
from metercraft.sources import sinks
from metercraft.sources.tables import Tables

BILL_KEY = ("window_start", "subscription_id", "event_name", "workflow_name")

REVISION_COLUMNS = (
    "window_start",
    "subscription_id",
    "event_name",
    "workflow_name",
    "bucket_start",
    "revision",
    "event_count",
    "cost",
    "ids",
)


def _windowed(spark: SparkSession, data_dir: str, settings: BillingSettings) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, data_dir)
    return OB.with_window(OB.billable_events(t.messages(), t.catalog()), settings.window_ms)


def closed_windows(
    spark: SparkSession, data_dir: str, delay_ms: int = 0, settings: BillingSettings = DEFAULTS
) -> DataFrame:
    """The bill each window has once the message clock passes its end plus a delay.

    With no delay this is the on-time bill; with the allowed lateness it is the
    live ledger.
    """
    use_utc(spark)
    t = Tables(spark, data_dir)
    return OB.accepted_window_bill(OB.billable_events(t.messages(), t.catalog()), delay_ms, settings)


CLOSED_WINDOWS_SQL = (
    PARSED_MESSAGES_CTE
    + ", src AS (SELECT * FROM windowed WHERE message_time < window_end)\n"
    + WINDOW_BILL_SELECT
)


def live_ledger(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The ledger the live job converges to: the bill of every accepted event."""
    return closed_windows(spark, data_dir, settings.lateness_ms, settings)


LIVE_LEDGER_SQL = PARSED_MESSAGES_CTE + ACCEPTED_CTE + ", src AS (SELECT * FROM accepted)\n" + WINDOW_BILL_SELECT


def revisions_of(events: DataFrame, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Cumulative revisions of each bill, one per message-time slice in which it gained events.

    Events are first combined per key and slice (map-side), then a running
    window per key adds up counts and id lists slice by slice.
    """
    accepted = OB.accepted(events, settings.lateness_ms)
    bucket_us = settings.revision_ms * 1000
    micros = F.unix_micros("message_time")
    sliced = accepted.withColumn("bucket_start", F.timestamp_micros(micros - F.pmod(micros, F.lit(bucket_us))))
    per_bucket = sliced.groupBy(*BILL_KEY, "bucket_start").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list("id").alias("bucket_ids")
    )
    running = Window.partitionBy(*BILL_KEY).orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy(*BILL_KEY).orderBy("bucket_start")
    out = per_bucket.select(
        *BILL_KEY,
        "bucket_start",
        F.row_number().over(ordered).cast("bigint").alias("revision"),
        F.sum("n").over(running).alias("event_count"),
        B.sorted_ids(F.flatten(F.collect_list("bucket_ids").over(running))).alias("ids"),
    )
    return out.withColumn("cost", B.cost(F.col("event_count"), settings.unit_cost)).select(*REVISION_COLUMNS)


def bill_revisions(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Every cumulative revision of each 10-minute bill, one per 2-minute slice of message time."""
    return revisions_of(_windowed(spark, data_dir, settings), settings)


BILL_REVISIONS_SQL = (
    PARSED_MESSAGES_CTE
    + ACCEPTED_CTE
    + r"""
, acc AS (
    SELECT *, make_timestamp(epoch_us(message_time) - (epoch_us(message_time) % 120000000 + 120000000) % 120000000)
              AS bucket_start
    FROM accepted
),
buckets AS (SELECT DISTINCT window_start, subscription_id, event_name, workflow_name, bucket_start FROM acc),
cum AS (
    SELECT b.window_start, b.subscription_id, b.event_name, b.workflow_name, b.bucket_start,
           count(*) AS n, string_agg(a.id, ',' ORDER BY a.id) AS ids
    FROM buckets b JOIN acc a
      ON a.window_start = b.window_start AND a.subscription_id = b.subscription_id
     AND a.event_name = b.event_name AND a.workflow_name = b.workflow_name
     AND a.bucket_start <= b.bucket_start
    GROUP BY ALL
)
SELECT window_start, subscription_id, event_name, workflow_name, bucket_start,
       row_number() OVER (PARTITION BY window_start, subscription_id, event_name, workflow_name
                          ORDER BY bucket_start)::BIGINT AS revision,
       n::BIGINT AS event_count, (n * 1050.0)::DOUBLE AS cost, ids
FROM cum
"""
)


def early_bills(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Provisional revisions published while the window is still open."""
    revisions = bill_revisions(spark, data_dir, settings)
    window_end = TC.plus_ms(F.col("window_start"), settings.window_ms)
    return revisions.where(F.col("bucket_start") < window_end)


EARLY_BILLS_SQL = (
    "SELECT * FROM (" + BILL_REVISIONS_SQL + ") WHERE bucket_start < window_start + INTERVAL 10 MINUTE"
)


def _arrival_classes(spark: SparkSession, data_dir: str, settings: BillingSettings) -> DataFrame:
    events = _windowed(spark, data_dir, settings)
    late_limit = TC.plus_ms(F.col("window_end"), settings.lateness_ms)
    return events.withColumn("on_time", F.col("message_time") < F.col("window_end")).withColumn(
        "accepted", F.col("message_time") < late_limit
    )


def late_adjustments(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Corrections to bills from events that arrived after window end but were still accepted."""
    classes = _arrival_classes(spark, data_dir, settings).where("accepted")
    per_key = classes.groupBy(*BILL_KEY).agg(
        F.count_if("on_time").alias("on_time_count"),
        F.count_if(~F.col("on_time")).alias("late_count"),
    )
    return per_key.where(F.col("late_count") > 0).select(
        *BILL_KEY,
        "on_time_count",
        "late_count",
        B.cost(F.col("late_count"), settings.unit_cost).alias("added_cost"),
        B.cost(F.col("on_time_count") + F.col("late_count"), settings.unit_cost).alias("final_cost"),
    )


LATE_ADJUSTMENTS_SQL = (
    PARSED_MESSAGES_CTE
    + ACCEPTED_CTE
    + """
SELECT window_start, subscription_id, event_name, workflow_name,
       count(*) FILTER (WHERE message_time < window_end)::BIGINT AS on_time_count,
       count(*) FILTER (WHERE message_time >= window_end)::BIGINT AS late_count,
       (count(*) FILTER (WHERE message_time >= window_end) * 1050.0)::DOUBLE AS added_cost,
       (count(*) * 1050.0)::DOUBLE AS final_cost
FROM accepted
GROUP BY window_start, subscription_id, event_name, workflow_name
HAVING count(*) FILTER (WHERE message_time >= window_end) > 0
"""
)


def late_dropped(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Billable events left unbilled because they arrived after the allowed lateness."""
    classes = _arrival_classes(spark, data_dir, settings).where(~F.col("accepted"))
    return classes.select(
        "message_id",
        "id",
        "subscription_id",
        "event_name",
        "workflow_name",
        "event_time",
        "window_start",
        "message_time",
        (TC.millis(F.col("message_time")) - TC.millis(F.col("window_end"))).alias("lateness_ms"),
    )


LATE_DROPPED_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT message_id, id, subscription_id, event_name, workflow_name, event_time, window_start, message_time,
       (epoch_us(message_time) // 1000 - epoch_us(window_end) // 1000)::BIGINT AS lateness_ms
FROM windowed WHERE message_time >= window_end + INTERVAL 10 MINUTE
"""
)


def late_event_report(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """On-time, late-but-billed and dropped billable events per subscription and month."""
    classes = _arrival_classes(spark, data_dir, settings)
    per_window = classes.groupBy("subscription_id", "window_start").agg(
        F.count_if("on_time").alias("on_time"),
        F.count_if(F.col("accepted") & ~F.col("on_time")).alias("late_accepted"),
        F.count_if(~F.col("accepted")).alias("dropped"),
    )
    per_window = per_window.withColumn("billing_cycle", TC.billing_cycle(F.col("window_start")))
    per_cycle = per_window.groupBy("subscription_id", "billing_cycle").agg(
        F.sum("on_time").alias("on_time"),
        F.sum("late_accepted").alias("late_accepted"),
        F.sum("dropped").alias("dropped"),
    )
    return per_cycle.select(
        "subscription_id",
        "billing_cycle",
        "on_time",
        "late_accepted",
        "dropped",
        (F.col("on_time") + F.col("late_accepted") + F.col("dropped")).alias("total"),
        B.cost(F.col("dropped"), settings.unit_cost).alias("dropped_cost"),
    )


LATE_EVENT_REPORT_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT subscription_id, strftime(event_time, '%m-%Y') AS billing_cycle,
       count(*) FILTER (WHERE message_time < window_end)::BIGINT AS on_time,
       count(*) FILTER (WHERE message_time >= window_end
                        AND message_time < window_end + INTERVAL 10 MINUTE)::BIGINT AS late_accepted,
       count(*) FILTER (WHERE message_time >= window_end + INTERVAL 10 MINUTE)::BIGINT AS dropped,
       count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE message_time >= window_end + INTERVAL 10 MINUTE) * 1050.0)::DOUBLE AS dropped_cost
FROM windowed GROUP BY 1, 2
"""
)

DEFAULT_AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def ledger_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    settings: BillingSettings = DEFAULTS,
) -> DataFrame:
    """The ledger as it stood at a past instant: accepted events that had arrived by then.

    The arrival cut applies to the message table itself, so it reaches the
    Parquet scan as a pushed filter; copies of a message share their time.
    """
    use_utc(spark)
    t = Tables(spark, data_dir)
    as_of_utc = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    arrived = t.messages().where(F.col("message_time") < F.lit(as_of_utc.isoformat(sep=" ")).cast("timestamp"))
    return OB.accepted_window_bill(OB.billable_events(arrived, t.catalog()), settings.lateness_ms, settings)


LEDGER_AS_OF_SQL = (
    PARSED_MESSAGES_CTE
    + ACCEPTED_CTE
    + ", src AS (SELECT * FROM accepted WHERE message_time < TIMESTAMP '2026-02-01 00:00:00')\n"
    + WINDOW_BILL_SELECT
)


def invoice_export(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Append every published revision of a 10-minute bill to ``<prefix>_Invoice``, and read it back."""
    rows = sinks.invoice_rows(bill_revisions(spark, data_dir, settings))
    path = sinks.append_table(rows, new_work_dir(spark, "invoice-export"), settings.table_prefix, sinks.INVOICE)
    return spark.read.schema(sinks.schema_ddl(sinks.invoice_spec())).parquet(path)


INVOICE_EXPORT_SQL = (
    "SELECT subscription_id AS SubscriptionId, event_name AS EventName, workflow_name AS WorkflowName, "
    "cost AS Cost, ids AS Ids, strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') AS WindowStart, "
    "revision AS Revision FROM (" + BILL_REVISIONS_SQL + ")"
)

SNAPSHOT_COLUMNS = (
    "window_start",
    "subscription_id",
    "event_name",
    "workflow_name",
    "entity_key",
    "event_count",
    "cost",
    "ids",
)


def compact_revisions(history: DataFrame, order_column: str = "bucket_start") -> DataFrame:
    """The latest revision of every key: one ``max_by`` aggregate per key, no sort."""
    latest = history.groupBy(*BILL_KEY).agg(
        F.max_by(F.struct("event_count", "cost", "ids"), F.col(order_column)).alias("r")
    )
    cycle_id = B.cycle_id(TC.label(F.col("window_start")), TC.billing_cycle(F.col("window_start")))
    return latest.select(
        *BILL_KEY,
        B.entity_key(cycle_id, F.col("subscription_id"), F.col("event_name"), F.col("workflow_name")).alias(
            "entity_key"
        ),
        F.col("r.event_count").alias("event_count"),
        F.col("r.cost").alias("cost"),
        F.col("r.ids").alias("ids"),
    )


def write_snapshot(spark: SparkSession, history_path: str, snapshot_path: str) -> DataFrame:
    """Compact a stored revision history into a new snapshot folder; the history is only read."""
    compact_revisions(spark.read.parquet(history_path)).write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)


def ledger_compaction(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Store the revision history of the ledger, then compact it into one current snapshot."""
    work = new_work_dir(spark, "ledger-compaction")
    history_path = f"{work}/revisions"
    bill_revisions(spark, data_dir, settings).write.parquet(history_path)
    return write_snapshot(spark, history_path, f"{work}/snapshot").select(*SNAPSHOT_COLUMNS)


LEDGER_COMPACTION_SQL = (
    "SELECT window_start, subscription_id, event_name, workflow_name, entity_key, event_count, cost, ids FROM ("
    + LIVE_LEDGER_SQL
    + ")"
)


def bills_revised_after(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    settings: BillingSettings = DEFAULTS,
) -> DataFrame:
    """Bills that changed after an instant: the ledger as of then against the final ledger.

    One row per key whose final bill differs from its bill as of ``as_of``
    (or that had none then): late events accepted after an invoice run.
    """
    before = ledger_as_of(spark, data_dir, as_of, settings).select(
        *BILL_KEY, F.col("event_count").alias("count_then"), F.col("cost").alias("cost_then")
    )
    final = live_ledger(spark, data_dir, settings).select(
        *BILL_KEY, "entity_key", F.col("event_count").alias("count_final"), F.col("cost").alias("cost_final")
    )
    joined = final.join(before, on=list(BILL_KEY), how="left")
    then = F.coalesce(F.col("count_then"), F.lit(0))
    return joined.where(F.col("count_final") != then).select(
        *BILL_KEY,
        "entity_key",
        "count_then",
        "count_final",
        (F.col("count_final") - then).alias("added_events"),
        "cost_then",
        "cost_final",
    )


BILLS_REVISED_AFTER_SQL = (
    "WITH final AS ("
    + LIVE_LEDGER_SQL
    + "), then_ AS ("
    + LEDGER_AS_OF_SQL
    + """)
SELECT f.window_start, f.subscription_id, f.event_name, f.workflow_name, f.entity_key,
       t.event_count AS count_then, f.event_count AS count_final,
       (f.event_count - coalesce(t.event_count, 0))::BIGINT AS added_events,
       t.cost AS cost_then, f.cost AS cost_final
FROM final f LEFT JOIN then_ t
  ON f.window_start = t.window_start AND f.subscription_id = t.subscription_id
 AND f.event_name = t.event_name AND f.workflow_name = t.workflow_name
WHERE f.event_count <> coalesce(t.event_count, 0)
"""
)
