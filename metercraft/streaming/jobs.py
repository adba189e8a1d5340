"""Structured Streaming jobs: archive, quarantine, live ledger and invoices.

Every job reads the message stream with its declared schema, removes
redelivered copies with Spark's streaming deduplication (state keyed by
``message_id``), and writes through a checkpointed sink, so a stop and restart
at any point resumes where the last committed micro-batch ended:

* append-only tables (archive, quarantine, intake) use the file sink, whose
  commit log makes every row land exactly once;
* the ledgers use ``update`` output mode into ``foreachBatch``, which
  overwrites the folder ``batch_id=N`` of a revision table. A replayed batch
  rewrites the same folder, so replays change nothing; the current ledger is
  the latest revision of every key.

By default jobs run with ``availableNow`` triggers, so backfills and tests
process all available input and stop; a deployment passes a processing-time
``trigger`` to the same definitions. ``state_partitions`` fixes how many
partitions a new checkpoint's state is split into. Jobs taking
``start=False`` return their output path and an unstarted writer instead, so
several of them can run side by side.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from metercraft.config import DEFAULTS, MINUTE_MS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.operators import parse as OP
from metercraft.sources import sinks
from metercraft.streaming.source import read_message_stream

LEDGER_KEY = ("window_start", "subscription_id", "event_name", "workflow_name")

# Layout of ledger revision tables: bill columns plus the micro-batch that wrote them.
REVISION_SCHEMA = (
    "window_start timestamp, window_end timestamp, billing_cycle string, billing_cycle_id string, "
    "entity_key string, subscription_id string, event_name string, workflow_name string, "
    "event_count bigint, cost double, ids string, batch_id int"
)


@dataclass(frozen=True)
class StreamPaths:
    """Where a job keeps its tables and its checkpoints."""

    tables: str
    checkpoints: str

    def table(self, name: str) -> str:
        return os.path.join(self.tables, name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.checkpoints, name)


def run_available(
    *writers: DataStreamWriter, trigger: dict | None = None, state_partitions: int | None = None
) -> None:
    """Run queries side by side, then stop; failures are raised.

    The default trigger processes all input available now and stops. A live
    deployment passes e.g. ``{"processingTime": "2 minutes"}`` (the early
    firing delay of the bills), and the call then runs until the queries stop.
    ``state_partitions`` sets the shuffle partitions a new checkpoint's state
    is split into (fixed for the checkpoint's life); the session's setting is
    restored once the queries have started.
    """
    conf = SparkSession.getActiveSession().conf if state_partitions else None
    previous = conf.get("spark.sql.shuffle.partitions") if conf else None
    if conf:
        conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        running = [w.trigger(**(trigger or {"availableNow": True})).start() for w in writers]
    finally:
        if conf:
            conf.set("spark.sql.shuffle.partitions", previous)
    errors = []
    for query in running:
        try:
            query.awaitTermination()
        except Exception as exc:
            errors.append(exc)
        if query.exception() is not None:
            errors.append(query.exception())
    if errors:
        raise RuntimeError(str(errors[0]))


def one_per_message_stream(df: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Drop redelivered copies of a message on a stream.

    Without a horizon every ``message_id`` ever seen stays in state, which is
    exact for any redelivery delay. With a horizon (the message service's
    retention, e.g. ``"7 days"``) state is kept only that long in publish time.
    """
    if redelivery_horizon is None:
        return df.dropDuplicates(["message_id"])
    return df.withWatermark("publish_time", redelivery_horizon).dropDuplicatesWithinWatermark(["message_id"])


# ---------------------------------------------------------------- intake


def archive_job(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    redelivery_horizon: str | None = None,
    start: bool = True,
    trigger: dict | None = None,
    state_partitions: int | None = None,
):
    """Archive every parsed event, billable or not, as seven text columns."""
    messages = read_message_stream(spark, source, max_files_per_trigger)
    rows = OP.parsed_rows(messages, keep=("message_id", "publish_time"))
    events = one_per_message_stream(rows, redelivery_horizon)
    out = sinks.table_location(paths.tables, settings.table_prefix, sinks.ARCHIVE)
    writer = (
        sinks.archive_rows(events)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", paths.checkpoint("archive"))
        .outputMode("append")
    )
    if not start:
        return out, writer
    run_available(writer, trigger=trigger, state_partitions=state_partitions)
    return out


QUARANTINE = "Quarantine"


def quarantine_job(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    redelivery_horizon: str | None = None,
    start: bool = True,
    trigger: dict | None = None,
    state_partitions: int | None = None,
):
    """Append every malformed line with its cause to the quarantine table; never stops on bad input.

    Each micro-batch reports its count as the observed metric ``parse_errors``;
    the lifetime total is the size of the quarantine table (``parse_error_total``).
    """
    messages = read_message_stream(spark, source, max_files_per_trigger)
    parsed = OP.parse_lines(messages, keep=("message_id", "message_time", "publish_time"))
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "message_id", "line", "message_time", "publish_time", "reason"
    )
    distinct = one_per_message_stream(rejected, redelivery_horizon).drop("publish_time")
    observed = distinct.observe("parse_errors", F.count(F.lit(1)).alias("parse_errors"))
    out = sinks.table_location(paths.tables, settings.table_prefix, QUARANTINE)
    writer = (
        observed.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", paths.checkpoint("quarantine"))
        .outputMode("append")
    )
    if not start:
        return out, writer
    run_available(writer, trigger=trigger, state_partitions=state_partitions)
    return out


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The event archive in its declared seven text columns."""
    return spark.read.parquet(archive_path).select(*[c.name for c in sinks.archive_spec()])


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine table: message id, original line, message time and cause."""
    return spark.read.parquet(quarantine_path).select("message_id", "line", "message_time", "reason")


def parse_error_total(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Lifetime parse errors: the rows committed to the quarantine table."""
    return spark.read.parquet(quarantine_path).agg(F.count(F.lit(1)).alias("parse_errors"))


# ---------------------------------------------------------------- ledgers


def bill_rows(updated: DataFrame, settings: BillingSettings) -> DataFrame:
    """Turn updated aggregation rows (count and id list per key) into bill rows."""
    out = updated
    if "billing_cycle" not in out.columns:
        out = out.withColumn("billing_cycle", TC.billing_cycle(F.col("window_start")))
    out = out.withColumn("ids", B.sorted_ids(F.col("event_ids")))
    return OB.finish_bill(out, settings)


def write_revision(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the revision folder of one micro-batch; a replay rewrites the same folder."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def current_ledger(
    spark: SparkSession,
    revisions_path: str,
    key: tuple[str, ...] = LEDGER_KEY,
    up_to_batch: int | None = None,
    snapshot_path: str | None = None,
) -> DataFrame:
    """The latest revision of every key: one ``max_by`` aggregate over the revision table.

    With a snapshot (written by ``snapshot_ledger``), only revisions newer than
    the snapshot's last batch are read; partition pruning on ``batch_id``
    skips the rest, so the read does not grow with the revision history.
    """
    revisions = spark.read.schema(REVISION_SCHEMA).parquet(revisions_path)
    if snapshot_path is not None:
        snapshot = spark.read.schema(REVISION_SCHEMA).parquet(snapshot_path)
        covered = snapshot.agg(F.max("batch_id")).first()[0]
        if covered is not None:
            revisions = revisions.where(F.col("batch_id") > covered).unionByName(snapshot)
    if up_to_batch is not None:
        revisions = revisions.where(F.col("batch_id") <= up_to_batch)
    value_columns = [c for c in revisions.columns if c not in key and c != "batch_id"]
    latest = revisions.groupBy(*key).agg(F.max_by(F.struct(*value_columns), F.col("batch_id")).alias("r"))
    return latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in value_columns])


def snapshot_ledger(
    spark: SparkSession,
    revisions_path: str,
    snapshot_path: str,
    key: tuple[str, ...] = LEDGER_KEY,
    previous_snapshot: str | None = None,
) -> str:
    """Compact the ledger's revisions into a new snapshot folder; the revisions are only read.

    Every row keeps the batch that wrote it, and the snapshot as a whole
    covers all batches up to the newest one it contains.
    """
    revisions = spark.read.schema(REVISION_SCHEMA).parquet(revisions_path)
    if previous_snapshot is not None:
        old = spark.read.schema(REVISION_SCHEMA).parquet(previous_snapshot)
        covered = old.agg(F.max("batch_id")).first()[0]
        if covered is not None:
            revisions = revisions.where(F.col("batch_id") > covered).unionByName(old)
    value_columns = [c for c in revisions.columns if c not in key]
    latest = revisions.groupBy(*key).agg(F.max_by(F.struct(*value_columns), F.col("batch_id")).alias("r"))
    snapshot = latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in value_columns])
    snapshot.select(*[c.split()[0] for c in REVISION_SCHEMA.split(", ")]).write.mode("errorifexists").parquet(
        snapshot_path
    )
    return snapshot_path


def billable_stream(
    messages: DataFrame,
    catalog: DataFrame,
    redelivery_horizon: str | None = None,
    skew_bound_ms: int | None = None,
) -> DataFrame:
    """Billable events with a billable timestamp, one per message, from a message stream.

    With ``skew_bound_ms``, events whose payload time runs more than the bound
    ahead of their message time are left out (they stay archived and are listed
    by the clock-skew quarantine), so one sender with a clock far ahead cannot
    move a watermark on window close time.
    """
    rows = OP.parsed_rows(messages, keep=("message_id", "message_time", "publish_time"))
    rows = OP.with_event_time(OB.billable_filter(rows, catalog))
    if skew_bound_ms is not None:
        rows = rows.where(F.col("event_time") <= TC.plus_ms(F.col("message_time"), skew_bound_ms))
    rows = rows.select(
        "message_id", "message_time", "publish_time", "id", *OB.KEY_COLUMNS, "timestamp_ms", "event_time"
    )
    return one_per_message_stream(rows, redelivery_horizon)


def ledger_updates(events: DataFrame, settings: BillingSettings, state_horizon: str | None = None) -> DataFrame:
    """Running per-key aggregate of accepted events for the 10-minute ledger.

    Acceptance (message time before window end plus lateness) is a row filter,
    so the result does not depend on micro-batch boundaries. Without
    ``state_horizon`` the aggregation state keeps every key ever billed, which
    is exact whatever the senders' clocks do. With a horizon (e.g. ``"2 days"``)
    the aggregate also groups by the window's close time and carries a
    watermark on it: Spark evicts windows that closed more than the horizon
    before the latest close seen and ignores later events for them. The horizon
    must exceed the largest lead of a sender's clock plus the lateness, so pair
    it with the clock-skew quarantine bound.
    """
    windowed = OB.with_window(events, settings.window_ms)
    accepted = OB.accepted(windowed, settings.lateness_ms, metric="lateness")
    keys = ["window_start", "window_end", *OB.KEY_COLUMNS]
    if state_horizon is not None:
        close = TC.plus_ms(F.col("window_end"), settings.lateness_ms)
        accepted = accepted.withColumn("window_close", close).withWatermark("window_close", state_horizon)
        keys = ["window_close", *keys]
    updates = accepted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.collect_list("id").alias("event_ids"),
        F.max("message_time").alias("last_message_time"),
    )
    return updates.drop("window_close")


def ledger_job(
    spark: SparkSession,
    source: str | DataFrame,
    catalog: DataFrame,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    redelivery_horizon: str | None = None,
    name: str = "ledger",
    start: bool = True,
    state_horizon: str | None = None,
    skew_bound_ms: int | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
):
    """Keep the 10-minute ledger current: each micro-batch writes the revised bill of every key it touched.

    ``source`` is a message folder or glob, or an already-read message stream.
    State is unbounded by default; ``state_horizon`` bounds it by window close
    time (pair it with ``skew_bound_ms``).
    """
    messages = read_message_stream(spark, source, max_files_per_trigger) if isinstance(source, str) else source
    events = billable_stream(messages, catalog, redelivery_horizon, skew_bound_ms)
    updates = ledger_updates(events, settings, state_horizon)
    revisions = paths.table(f"{settings.table_prefix}_{name}_revisions")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_revision(bill_rows(batch, settings), revisions, batch_id)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint(name))
    )
    if not start:
        return revisions, writer
    run_available(writer, trigger=trigger, state_partitions=state_partitions)
    return revisions


MONTH_EVENT_SCHEMA = (
    "message_id bigint, id string, subscription_id string, event_name string, workflow_name string, "
    "event_time timestamp, month_start timestamp, batch_id int"
)
INVOICE_SCHEMA = (
    "billing_cycle string, billing_cycle_id string, subscription_id string, event_name string, "
    "workflow_name string, event_count bigint, cost double, ids string, month_start timestamp"
)


def monthly_invoice_job(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    redelivery_horizon: str | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> str:
    """Calendar-month invoices from the stream, closed a lateness after month end.

    Accepted events are stored partitioned by month; each micro-batch then
    recomputes only the months it touched and overwrites their invoice
    partitions. A month past its close accepts no events, so it never changes.
    """
    messages = read_message_stream(spark, source, max_files_per_trigger)
    events = billable_stream(messages, catalog, redelivery_horizon)
    month_start = TC.month_start(F.col("event_time"))
    close = TC.plus_ms(F.add_months(month_start, 1).cast("timestamp"), settings.month_lateness_ms)
    accepted = events.withColumn("month_start", month_start).where(F.col("message_time") < close)
    store = paths.table(f"{settings.table_prefix}_month_events")
    invoices = paths.table(f"{settings.table_prefix}_MonthlyInvoice")

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("month_start", "message_id", "id", *OB.KEY_COLUMNS, "event_time").withColumn(
            "batch_id", F.lit(batch_id)
        )
        rows = rows.persist()
        if rows.isEmpty():
            rows.unpersist()
            return
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_start", "batch_id")
            .parquet(store)
        )
        # A micro-batch touches a handful of calendar months; listing them lets
        # the read below prune every other month's partition.
        touched = [r[0] for r in rows.select("month_start").distinct().collect()]
        rows.unpersist()
        stored = spark.read.schema(MONTH_EVENT_SCHEMA).parquet(store)
        stored = stored.where(F.col("month_start").isin(touched) & (F.col("batch_id") <= batch_id))
        invoice = OB.month_bill(stored, settings)
        (
            invoice.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_start")
            .parquet(invoices)
        )

    run_available(
        accepted.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint("monthly_invoice")),
        trigger=trigger,
        state_partitions=state_partitions,
    )
    return invoices


def read_invoices(spark: SparkSession, invoices_path: str) -> DataFrame:
    """The current invoice table, one row per month and key."""
    return spark.read.schema(INVOICE_SCHEMA).parquet(invoices_path).select(*OB.MONTH_BILL_COLUMNS)


USER_SKETCH_KEY = ("subscription_id", "billing_cycle")
USER_SKETCH_SCHEMA = "subscription_id string, billing_cycle string, users_sketch binary, events bigint, batch_id int"


def active_user_sketch_job(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    redelivery_horizon: str | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> str:
    """Keep a distinct-user sketch and an event count per subscription and month, updated every micro-batch.

    The sketches are HyperLogLog aggregation buffers in Spark's streaming
    state, so a batch costs work proportional to its own events; each
    micro-batch writes the revised sketches of the keys it touched.
    """
    from metercraft.plans.usage import USER_SKETCH_LG_K

    messages = read_message_stream(spark, source, max_files_per_trigger)
    rows = OP.with_event_time(OP.parsed_rows(messages, keep=("message_id", "publish_time")))
    events = one_per_message_stream(
        rows.select("message_id", "publish_time", "subscription_id", "user_name", "event_time"), redelivery_horizon
    )
    monthly = events.withColumn("billing_cycle", TC.billing_cycle(F.col("event_time")))
    updates = monthly.groupBy(*USER_SKETCH_KEY).agg(
        F.hll_sketch_agg(F.concat(F.lit("u"), F.col("user_name")), USER_SKETCH_LG_K).alias("users_sketch"),
        F.count(F.lit(1)).alias("events"),
    )
    sketches = paths.table(f"{settings.table_prefix}_user_sketches")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_revision(batch, sketches, batch_id)

    run_available(
        updates.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint("user_sketches")),
        trigger=trigger,
        state_partitions=state_partitions,
    )
    return sketches


def active_user_estimates(spark: SparkSession, sketches_path: str) -> DataFrame:
    """Current distinct-user estimates and event counts from the latest sketch of every key."""
    revisions = spark.read.schema(USER_SKETCH_SCHEMA).parquet(sketches_path)
    latest = revisions.groupBy(*USER_SKETCH_KEY).agg(
        F.max_by(F.struct("users_sketch", "events"), F.col("batch_id")).alias("r")
    )
    return latest.select(
        *USER_SKETCH_KEY,
        F.hll_sketch_estimate("r.users_sketch").alias("users_estimate"),
        F.col("r.events").alias("events"),
    )


# ---------------------------------------------------------------- final bills

CLOCK_SCHEMA = "clock_us bigint, batch_id int"
# The folder of bills published because the input ended, after those of all micro-batches.
AT_END = 2**31 - 1


def merged_bills(parts: DataFrame, settings: BillingSettings = DEFAULTS, key: tuple[str, ...] = LEDGER_KEY) -> DataFrame:
    """One bill per key from bills of separate events: counts added up, ids in one sorted list."""
    merged = parts.groupBy(*key, "window_end").agg(
        F.sum("event_count").alias("event_count"),
        F.flatten(F.collect_list(F.split("ids", ",", -1))).alias("event_ids"),
    )
    return bill_rows(merged, settings)


def final_bills_job(
    spark: SparkSession,
    source: str | DataFrame,
    catalog: DataFrame,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    redelivery_horizon: str | None = None,
    input_ended: bool = False,
    clock_delay_ms: int = 60 * MINUTE_MS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> dict[str, str]:
    """Publish each 10-minute bill once, after its window closed on the message clock.

    The clock is the greatest message time read so far. A window closes when the
    clock has passed its end by the lateness and ``clock_delay_ms``. Each
    micro-batch stores the partial bills of its own events, publishes the windows
    that closed since the batch before, and writes accepted events of windows
    published earlier to a corrections table. All of it goes to folders named by
    the batch, so a replay writes the same again. With ``input_ended`` the windows
    still open are published too; only say so when no more input will come.
    """
    messages = read_message_stream(spark, source, max_files_per_trigger) if isinstance(source, str) else source
    tables = {
        name: paths.table(f"{settings.table_prefix}_FinalBill{suffix}")
        for name, suffix in (("bills", ""), ("corrections", "Correction"), ("parts", "Part"), ("clock", "Clock"))
    }
    hold_us = (settings.lateness_ms + clock_delay_ms) * 1000

    def closed_at(clock_us: int | None) -> Column:
        """Whether a bill's window had closed when the clock stood there."""
        return F.lit(False) if clock_us is None else F.col("window_end") <= F.timestamp_micros(F.lit(clock_us - hold_us))

    def clock_before(batch_id: int) -> int | None:
        clocks = spark.read.schema(CLOCK_SCHEMA).parquet(tables["clock"])
        return clocks.where(F.col("batch_id") < batch_id).agg(F.max("clock_us")).first()[0]

    def parts_up_to(batch_id: int) -> DataFrame:
        return spark.read.schema(REVISION_SCHEMA).parquet(tables["parts"]).where(F.col("batch_id") <= batch_id)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_revision(batch.agg(F.unix_micros(F.max("message_time")).alias("clock_us")), tables["clock"], batch_id)
        before, now = clock_before(batch_id), clock_before(batch_id + 1)
        part = OB.accepted_window_bill(OB.billable_events(batch, catalog), settings.lateness_ms, settings)
        write_revision(part.select(*OB.BILL_COLUMNS), tables["parts"], batch_id)
        parts = parts_up_to(batch_id)
        late = parts.where((F.col("batch_id") == batch_id) & closed_at(before))
        write_revision(late.drop("batch_id"), tables["corrections"], batch_id)
        write_revision(merged_bills(parts.where(closed_at(now) & ~closed_at(before)), settings), tables["bills"], batch_id)
        batch.unpersist()

    run_available(
        one_per_message_stream(messages, redelivery_horizon)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", paths.checkpoint("final_bills")),
        trigger=trigger,
        state_partitions=state_partitions,
    )
    if input_ended:
        still_open = parts_up_to(AT_END).where(~closed_at(clock_before(AT_END)))
        write_revision(merged_bills(still_open, settings), tables["bills"], AT_END)
    return tables


def corrected_events(spark: SparkSession, tables: dict[str, str]) -> int:
    """How many accepted events came after their bill was published."""
    corrections = spark.read.schema(REVISION_SCHEMA).parquet(tables["corrections"])
    return corrections.agg(F.coalesce(F.sum("event_count"), F.lit(0))).first()[0]


def read_final_bills(spark: SparkSession, tables: dict[str, str], settings: BillingSettings = DEFAULTS) -> DataFrame:
    """One row per key: its published bill with its corrections."""
    bills, corrections = (spark.read.schema(REVISION_SCHEMA).parquet(tables[name]) for name in ("bills", "corrections"))
    return merged_bills(bills.union(corrections), settings).select(*OB.BILL_COLUMNS)


# ---------------------------------------------------------------- backfill, then stream


def merge_ledgers(base: DataFrame, later: DataFrame, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Combine two ledgers built from disjoint sets of messages into the ledger of both."""
    a = base.select(*LEDGER_KEY, "window_end", F.col("event_count").alias("a_n"), F.col("ids").alias("a_ids"))
    b = later.select(
        *LEDGER_KEY, F.col("window_end").alias("b_end"), F.col("event_count").alias("b_n"), F.col("ids").alias("b_ids")
    )
    joined = a.join(b, on=list(LEDGER_KEY), how="full_outer")
    ids = F.array_sort(
        F.concat(
            F.coalesce(F.split("a_ids", ",", -1), F.array().cast("array<string>")),
            F.coalesce(F.split("b_ids", ",", -1), F.array().cast("array<string>")),
        )
    )
    merged = joined.select(
        *LEDGER_KEY,
        F.coalesce("window_end", "b_end").alias("window_end"),
        (F.coalesce("a_n", F.lit(0)) + F.coalesce("b_n", F.lit(0))).alias("event_count"),
        F.array_join(ids, ",").alias("ids"),
    ).withColumn("billing_cycle", TC.billing_cycle(F.col("window_start")))
    return OB.finish_bill(merged, settings)


def backfill_then_stream_job(
    spark: SparkSession,
    messages_table: DataFrame,
    source: str,
    catalog: DataFrame,
    paths: StreamPaths,
    cutoff: dt.datetime,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    guard_overlap: bool = True,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Bill messages published before ``cutoff`` in batch, then continue the same ledger on the stream.

    The stream starts at the first message published at or after the cutoff
    and, with ``guard_overlap``, skips any message id already billed in batch
    (a stream-static anti join against the history's ids, read again in every
    micro-batch). Copies of a message share their publish time, so for input
    that keeps that rule the guard can be turned off on very large histories.
    The returned ledger merges the batch ledger with the stream's ledger key
    by key.
    """
    cutoff_lit = F.lit(cutoff.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp")
    history = messages_table.where(F.col("publish_time") < cutoff_lit)
    base_events = OB.billable_events(history, catalog)
    base = OB.accepted_window_bill(base_events, settings.lateness_ms, settings)
    base_path = paths.table(f"{settings.table_prefix}_ledger_base")
    base.write.mode("overwrite").parquet(base_path)
    live = read_message_stream(spark, source, max_files_per_trigger).where(F.col("publish_time") >= cutoff_lit)
    if guard_overlap:
        seen = history.select("message_id").distinct()
        live = live.join(seen, on="message_id", how="left_anti")
    revisions = ledger_job(
        spark, live, catalog, paths, settings, name="ledger_after_cutoff", trigger=trigger,
        state_partitions=state_partitions,
    )
    return merge_ledgers(spark.read.parquet(base_path), current_ledger(spark, revisions), settings)
