"""Live jobs that keep everything in tables and nothing in streaming state.

Each micro-batch drops messages that earlier ones had, stores its own events
partitioned by day, billing month or cycle, and writes those partitions of the
result again that the new events touch. Everything a micro-batch writes is
either a folder named by the batch or a partition computed from such folders, so
a batch that is repeated after a crash writes the same again. Memory does not
grow with history, and a new process on the same folders goes on where the last
one ended.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import ROUND_CEILING, Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metercraft.config import DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import parsing as P
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.operators import parse as OP
from metercraft.operators.prices import price_list, with_listed_price
from metercraft.plans.lateness import revisions_of
from metercraft.sources import sinks
from metercraft.streaming.jobs import LEDGER_KEY, StreamPaths, run_available, write_revision
from metercraft.streaming.message_ids import MessageIds
from metercraft.streaming.source import read_message_stream

LEDGER = "Ledger"
REJECTS = "Rejects"

BILL_SCHEMA = (
    "window_start timestamp, window_end timestamp, billing_cycle string, billing_cycle_id string, "
    "entity_key string, subscription_id string, event_name string, workflow_name string, "
    "event_count bigint, cost double, ids string"
)
REJECT_SCHEMA = "message_id bigint, line string, message_time timestamp, reason string"
RATED_BILL_SCHEMA = BILL_SCHEMA.replace("cost double", "priced_events bigint, cost double")
CYCLE_INVOICE_SCHEMA = (
    "cycle_start date, subscription_id string, event_name string, workflow_name string, event_count bigint, cost double"
)
ALERT_SCHEMA = "subscription_id string, billing_cycle string, reached_at timestamp, event_count bigint, cost double"


def read_stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table that a job keeps, with the columns of the schema; empty if nothing was written yet."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_batch(
    spark: SparkSession, schema: T.StructType, path: str, part: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """A micro-batch's stored rows, and the earlier rows of the same partitions; no others are read."""
    stored = read_stored(spark, path, T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))
    new = stored.where(F.col("batch_id") == batch_id)
    earlier = stored.where(F.col("batch_id") < batch_id).join(new.select(part).distinct(), part, "left_semi")
    return new.select(*schema.names), earlier.select(*schema.names)


def add_batch(spark: SparkSession, rows: DataFrame, path: str, part: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch's rows; returns them and the earlier rows of the same partitions.

    ``part`` is the column that the table is partitioned by. Only partitions that
    the new rows touch are read.
    """
    together = rows.hint("rebalance", F.col(part))
    together.write.mode("overwrite").partitionBy(part).parquet(f"{path}/batch_id={batch_id}")
    return stored_batch(spark, rows.schema, path, part, batch_id)


def replace_partitions(rows: DataFrame, path: str, part: str) -> None:
    """Write the partitions that ``rows`` hold anew and leave the others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def keep_current(
    spark: SparkSession,
    rows: DataFrame,
    store: str,
    part: str,
    batch_id: int,
    results: dict[str, Callable[[DataFrame], DataFrame]],
) -> None:
    """Add rows to a store and bring the result tables computed from it up to date.

    ``results`` maps a table's folder to the function that computes its rows,
    with the column ``part``, from all stored rows of a partition.
    """
    new, earlier = add_batch(spark, rows, store, part, batch_id)
    for path, compute in results.items():
        replace_partitions(compute(earlier.unionByName(new)).hint("rebalance", F.col(part)), path, part)


def by_bill(rows: DataFrame) -> DataFrame:
    """Deal rows to tasks by ranges of the key of their bill.

    Rows of one bill then meet without another shuffle. A task has few days, so it
    writes few files into a table partitioned by day.
    """
    return rows.repartitionByRange(*LEDGER_KEY)


def keep_bills(
    spark: SparkSession,
    rows: DataFrame,
    columns: list[str],
    store: str,
    part: str,
    batch_id: int,
    deal: Callable[[DataFrame], DataFrame],
    results: dict[str, Callable[[DataFrame], DataFrame]],
) -> None:
    """``keep_current`` for results grouped by the key of a bill, with one shuffle for all of them.

    ``rows`` are dealt out ``by_bill``, and ``part`` is a day that follows from their
    window. ``columns`` are stored; ``deal`` makes rows like ``rows`` of stored ones.
    """
    new = rows.persist()
    kept = new.select(*columns)
    kept.write.mode("overwrite").partitionBy(part).parquet(f"{store}/batch_id={batch_id}")
    stored, earlier = stored_batch(spark, kept.schema, store, part, batch_id)
    # Days without earlier rows are complete as they are.
    together = new if earlier.isEmpty() else deal(earlier.unionByName(stored)).persist()
    for path, compute in results.items():
        replace_partitions(compute(together), path, part)
    together.unpersist()
    new.unpersist()


def for_new_messages(
    spark: SparkSession,
    source: str | DataFrame,
    paths: StreamPaths,
    name: str,
    publish: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    buckets: int = DEFAULTS.state_partitions,
    with_ids: bool = True,
) -> None:
    """Call ``publish`` with the messages of each micro-batch that no earlier one had.

    ``source`` is a message folder or any message stream. Without ids each message
    counts, copies too; its ``message_id`` is then a number within its micro-batch.
    """
    messages = read_message_stream(spark, source, max_files_per_trigger) if isinstance(source, str) else source
    ids = MessageIds(spark, paths.table(f"{name}_message_ids"), buckets) if with_ids else None

    def number(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("message_id", F.monotonically_increasing_id()).persist()
        publish(rows, batch_id)
        rows.unpersist()

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = ids.in_buckets(batch)
        fresh = ids.unseen(rows, batch_id).persist()
        publish(fresh, batch_id)
        ids.add(rows, batch_id)
        fresh.unpersist()
        rows.unpersist()

    run_available(
        messages.writeStream.foreachBatch(step if with_ids else number).option("checkpointLocation", paths.checkpoint(name)), trigger=trigger
    )


def parsed_messages(messages: DataFrame) -> DataFrame:
    """``parse_lines`` of live messages; one without a message time can't be billed, so it has a ``reason`` too."""
    no_time = F.when(F.col("message_time").isNull(), F.lit(P.NO_MESSAGE_TIME))
    return OP.parse_lines(messages).withColumn("reason", F.coalesce("reason", no_time))


def accepted_events(messages: DataFrame, catalog: DataFrame, settings: BillingSettings) -> DataFrame:
    """Billable events of distinct messages that come before their window closes, with the window and its day."""
    billable = OP.with_event_time(OB.billable_filter(OP.parsed_rows(messages), catalog))
    windowed = OB.with_window(billable, settings.window_ms)
    return OB.accepted(windowed, settings.lateness_ms).withColumn("window_day", F.to_date("window_start"))


def with_day(spec: list[sinks.ColumnSpec], day: str) -> list[sinks.ColumnSpec]:
    return [*spec, sinks.ColumnSpec(day, "date", F.to_date("window_start"))]


# ---------------------------------------------------------------- the whole service


def metering_service(
    spark: SparkSession,
    source: str | DataFrame,
    catalog: DataFrame,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    with_ids: bool = True,
) -> dict[str, str]:
    """Archive, reject, export, invoice and bill every message of one stream; returns each table's folder.

    All tables come from the same micro-batches of one query. The archive and the
    rejects only grow. The ledger has one row per key, the billing records one row
    per 2-minute bill, and the invoice table every revision of every 10-minute bill.
    """
    suffixes = (sinks.ARCHIVE, sinks.BILLING_RECORD, sinks.INVOICE, LEDGER, REJECTS)
    tables = {suffix: sinks.table_location(paths.tables, settings.table_prefix, suffix) for suffix in suffixes}

    def in_short_windows(events: DataFrame) -> DataFrame:
        return by_bill(OB.with_short_window(events, settings))

    def records(windowed: DataFrame) -> DataFrame:
        spec = with_day(sinks.billing_record_spec(), "message_day")
        return sinks.map_columns(OB.short_bills(windowed, settings), spec)

    def in_windows(events: DataFrame) -> DataFrame:
        return by_bill(OB.with_window(events, settings.window_ms))

    def ledger(windowed: DataFrame) -> DataFrame:
        bills = OB.accepted_bills(windowed, settings.lateness_ms, settings)
        return bills.withColumn("window_day", F.to_date("window_start"))

    def invoice(windowed: DataFrame) -> DataFrame:
        return sinks.map_columns(revisions_of(windowed, settings), with_day(sinks.invoice_spec(), "window_day"))

    def publish(messages: DataFrame, batch_id: int) -> None:
        parsed = parsed_messages(messages)
        write_revision(sinks.archive_rows(parsed.where("reason IS NULL")), tables[sinks.ARCHIVE], batch_id)
        rejected = parsed.where("reason IS NOT NULL").select("message_id", "line", "message_time", "reason")
        write_revision(rejected, tables[REJECTS], batch_id)
        messages = messages.where("message_time IS NOT NULL")
        events = OP.with_event_time(OP.parsed_rows(messages)).select(
            "id", *OB.KEY_COLUMNS, "message_time", "event_time", F.to_date("message_time").alias("message_day")
        )
        keep_bills(
            spark,
            in_short_windows(events),
            events.columns,
            paths.table(f"{settings.table_prefix}_service_events"),
            "message_day",
            batch_id,
            in_short_windows,
            {tables[sinks.BILLING_RECORD]: records},
        )
        billed = accepted_events(messages, catalog, settings).select(
            "id", *OB.KEY_COLUMNS, "timestamp_ms", "message_time", "window_day"
        )
        keep_bills(
            spark,
            in_windows(billed),
            billed.columns,
            paths.table(f"{settings.table_prefix}_service_billed_events"),
            "window_day",
            batch_id,
            in_windows,
            {tables[LEDGER]: ledger, tables[sinks.INVOICE]: invoice},
        )

    for_new_messages(spark, source, paths, "service", publish, max_files_per_trigger, trigger, settings.state_partitions, with_ids)
    return tables


def control_totals(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows and cost of each of the service's tables; an invoice counts with its last revision."""
    no_cost = F.lit(None).cast("double")
    cost = F.coalesce(F.sum("cost"), F.lit(0.0))
    invoices = read_stored(spark, tables[sinks.INVOICE], sinks.schema_ddl(sinks.invoice_spec()))
    bills = invoices.groupBy("WindowStart", "SubscriptionId", "EventName", "WorkflowName").agg(
        F.max_by("Cost", "Revision").alias("cost")
    )
    contents = [
        (sinks.ARCHIVE, read_stored(spark, tables[sinks.ARCHIVE], sinks.schema_ddl(sinks.archive_spec())), no_cost),
        (
            sinks.BILLING_RECORD,
            read_stored(spark, tables[sinks.BILLING_RECORD], sinks.schema_ddl(sinks.billing_record_spec())),
            cost,
        ),
        (sinks.INVOICE, bills, cost),
        (LEDGER, read_stored(spark, tables[LEDGER], BILL_SCHEMA), cost),
        (REJECTS, read_stored(spark, tables[REJECTS], REJECT_SCHEMA), no_cost),
    ]
    totals = None
    for name, rows, total in contents:
        counted = rows.agg(F.count(F.lit(1)).alias("records"), total.alias("cost"))
        line = counted.select(F.lit(name).alias("output"), "records", "cost")
        totals = line if totals is None else totals.unionByName(line)
    return totals


# ---------------------------------------------------------------- prices by event time


def rated_ledger(
    spark: SparkSession,
    source: str | DataFrame,
    catalog: DataFrame,
    periods: DataFrame,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> str:
    """Keep the 10-minute ledger with each event at the price valid at its own time; returns the table's folder."""
    table = sinks.table_location(paths.tables, settings.table_prefix, "RatedLedger")
    prices = price_list(periods).persist()

    def in_windows(events: DataFrame) -> DataFrame:
        return by_bill(OB.with_window(events, settings.window_ms))

    def bills(windowed: DataFrame) -> DataFrame:
        grouped = windowed.groupBy("window_start", "window_end", *OB.KEY_COLUMNS).agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count("price").alias("priced_events"),
            F.sum(F.coalesce("price", F.lit(settings.unit_cost).cast(B.PRICE_TYPE))).cast("double").alias("cost"),
            B.collected_ids("id").alias("ids"),
        )
        labelled = OB.label_bill(grouped.withColumn("billing_cycle", TC.billing_cycle(F.col("window_start"))))
        return labelled.withColumn("window_day", F.to_date("window_start"))

    def publish(messages: DataFrame, batch_id: int) -> None:
        events = accepted_events(messages, catalog, settings).select(
            "message_id", "id", *OB.KEY_COLUMNS, "timestamp_ms", "event_time", "window_day"
        )
        priced = with_listed_price(events, prices).drop("message_id", "event_time")
        store = paths.table(f"{settings.table_prefix}_priced_events")
        keep_bills(spark, in_windows(priced), priced.columns, store, "window_day", batch_id, in_windows, {table: bills})

    for_new_messages(spark, source, paths, "rated_ledger", publish, max_files_per_trigger, trigger, settings.state_partitions)
    prices.unpersist()
    return table


# ---------------------------------------------------------------- invoices by subscription cycle


def day_in_month(month: Column, day: Column) -> Column:
    """The given day of a month (a date on its first day), or its last day if it has fewer."""
    return F.date_add(month, F.least(day, F.dayofmonth(F.last_day(month))) - 1)


def subscription_cycle_invoices(
    spark: SparkSession,
    source: str | DataFrame,
    catalog: DataFrame,
    subscriptions: DataFrame,
    paths: StreamPaths,
    zone: str = "America/Chicago",
    lateness_ms: int = DEFAULTS.month_lateness_ms,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> str:
    """Keep invoices of each subscription's own month, which starts on the day of the month it was opened.

    Days are those of ``zone``. Unlisted subscriptions have calendar months. An
    event counts if it is sent before its cycle's end plus the lateness.
    """
    table = sinks.table_location(paths.tables, settings.table_prefix, "CycleInvoice")
    first_days = subscriptions.select(
        "subscription_id", F.dayofmonth(F.from_utc_timestamp("opened_at", zone)).alias("first_day")
    )

    def invoices(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("cycle_start", *OB.KEY_COLUMNS).agg(F.sum("event_count").alias("event_count"))
        return totals.withColumn("cost", B.cost(F.col("event_count"), settings.unit_cost))

    def publish(messages: DataFrame, batch_id: int) -> None:
        events = OB.billable_events(messages, catalog).join(first_days, "subscription_id", "left")
        first_day = F.coalesce("first_day", F.lit(1))
        local_day = F.to_date(F.from_utc_timestamp("event_time", zone))
        month = F.trunc(local_day, "month")
        before_first = local_day < day_in_month(month, first_day)
        start_month = F.when(before_first, F.add_months(month, -1)).otherwise(month)
        next_start = day_in_month(F.add_months(start_month, 1), first_day).cast("timestamp")
        close = TC.plus_ms(F.to_utc_timestamp(next_start, zone), lateness_ms)
        billed = events.where(F.col("message_time") < close).withColumn("cycle_start", day_in_month(start_month, first_day))
        counts = billed.groupBy("cycle_start", *OB.KEY_COLUMNS).agg(F.count(F.lit(1)).alias("event_count"))
        store = paths.table(f"{settings.table_prefix}_cycle_counts")
        keep_current(spark, counts, store, "cycle_start", batch_id, {table: invoices})

    for_new_messages(spark, source, paths, "cycle_invoices", publish, max_files_per_trigger, trigger, settings.state_partitions)
    return table


# ---------------------------------------------------------------- spending alerts

SPEND_KEY = ("subscription_id", "billing_cycle")
TIME_SLICES = 64


def first_events(events: DataFrame, needed: int) -> DataFrame:
    """Per subscription and month, the message times up to the one at which ``needed`` events are reached.

    Takes and returns event counts by message time, and adds ``reached``, the events
    up to and at that time. Times are first narrowed down within hash slices, so that no
    task sorts all events of a busy subscription.
    """
    kept = events.groupBy(*SPEND_KEY, "message_time").agg(F.sum("event_count").alias("event_count"))
    for keys in ((*SPEND_KEY, F.pmod(F.xxhash64("message_time"), F.lit(TIME_SLICES))), SPEND_KEY):
        running = F.sum("event_count").over(Window.partitionBy(*keys).orderBy("message_time"))
        kept = kept.withColumn("reached", running).where(F.col("reached") - F.col("event_count") < needed)
    return kept


def spend_alerts(
    spark: SparkSession,
    source: str | DataFrame,
    catalog: DataFrame,
    paths: StreamPaths,
    limit: float = 31500.0,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> str:
    """Keep one alert per subscription and month whose charge reaches the limit; returns the table's folder.

    The stored events of a month are only those that can still decide when the
    limit is reached, so their number is bounded by the limit.
    """
    if limit <= 0:
        raise ValueError("the spending limit must be above zero")
    table = sinks.table_location(paths.tables, settings.table_prefix, "SpendAlert")
    needed = int((Decimal(str(limit)) / settings.unit_cost).to_integral_value(ROUND_CEILING))

    def alerts(events: DataFrame) -> DataFrame:
        reached = first_events(events, needed).where(F.col("reached") >= needed)
        return reached.select(
            *SPEND_KEY,
            F.col("message_time").alias("reached_at"),
            F.col("reached").alias("event_count"),
            B.cost(F.col("reached"), settings.unit_cost).alias("cost"),
        )

    def publish(messages: DataFrame, batch_id: int) -> None:
        events = accepted_events(messages, catalog, settings).select(
            "subscription_id",
            TC.billing_cycle(F.col("event_time")).alias("billing_cycle"),
            "message_time",
            F.lit(1).cast("bigint").alias("event_count"),
        )
        store = paths.table(f"{settings.table_prefix}_spend_events")
        keep_current(spark, first_events(events, needed).drop("reached"), store, "billing_cycle", batch_id, {table: alerts})

    for_new_messages(spark, source, paths, "spend_alerts", publish, max_files_per_trigger, trigger, settings.state_partitions)
    return table
