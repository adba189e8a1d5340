"""Live intake and billing whose cost per micro-batch does not grow with history.

A micro-batch works on its own messages. Which of them came before is looked up in
a bucketed table of ids, and the bills of its events are partial ones that later
reads and merges add up, so nothing is kept in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metercraft.config import DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.operators import billing as OB
from metercraft.operators import parse as OP
from metercraft.sources import sinks
from metercraft.streaming.jobs import LEDGER_KEY, QUARANTINE, StreamPaths, merged_bills, write_revision
from metercraft.streaming.service import BILL_SCHEMA, by_bill, for_new_messages, keep_bills, parsed_messages, with_day
from metercraft.streaming.tiers import add_tiered, read_tiered

SHORT_LEDGER_KEY = (*LEDGER_KEY, "billing_cycle")
CARRIED_SCHEMA = (
    "entity_key string, billing_cycle_id string, subscription_id string, event_name string, workflow_name string, "
    "cost double, ids string, added_ids array<string>"
)


def ingest_messages(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> str:
    """Store raw lines with their message time, one per message however late its copies come; returns the table's folder."""
    out = paths.table("messages")

    def publish(messages: DataFrame, batch_id: int) -> None:
        write_revision(messages.select("message_id", "line", "message_time"), out, batch_id)

    for_new_messages(spark, source, paths, "messages", publish, max_files_per_trigger, trigger, settings.state_partitions)
    return out


def billing_job(
    spark: SparkSession,
    source: str | DataFrame,
    catalog: DataFrame,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    with_ids: bool = True,
) -> dict[str, str]:
    """Quarantine bad lines, archive every parsed event and keep the 10-minute ledger; returns each table's folder.

    All tables come from the same micro-batches. The ledger is stored as partial
    bills; ``read_ledger`` gives the current one and ``ledger_changes`` how it came
    about. Billable events that came too late for it are in the table ``late``.
    ``with_ids`` says whether messages have ids; see ``read_text_stream`` for some without.
    """
    tables = {
        "quarantine": sinks.table_location(paths.tables, settings.table_prefix, QUARANTINE),
        "archive": sinks.table_location(paths.tables, settings.table_prefix, sinks.ARCHIVE),
        "late": sinks.table_location(paths.tables, settings.table_prefix, "LateEvent"),
        "ledger": sinks.table_location(paths.tables, settings.table_prefix, "LedgerPart"),
    }

    def publish(messages: DataFrame, batch_id: int) -> None:
        parsed = parsed_messages(messages).persist()
        rejected = parsed.where("reason IS NOT NULL").select("message_id", "line", "message_time", "reason")
        write_revision(rejected, tables["quarantine"], batch_id)
        events = parsed.where("reason IS NULL")
        write_revision(sinks.archive_rows(events), tables["archive"], batch_id)
        billable = OP.with_event_time(OB.billable_filter(events, catalog))
        write_revision(OB.too_late(OB.with_window(billable, settings.window_ms), settings.lateness_ms), tables["late"], batch_id)
        bills = OB.accepted_window_bill(billable, settings.lateness_ms, settings)
        add_tiered(bills, tables["ledger"], batch_id, lambda parts: merged_bills(parts, settings))
        parsed.unpersist()

    for_new_messages(spark, source, paths, "billing", publish, max_files_per_trigger, trigger, settings.state_partitions, with_ids)
    return tables


def read_ledger(spark: SparkSession, path: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The current bill of every key."""
    return read_tiered(spark, path, BILL_SCHEMA, lambda parts: merged_bills(parts, settings)).select(*OB.BILL_COLUMNS)


def ledger_changes(spark: SparkSession, path: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """How each micro-batch changed a bill: the events it added, and the cost before and after.

    A key's added events, over all its changes, are those of its current bill.
    """
    parts = spark.read.schema(f"{BILL_SCHEMA}, batches int, last int").parquet(path).where("batches = 1")
    count = F.sum("event_count").over(Window.partitionBy(*LEDGER_KEY).orderBy("last"))
    return parts.select(
        *LEDGER_KEY,
        F.col("last").alias("batch_id"),
        F.col("event_count").alias("added_events"),
        F.col("ids").alias("added_ids"),
        B.cost(count - F.col("event_count"), settings.unit_cost).alias("cost_before"),
        B.cost(count, settings.unit_cost).alias("cost_after"),
    )


def short_window_job(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> dict[str, str]:
    """Bill every parsed event, billable or not, in 2-minute windows of message time; returns each table's folder.

    The ledger and the billing export hold each bill once. A micro-batch adds partial
    bills and writes the days anew that it has bills of. The ledger is apart from that
    of 10-minute windows, since a key text doesn't tell how long its window is.
    """
    tables = {
        "ledger": sinks.table_location(paths.tables, settings.table_prefix, "ShortLedger"),
        "export": sinks.table_location(paths.tables, settings.table_prefix, sinks.BILLING_RECORD),
    }

    def ledger(parts: DataFrame) -> DataFrame:
        bills = merged_bills(parts, settings, SHORT_LEDGER_KEY)
        return bills.withColumn("message_day", F.to_date("window_start"))

    def export(parts: DataFrame) -> DataFrame:
        return sinks.map_columns(ledger(parts), with_day(sinks.billing_record_spec(), "message_day"))

    def publish(messages: DataFrame, batch_id: int) -> None:
        events = OP.with_event_time(OP.parsed_rows(messages)).select("id", *OB.KEY_COLUMNS, "message_time", "event_time")
        bills = OB.short_bills(by_bill(OB.with_short_window(events, settings)), settings)
        bills = bills.withColumn("message_day", F.to_date("window_start"))
        store = paths.table(f"{settings.table_prefix}_short_bill_parts")
        results = {tables["ledger"]: ledger, tables["export"]: export}
        keep_bills(spark, bills, bills.columns, store, "message_day", batch_id, by_bill, results)

    for_new_messages(spark, source, paths, "short_bills", publish, max_files_per_trigger, trigger, settings.state_partitions)
    return tables


def carried_records(parts: DataFrame) -> DataFrame:
    """One row per key from stored records and the bills that were added to them.

    ``added_ids`` holds the ids of new events, apart from the stored text: an empty
    id is an event among them, and a fault in the text.
    """
    billed = F.size("added_ids") > 0
    named = ("billing_cycle_id", *OB.KEY_COLUMNS)
    merged = parts.groupBy("entity_key").agg(
        # The names of a bill count, not those of the record that it adds to.
        F.max_by(F.struct(*named), billed).alias("names"),
        F.max("cost").alias("cost"),
        F.max("ids").alias("ids"),
        F.flatten(F.collect_list("added_ids")).alias("added_ids"),
    )
    return merged.select("entity_key", "names.*", "cost", "ids", "added_ids")


def stored_ledger_job(
    spark: SparkSession,
    source: str | DataFrame,
    catalog: DataFrame,
    stored: DataFrame,
    paths: StreamPaths,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> str:
    """Carry on a stored ledger from the message stream; returns the folder for ``read_carried_ledger``.

    The first micro-batch takes the stored records in. Each one adds its own bills in
    a folder of its own, so one that is delivered again replaces what it added.
    """
    table = sinks.table_location(paths.tables, settings.table_prefix, "CarriedLedger")
    columns = [field.split()[0] for field in CARRIED_SCHEMA.split(", ")]

    def publish(messages: DataFrame, batch_id: int) -> None:
        bills = OB.accepted_window_bill(OB.billable_events(messages, catalog), settings.lateness_ms, settings)
        added = bills.withColumn("added_ids", F.split("ids", ",", -1)).withColumns(
            {"ids": F.lit(None).cast("string"), "cost": F.lit(None).cast("double")}
        )
        rows = added.select(*columns)
        if batch_id == 0:
            rows = rows.unionByName(stored.withColumn("added_ids", F.array().cast("array<string>")).select(*columns))
        add_tiered(rows, table, batch_id, carried_records)

    for_new_messages(spark, source, paths, "stored_ledger", publish, max_files_per_trigger, trigger, settings.state_partitions)
    return table


def read_carried_ledger(spark: SparkSession, path: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The current record of every key; one without new events is as it was stored."""
    records = read_tiered(spark, path, CARRIED_SCHEMA, carried_records)
    stored_ids = F.filter(F.split(F.coalesce("ids", F.lit("")), ",", -1), lambda item: item != "")
    ids, billed = F.concat(stored_ids, "added_ids"), F.size("added_ids") > 0
    return records.select(
        "entity_key",
        "billing_cycle_id",
        *OB.KEY_COLUMNS,
        F.when(billed, B.cost(F.size(ids), settings.unit_cost)).otherwise(F.col("cost")).alias("cost"),
        F.when(billed, B.sorted_ids(ids)).otherwise(F.col("ids")).alias("ids"),
    )
