"""What became of every message: billed, corrected late, dropped, free or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.config import DAY_MS, DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.sources import sinks
from metercraft.streaming.jobs import LEDGER_KEY, StreamPaths, write_revision
from metercraft.streaming.service import add_batch, for_new_messages, parsed_messages

OUTCOME_SCHEMA = (
    "message_id bigint, message_time timestamp, id string, subscription_id string, "
    "outcome string, window_start timestamp, cost double"
)
BILLED = ("on_time", "late")


def with_outcome(parsed: DataFrame, catalog: DataFrame, bound_ms: int = DAY_MS, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Add each parsed message's outcome, the window it belongs to and what it costs.

    An event is skewed if its own time is more than the bound after its message's
    time. The last four outcomes have a window; only those on time or late cost anything.
    """
    events = OB.flag_billable(parsed, catalog).withColumn("event_time", TC.instant(F.col("timestamp_ms")))
    timed = OB.with_window(events, settings.window_ms, F.when(F.col("event_time").isNotNull(), F.col("timestamp_ms")))
    sent = F.col("message_time")
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(~F.col("billable"), "free")
        .when(F.col("event_time").isNull(), "out_of_range")
        .when(F.col("event_time") > TC.plus_ms(sent, bound_ms), "skewed")
        .when(sent < F.col("window_end"), "on_time")
        .when(sent < TC.plus_ms(F.col("window_end"), settings.lateness_ms), "late")
        .otherwise("dropped")
    )
    billed = F.col("outcome").isin(*BILLED).cast("int")
    placed = timed.withColumn("outcome", outcome).withColumn("cost", B.cost(billed, settings.unit_cost))
    in_window = F.col("outcome").isin("skewed", "dropped", *BILLED)
    return placed.withColumn("window_start", F.when(in_window, F.col("window_start")))


def message_outcomes(
    spark: SparkSession,
    source: str | DataFrame,
    catalog: DataFrame,
    paths: StreamPaths,
    bound_ms: int = DAY_MS,
    settings: BillingSettings = DEFAULTS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> dict[str, str]:
    """Record the outcome of every message; returns each table's folder.

    ``outcomes`` is partitioned by message day, and each of its files holds a narrow
    range of subscriptions, so one subscription's day is a few files. Dropped and
    skewed events have tables of their own. ``corrections`` has a row for each bill
    that late events changed in a micro-batch, with its cost before and after; all
    costs of events on time and all changes add up to the bills.
    """
    names = {"outcomes": "MessageOutcome", "dropped": "DroppedEvent", "skewed": "SkewedEvent", "corrections": "BillCorrection"}
    tables = {part: sinks.table_location(paths.tables, settings.table_prefix, name) for part, name in names.items()}
    event_columns = ("message_id", "message_time", "id", *OB.KEY_COLUMNS, "event_time", "window_start")

    def publish(messages: DataFrame, batch_id: int) -> None:
        rows = with_outcome(parsed_messages(messages), catalog, bound_ms, settings).persist()
        days = rows.select(*[name.split()[0] for name in OUTCOME_SCHEMA.split(", ")], F.to_date("message_time").alias("message_day"))
        order = ("message_day", "subscription_id", "message_id")
        ranged = days.repartitionByRange(*order).sortWithinPartitions(*order)
        ranged.write.mode("overwrite").partitionBy("message_day").parquet(f"{tables['outcomes']}/batch_id={batch_id}")
        for part in ("dropped", "skewed"):
            write_revision(rows.where(F.col("outcome") == part).select(*event_columns), tables[part], batch_id)

        counts = rows.where(F.col("outcome").isin(*BILLED)).groupBy(*LEDGER_KEY).agg(
            F.count(F.lit(1)).alias("events"), F.count_if(F.col("outcome") == "late").alias("late_events")
        )
        store = paths.table(f"{settings.table_prefix}_outcome_counts")
        new, earlier = add_batch(spark, counts.withColumn("window_day", F.to_date("window_start")), store, "window_day", batch_id)
        before = earlier.groupBy(*LEDGER_KEY).agg(F.sum("events").alias("earlier"))
        changed = new.where("late_events > 0").join(before, [*LEDGER_KEY], "left")
        after = F.coalesce("earlier", F.lit(0)) + F.col("events")
        corrections = changed.select(
            *LEDGER_KEY,
            "late_events",
            B.cost(after - F.col("late_events"), settings.unit_cost).alias("cost_before"),
            B.cost(after, settings.unit_cost).alias("cost_after"),
        )
        write_revision(corrections, tables["corrections"], batch_id)
        rows.unpersist()

    for_new_messages(spark, source, paths, "outcomes", publish, max_files_per_trigger, trigger, settings.state_partitions)
    return tables
