"""Billing operators: billable filter, window keys, grouping, pricing and merging.

A bill groups events per window (or month), subscription, event name and
workflow, counts them, lists their ids and charges a unit price per event.
Grouping is a single hash aggregate on typed columns; Spark runs it as a
partial aggregate before one exchange, so a busy key is pre-aggregated on the
map side instead of being shuffled row by row. Event id lists are only built
where a result lists ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metercraft.config import DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import timecols as TC
from metercraft.operators.parse import one_per_message, parsed_rows, with_event_time

KEY_COLUMNS = ("subscription_id", "event_name", "workflow_name")

BILL_COLUMNS = (
    "window_start",
    "window_end",
    "billing_cycle",
    "billing_cycle_id",
    "entity_key",
    "subscription_id",
    "event_name",
    "workflow_name",
    "event_count",
    "cost",
    "ids",
)

MONTH_BILL_COLUMNS = (
    "month_start",
    "billing_cycle",
    "billing_cycle_id",
    "subscription_id",
    "event_name",
    "workflow_name",
    "event_count",
    "cost",
    "ids",
)


def billable_names(catalog: DataFrame) -> DataFrame:
    """Event names the catalog marks billable."""
    return catalog.where(F.col("billable")).select("event_name")


def billable_filter(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep events whose name equals a billable catalog name exactly.

    A semi join on the catalog: Spark broadcasts the catalog when its
    statistics show it is small and shuffles otherwise.
    """
    return events.join(billable_names(catalog), on="event_name", how="left_semi")


def flag_billable(events: DataFrame, catalog: DataFrame, column: str = "billable") -> DataFrame:
    """Add a boolean column telling whether the event name is billable."""
    names = billable_names(catalog).distinct().withColumn(column, F.lit(True))
    flagged = events.join(names, on="event_name", how="left")
    return flagged.withColumn(column, F.coalesce(F.col(column), F.lit(False)))


def billable_events(
    messages: DataFrame,
    catalog: DataFrame | None,
    keep: tuple[str, ...] = ("message_id", "message_time"),
    columns: tuple[str, ...] = ("id", *KEY_COLUMNS, "timestamp_ms"),
    predicate: Column | None = None,
) -> DataFrame:
    """Billable events with a billable timestamp, one per message, with ``event_time``.

    Billable means named billable in the catalog; a ``predicate`` over the
    parsed event columns adds to that rule, or replaces it when ``catalog`` is
    None. Filters run before the copies are removed, so only billable rows and
    the named columns reach the ``message_id`` shuffle.
    """
    rows = parsed_rows(messages, keep)
    if catalog is not None:
        rows = billable_filter(rows, catalog)
    if predicate is not None:
        rows = rows.where(predicate)
    rows = with_event_time(rows).select(*keep, *columns, "event_time")
    return one_per_message(rows)


def in_range_events(
    messages: DataFrame,
    keep: tuple[str, ...] = ("message_id", "message_time"),
    columns: tuple[str, ...] = ("id", *KEY_COLUMNS, "user_name", "timestamp_ms"),
) -> DataFrame:
    """Parsed events of any name with a billable timestamp, one per message."""
    rows = with_event_time(parsed_rows(messages, keep)).select(*keep, *columns, "event_time")
    return one_per_message(rows)


def with_window(events: DataFrame, length_ms: int, time_ms: Column | None = None) -> DataFrame:
    """Add the epoch-aligned window (``window_start``, ``window_end``) of each event."""
    time_ms = F.col("timestamp_ms") if time_ms is None else time_ms
    start_ms = TC.window_start_ms(time_ms, length_ms)
    return events.withColumn("window_start", F.timestamp_millis(start_ms)).withColumn(
        "window_end", F.timestamp_millis(start_ms + F.lit(length_ms))
    )


def label_bill(grouped: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the cycle id and the key text to grouped windows; ``billing_cycle`` must be present."""
    cycle_id = B.cycle_id(TC.label(F.col("window_start"), zone), F.col("billing_cycle"))
    return grouped.withColumn("billing_cycle_id", cycle_id).withColumn(
        "entity_key",
        B.entity_key(F.col("billing_cycle_id"), F.col("subscription_id"), F.col("event_name"), F.col("workflow_name")),
    )


def finish_bill(grouped: DataFrame, settings: BillingSettings, zone: str = "UTC") -> DataFrame:
    """Label, key and price grouped windows; ``billing_cycle`` must be present."""
    priced = label_bill(grouped, zone).withColumn("cost", B.cost(F.col("event_count"), settings.unit_cost))
    columns = [c for c in BILL_COLUMNS if c in priced.columns]
    return priced.select(*columns)


def window_bill(
    events: DataFrame,
    settings: BillingSettings = DEFAULTS,
    with_ids: bool = True,
    cycle_rule: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Bill events per event-time window, subscription, event name and workflow.

    A window never spans two UTC months (months start at multiples of the
    window length), so the billing month is taken from the window after
    grouping instead of being computed for every event. ``cycle_rule`` maps an
    event's columns to its billing cycle text instead (it receives the event
    time); the cycle then becomes part of the grouping key.
    """
    windowed = with_window(events, settings.window_ms)
    aggs = [F.count(F.lit(1)).alias("event_count")]
    if with_ids:
        aggs.append(B.collected_ids("id").alias("ids"))
    if cycle_rule is None:
        grouped = windowed.groupBy("window_start", "window_end", *KEY_COLUMNS).agg(*aggs)
        grouped = grouped.withColumn("billing_cycle", TC.billing_cycle(F.col("window_start")))
    else:
        windowed = windowed.withColumn("billing_cycle", cycle_rule(F.col("event_time")))
        grouped = windowed.groupBy("window_start", "window_end", "billing_cycle", *KEY_COLUMNS).agg(*aggs)
    return finish_bill(grouped, settings)


def zoned_window_bill(events: DataFrame, zone: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Bill per epoch-aligned window with labels and billing months read in a zone.

    Zones with a sub-hour offset can split a window between two local months,
    so the month is part of the grouping key here.
    """
    windowed = with_window(events, settings.window_ms).withColumn(
        "billing_cycle", TC.billing_cycle(F.col("event_time"), zone)
    )
    grouped = windowed.groupBy("window_start", "window_end", "billing_cycle", *KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("event_count"), B.collected_ids("id").alias("ids")
    )
    return finish_bill(grouped, settings, zone)


def with_short_window(events: DataFrame, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Add the message-time window of each event; its billing month still comes from event time."""
    windowed = with_window(events, settings.short_window_ms, TC.millis(F.col("message_time")))
    return windowed.withColumn("billing_cycle", TC.billing_cycle(F.col("event_time")))


def short_window_bill(events: DataFrame, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Bill per message-time window; the billing month still comes from event time."""
    return short_bills(with_short_window(events, settings), settings)


def short_bills(windowed: DataFrame, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The bills of events that have their ``with_short_window`` columns."""
    grouped = windowed.groupBy("window_start", "window_end", "billing_cycle", *KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("event_count"), B.collected_ids("id").alias("ids")
    )
    return finish_bill(grouped, settings)


def month_bill(events: DataFrame, settings: BillingSettings = DEFAULTS, with_ids: bool = True) -> DataFrame:
    """Bill per UTC calendar month of event time, subscription, event name and workflow."""
    monthly = events.withColumn("month_start", TC.month_start(F.col("event_time")))
    aggs = [F.count(F.lit(1)).alias("event_count")]
    if with_ids:
        aggs.append(B.collected_ids("id").alias("ids"))
    grouped = monthly.groupBy("month_start", *KEY_COLUMNS).agg(*aggs)
    cycle = TC.billing_cycle(F.col("month_start"))
    out = grouped.withColumn("billing_cycle", cycle).withColumn(
        "billing_cycle_id", B.cycle_id(TC.label(F.col("month_start")), F.col("billing_cycle"))
    )
    out = out.withColumn("cost", B.cost(F.col("event_count"), settings.unit_cost))
    return out.select(*[c for c in MONTH_BILL_COLUMNS if c in out.columns])


def accepted(events: DataFrame, lateness_ms: int, metric: str | None = None) -> DataFrame:
    """Events whose message time is before their window's end plus the lateness.

    With ``metric``, the counts of accepted and too-late events are reported as
    an observed metric of that name (per micro-batch on a stream).
    """
    on_time = F.col("message_time") < TC.plus_ms(F.col("window_end"), lateness_ms)
    if metric is not None:
        events = events.observe(
            metric, F.count_if(on_time).alias("accepted"), F.count_if(~on_time).alias("dropped_late")
        )
    return events.where(on_time)


def too_late(events: DataFrame, lateness_ms: int) -> DataFrame:
    """Events that ``accepted`` leaves out, with how long after their window's end they came."""
    late = events.where(F.col("message_time") >= TC.plus_ms(F.col("window_end"), lateness_ms))
    lateness = (TC.millis(F.col("message_time")) - TC.millis(F.col("window_end"))).alias("lateness_ms")
    return late.select("message_id", "id", *KEY_COLUMNS, "event_time", "window_start", "message_time", lateness)


def accepted_window_bill(
    events: DataFrame,
    lateness_ms: int,
    settings: BillingSettings = DEFAULTS,
    with_ids: bool = True,
) -> DataFrame:
    """The 10-minute bill over events accepted within a lateness after window end."""
    return accepted_bills(with_window(events, settings.window_ms), lateness_ms, settings, with_ids)


def accepted_bills(
    windowed: DataFrame, lateness_ms: int, settings: BillingSettings = DEFAULTS, with_ids: bool = True
) -> DataFrame:
    """The bills of accepted events that have their ``with_window`` columns."""
    windowed = accepted(windowed, lateness_ms)
    aggs = [F.count(F.lit(1)).alias("event_count")]
    if with_ids:
        aggs.append(B.collected_ids("id").alias("ids"))
    grouped = windowed.groupBy("window_start", "window_end", *KEY_COLUMNS).agg(*aggs)
    grouped = grouped.withColumn("billing_cycle", TC.billing_cycle(F.col("window_start")))
    return finish_bill(grouped, settings)


def merge_records(stored: DataFrame, new: DataFrame, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Add stored ids to new records of the same key and reprice; other keys pass through.

    A full outer join on the key text. New ids come first, followed by the
    stored record's non-empty ids in stored order, repeats kept; the cost is
    the unit price times the merged number of ids.
    """
    s = stored.select(
        "entity_key",
        *[F.col(c).alias(f"s_{c}") for c in ("billing_cycle_id", *KEY_COLUMNS, "cost", "ids")],
    )
    n = new.select(
        "entity_key",
        *[F.col(c).alias(f"n_{c}") for c in ("billing_cycle_id", *KEY_COLUMNS, "ids")],
        F.lit(True).alias("_new"),
    )
    joined = n.join(s, on="entity_key", how="full_outer")
    stored_items = F.filter(F.split(F.coalesce(F.col("s_ids"), F.lit("")), ",", -1), lambda x: x != "")
    new_items = F.split(F.col("n_ids"), ",", -1)
    merged_items = F.concat(new_items, stored_items)
    is_new = F.col("_new").isNotNull()
    out_cols = [F.col("entity_key")]
    for c in ("billing_cycle_id", *KEY_COLUMNS):
        out_cols.append(F.when(is_new, F.col(f"n_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    out_cols.append(
        F.when(is_new, B.cost(F.size(merged_items), settings.unit_cost)).otherwise(F.col("s_cost")).alias("cost")
    )
    out_cols.append(F.when(is_new, F.array_join(merged_items, ",")).otherwise(F.col("s_ids")).alias("ids"))
    return joined.select(*out_cols)


def upsert_records(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Replace stored records by new ones under the same key text; keep the rest."""
    cols = ("billing_cycle_id", *KEY_COLUMNS, "cost", "ids")
    n = new.select("entity_key", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_new"))
    s = stored.select("entity_key", *[F.col(c).alias(f"s_{c}") for c in cols])
    joined = n.join(s, on="entity_key", how="full_outer")
    is_new = F.col("_new").isNotNull()
    return joined.select(
        "entity_key",
        *[F.when(is_new, F.col(f"n_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in cols],
    )
