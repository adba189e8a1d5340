"""Prices with a validity: which negotiated price an event has at its own time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metercraft.operators.billing import KEY_COLUMNS


def with_period_prices(events: DataFrame, periods: DataFrame, prices: dict[str, Column]) -> DataFrame:
    """Add one price column per entry of ``prices``, null where no price row applies.

    A price row applies if its key fields equal the event's and it is valid at
    the event time. Of those that also meet the entry's condition (over the
    event's columns and ``entered_at``) the one entered last counts, then the
    greatest ``period_id``. ``events`` has one row per ``message_id``; the join
    is on the key, so a busy key's events can be split over tasks.
    """
    rows = periods.where(F.col("unit_cost").isNotNull()).select(
        *[F.col(c).alias(f"period_{c}") for c in KEY_COLUMNS],
        "unit_cost", "valid_from", "valid_to", "entered_at", "period_id",
    )
    same_key = [F.col(c) == F.col(f"period_{c}") for c in KEY_COLUMNS]
    valid = (F.col("valid_from") <= F.col("event_time")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("event_time"))
    )
    matched = events.join(rows, on=[*same_key, valid], how="left")
    entered = F.struct("entered_at", "period_id")
    return matched.groupBy(*events.columns).agg(
        *[F.max_by("unit_cost", F.when(condition, entered)).alias(name) for name, condition in prices.items()]
    )


def price_list(periods: DataFrame) -> DataFrame:
    """Which price holds from when to when: one row per key and stretch at one price, none overlapping.

    At each instant, of the price rows valid then, the one entered last counts,
    then the greatest ``period_id``. Rows without a price or with a null key field
    say nothing, nor do periods that end before they begin.

    The instants at which anything can change are numbered per key. A period is
    cut into aligned blocks of these (two per power of two at most), each block
    keeps its best price row, and each instant looks at the blocks around it. So n
    periods of one key take n log n rows that any task can work on, and periods are
    never compared in pairs.
    """
    usable = periods.dropna(subset=["unit_cost", *KEY_COLUMNS]).where("valid_to IS NULL OR valid_to > valid_from")
    entry = F.struct("entered_at", "period_id", "unit_cost").alias("entry")
    edges = usable.select(*KEY_COLUMNS, entry, "valid_from", "valid_to", F.explode(F.array("valid_from", "valid_to")).alias("edge"))
    # An open end has a place behind all others.
    place = F.dense_rank().over(Window.partitionBy(*KEY_COLUMNS).orderBy(F.asc_nulls_last("edge")))
    placed = edges.withColumn("place", place)

    spans = placed.groupBy(*KEY_COLUMNS, "entry", "valid_from", "valid_to").agg(
        F.min("place").alias("first"), F.max("place").alias("stop")
    )
    levels = spans.withColumn("level", F.explode(F.expr("sequence(0, length(bin(stop - first)) - 1)")))
    inner = levels.select(
        *KEY_COLUMNS,
        "level",
        "entry",
        F.expr("shiftright(first + shiftleft(1, level) - 1, level)").alias("low"),
        F.expr("shiftright(stop, level)").alias("high"),
    ).where("low < high")
    # A block at either end stays as it is if the larger one around it would reach beyond the span.
    ends = F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1))
    blocks = inner.select(*KEY_COLUMNS, "level", "entry", F.explode(F.array_compact(ends)).alias("block"))
    best = blocks.groupBy(*KEY_COLUMNS, "level", "block").agg(F.max("entry").alias("entry"))

    instants = placed.where("edge IS NOT NULL").select(*KEY_COLUMNS, "place", "edge").distinct()
    instants = instants.withColumn("places", F.max("place").over(Window.partitionBy(*KEY_COLUMNS)) + 1)
    around = instants.withColumn("level", F.explode(F.expr("sequence(0, length(bin(places)) - 1)")))
    around = around.withColumn("block", F.expr("shiftright(place, level)"))
    found = around.join(best, [*KEY_COLUMNS, "level", "block"], "left")
    priced = found.groupBy(*KEY_COLUMNS, "edge").agg(F.max("entry")["unit_cost"].alias("unit_cost"))

    in_time = Window.partitionBy(*KEY_COLUMNS).orderBy("edge")
    changes = priced.withColumn("before", F.lag("unit_cost").over(in_time)).where(~F.col("unit_cost").eqNullSafe(F.col("before")))
    stretches = changes.select(
        *KEY_COLUMNS, F.col("edge").alias("valid_from"), F.lead("edge").over(in_time).alias("valid_to"), "unit_cost"
    )
    return stretches.where("unit_cost IS NOT NULL")


def with_listed_price(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price``, what ``price_list`` says for the event time, null where it says nothing.

    An event meets at most one row of the list, so events stay as many as they are.
    """
    rows = prices.select(
        *[F.col(c).alias(f"listed_{c}") for c in KEY_COLUMNS], "valid_from", "valid_to", F.col("unit_cost").alias("price")
    )
    same_key = [F.col(c) == F.col(f"listed_{c}") for c in KEY_COLUMNS]
    valid = (F.col("valid_from") <= F.col("event_time")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("event_time"))
    )
    return events.join(rows, [*same_key, valid], "left").select(*events.columns, "price")
