"""Column expressions that build billing records from grouped events."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from metercraft.config import DEFAULT_UNIT_COST

PRICE_TYPE = "decimal(18,4)"


def sorted_ids(ids: Column) -> Column:
    """Event ids of a group in code-point order, repeats kept, comma-joined."""
    return F.array_join(F.array_sort(ids), ",")


def collected_ids(id_column: str = "id") -> Column:
    """Aggregate: every id of the group, repeats kept, sorted and comma-joined."""
    return sorted_ids(F.collect_list(id_column))


def cost(event_count: Column, unit_cost: Decimal = DEFAULT_UNIT_COST) -> Column:
    """Unit price times number of events, as double."""
    return (event_count.cast("decimal(38,4)") * F.lit(unit_cost).cast(PRICE_TYPE)).cast("double")


def priced_cost(event_count: Column, unit_cost: Column) -> Column:
    """Exact decimal product of a price column and a count, given as double."""
    return (unit_cost.cast(PRICE_TYPE) * event_count.cast("decimal(20,0)")).cast("double")


def cycle_id(window_label: Column, cycle: Column) -> Column:
    """Billing cycle id: the window label followed directly by the month."""
    return F.concat(window_label, cycle)


def entity_key(cycle_id_col: Column, subscription: Column, event: Column, workflow: Column) -> Column:
    """Ledger key text: cycle id, subscription, event name and workflow joined by commas."""
    return F.concat_ws(",", cycle_id_col, subscription, event, workflow)
