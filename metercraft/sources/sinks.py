"""Output tables: column specs, the row mapping, and append writers.

An output table is declared once as an ordered list of (column name, Spark
type, column expression). The mapping is a single ``select``, so the typed
row is built inside the same stage as the rest of the job, and the declared
order is the written order. Tables are Parquet folders named by a prefix and
a suffix, created on first write and appended to afterwards.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metercraft.functions import timecols as TC


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    value: Column


def map_columns(df: DataFrame, spec: list[ColumnSpec]) -> DataFrame:
    """Build output rows from an ordered spec of name, type and expression."""
    return df.select(*[c.value.cast(c.type).alias(c.name) for c in spec])


def schema_ddl(spec: list[ColumnSpec]) -> str:
    """The declared schema of a spec as a DDL string."""
    return ", ".join(f"{c.name} {c.type}" for c in spec)


def table_location(root: str, prefix: str, suffix: str) -> str:
    """Folder of the table ``<prefix>_<suffix>`` below an output root."""
    return os.path.join(root, f"{prefix}_{suffix}")


def append_table(df: DataFrame, root: str, prefix: str, suffix: str) -> str:
    """Append rows to ``<prefix>_<suffix>``, creating it when missing; returns its folder."""
    path = table_location(root, prefix, suffix)
    df.write.mode("append").parquet(path)
    return path


def archive_spec() -> list[ColumnSpec]:
    """Event archive layout: the seven fields as text, timestamp in plain decimal."""
    return [
        ColumnSpec("Id", "string", F.col("id")),
        ColumnSpec("EventName", "string", F.col("event_name")),
        ColumnSpec("WorkflowName", "string", F.col("workflow_name")),
        ColumnSpec("UserName", "string", F.col("user_name")),
        ColumnSpec("SubscriptionId", "string", F.col("subscription_id")),
        ColumnSpec("CorrelationId", "string", F.col("correlation_id")),
        ColumnSpec("Timestamp", "string", F.col("timestamp_ms").cast("string")),
    ]


def billing_record_spec() -> list[ColumnSpec]:
    """Billing-record export layout: key fields, cost and ids, no window or cycle."""
    return [
        ColumnSpec("SubscriptionId", "string", F.col("subscription_id")),
        ColumnSpec("EventName", "string", F.col("event_name")),
        ColumnSpec("WorkflowName", "string", F.col("workflow_name")),
        ColumnSpec("Cost", "double", F.col("cost")),
        ColumnSpec("Ids", "string", F.col("ids")),
    ]


def invoice_spec() -> list[ColumnSpec]:
    """Invoice export layout: the billing-record columns, the window start label and the revision."""
    return billing_record_spec() + [
        ColumnSpec("WindowStart", "string", TC.label(F.col("window_start"))),
        ColumnSpec("Revision", "bigint", F.col("revision")),
    ]


def archive_rows(events: DataFrame) -> DataFrame:
    return map_columns(events, archive_spec())


def billing_record_rows(bills: DataFrame) -> DataFrame:
    return map_columns(bills, billing_record_spec())


def invoice_rows(revisions: DataFrame) -> DataFrame:
    return map_columns(revisions, invoice_spec())


ARCHIVE = "MeteredEvent"
BILLING_RECORD = "BillingRecord"
INVOICE = "Invoice"
