"""Readers for the metering input tables, each with a declared schema.

Schemas are declared, never inferred, so a job fails at planning time when a
table changes shape instead of billing from a misread column. Column pruning
and filter pushdown reach the Parquet scan because every reader is a plain
``spark.read`` with a projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("message_time", T.TimestampType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("billable", T.BooleanType()),
    ]
)

SUBSCRIPTION_SCHEMA = T.StructType(
    [
        T.StructField("subscription_id", T.StringType()),
        T.StructField("tenant_name", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
    ]
)

RATE_SCHEMA = T.StructType(
    [
        T.StructField("rate_id", T.LongType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("workflow_name", T.StringType()),
        T.StructField("unit_cost", T.DecimalType(18, 4)),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entity_key", T.StringType()),
        T.StructField("billing_cycle_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("workflow_name", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("ids", T.StringType()),
    ]
)

PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("workflow_name", T.StringType()),
        T.StructField("unit_cost", T.DecimalType(18, 4)),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "usage_lines": MESSAGE_SCHEMA,
    "event_catalog": CATALOG_SCHEMA,
    "subscriptions": SUBSCRIPTION_SCHEMA,
    "rate_cards": RATE_SCHEMA,
    "ledger_entities": LEDGER_SCHEMA,
    "ledger_rerun": LEDGER_SCHEMA,
    "rate_periods": PERIOD_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table below a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The metering tables below one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def messages(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "usage_lines")

    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "event_catalog")

    def subscriptions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "subscriptions")

    def rate_cards(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "rate_cards")

    def stored_ledger(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ledger_entities")

    def rerun_ledger(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ledger_rerun")

    def rate_periods(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "rate_periods")
