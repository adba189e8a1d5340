"""Reading the text tables, and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metercraft.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame``, computed once and reread from a new folder below the shared checkpoint folder."""
    spark = frame.sparkSession
    folder = new_work_dir(spark, purpose)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
