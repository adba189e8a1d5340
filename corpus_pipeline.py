"""Turn raw documents into packed training sequences.

Toxic documents go, one document of each group of near duplicates stays,
passages that earlier documents have are cut out, documents that hold benchmark
items go, and the rest is packed. Every stage is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metercraft.llm import decontaminate, packing, repeated_text, simhash, toxicity
from metercraft.llm.store import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are not toxic. Null and empty texts stay; rows with one text stay or go together."""
    return toxicity.without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group. Rows with one doc_id stay or go together."""
    groups = simhash.near_duplicate_groups(docs, simhash.SHINGLE_WORDS, simhash.MOST_BITS)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what earlier documents have, and bring ``n_chars`` up to date if there is such a column.

    Documents of which nothing is left but white space go.
    """
    cut = repeated_text.remove_repeats(docs)
    left = cut.where(F.col("removed").isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item. Null and empty texts hold none."""
    return decontaminate.without_benchmark(docs, table(spark, sf_dir, "benchmark")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence. A null or empty text is its end token alone."""
    return packing.pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that are left."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
