"""From raw documents to packed training sequences.

``run(spark, data_dir)`` drops unreadable and toxic documents, keeps one of each group of near copies, masks
personal data and packs what is left. Each stage writes its result to the shared folder of the session, and
the next one reads it from there, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentiongraph.llm import near_duplicates, packing, personal_data, quality_rules, toxicity
from mentiongraph.sources.tables import read_table
from mentiongraph.workspace import new_run_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the learned quality rules keep."""
    return quality_rules.keep_good(spark, docs, sf_dir)


def toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the classifier does not take as toxic."""
    return toxicity.drop_toxic(spark, docs, sf_dir)


def dedupe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and their new lengths."""
    masked = docs.withColumn("text", personal_data.mask(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in sequences of 2,048 ids."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxic),
    ("near duplicates", dedupe),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packing."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
