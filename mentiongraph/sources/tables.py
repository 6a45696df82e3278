"""Parquet tables of a data folder: one ``<name>.parquet`` per table, read with fixed schemas.

Reading with an explicit schema skips inference and keeps raw text as text. Filters and
projections written later by the jobs are pushed into these scans by Catalyst.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

PUBMED = "pubmed"
CLINICAL_TRIALS = "clinical_trials"

# Feed tables and the publication type their rows carry.
ARTICLE_FEEDS = ("pubmed_csv", "pubmed_json")
TRIAL_FEEDS = ("clinical_trials",)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one table; fails at once (``PATH_NOT_FOUND``) when it is missing."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drugs", schemas.DRUGS)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_transactions", schemas.TRANSACTIONS)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_nomenclature", schemas.PRODUCTS)


def _read_existing(spark: SparkSession, data_dir: str, names, schema) -> list[DataFrame]:
    frames = []
    for name in names:
        try:
            df = read_table(spark, data_dir, name, schema)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                continue
            raise
        frames.append(df.withColumn("feed", F.lit(name)))
    return frames


def read_article_feeds(spark: SparkSession, data_dir: str, names=ARTICLE_FEEDS) -> DataFrame:
    """Both article feeds combined by column name, tagged with their table name in ``feed``.

    A missing feed is skipped; the job fails at once when none of them exists.
    """
    frames = _read_existing(spark, data_dir, names, schemas.ARTICLE_FEED)
    if not frames:
        raise FileNotFoundError(f"no article feed among {list(names)} in {data_dir}")
    return reduce(DataFrame.unionByName, frames)


def read_trial_feed(spark: SparkSession, data_dir: str, name: str = "clinical_trials") -> DataFrame:
    """The trial feed tagged with its table name in ``feed``; fails at once when missing."""
    return read_table(spark, data_dir, name, schemas.TRIAL_FEED).withColumn("feed", F.lit(name))


def read_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three raw feeds in one shape: feed, id, title, date, journal, ingested_at.

    The trial feed's ``scientific_title`` is exposed as ``title``; values stay raw.
    """
    articles = read_article_feeds(spark, data_dir)
    trials = read_trial_feed(spark, data_dir).withColumnRenamed("scientific_title", "title")
    cols = ["feed", "id", "title", "date", "journal", "ingested_at"]
    return articles.select(cols).unionByName(trials.select(cols))
