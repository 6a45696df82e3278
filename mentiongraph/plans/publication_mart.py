"""One trustworthy table of publications: every study once, with the drugs that its title names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.linking import link_mentions
from ..sources import tables
from ..workspace import materialize, new_run_folder
from . import cleaning

RECORD = ["type", "id", "title", "date", "journal"]
STUDY = ["type", "title", "date"]


def studies(publications: DataFrame) -> DataFrame:
    """One row per study of the cleaned ``publications``, with the number of rows behind it in ``source_rows``.

    Equal rows are one record. Records of one type, title and date are one study if they do not contradict each
    other: at most one id and one journal among them, which the study takes. Otherwise, and without a readable
    title, each record is a study of its own.
    """
    records = materialize(publications.groupBy(*RECORD).agg(F.count("*").alias("source_rows")))
    titled = F.coalesce(F.regexp_like("title", F.lit(r"\S")), F.lit(False))
    agree = lambda c: F.coalesce(F.min(c) == F.max(c), F.lit(True))
    groups = records.where(titled).groupBy(*STUDY).agg(
        F.min("id").alias("id"), F.min("journal").alias("journal"), F.sum("source_rows").alias("source_rows"),
        (agree("id") & agree("journal")).alias("_one"),
    )
    groups = materialize(groups)
    apart = records.where(titled).join(groups.where(~F.col("_one")).select(*STUDY), STUDY, "left_semi")
    columns = [*RECORD, "source_rows"]
    return reduce(DataFrame.unionByName, (x.select(columns) for x in (groups.where("_one"), apart, records.where(~titled))))


def with_drugs(publications: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``publications`` with the distinct dictionary names that each title contains, in code point order."""
    titles = publications.select("title").where(F.col("title").isNotNull()).distinct()
    names = dictionary.select("drug").where(F.col("drug").isNotNull()).distinct()
    found = link_mentions(names, titles).groupBy("title").agg(F.array_sort(F.collect_set("drug")).alias("drugs"))
    return publications.join(found, "title", "left").withColumn("drugs", F.coalesce("drugs", F.array().cast("array<string>")))


# --- jobs over a data folder -------------------------------------------------------------


def read_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows of all four feeds, empty ids and journals read as null; fails at once if one is missing."""
    feeds = [tables.read_article_feeds(spark, data_dir, [name]) for name in (*tables.ARTICLE_FEEDS, "pubmed_update")]
    rows = [cleaning.clean_article_rows(feed) for feed in feeds] + [cleaning.clean_trial_rows(tables.read_trial_feed(spark, data_dir))]
    present = lambda c: F.when(F.col(c) != "", F.col(c))
    return reduce(DataFrame.unionByName, rows).withColumns({"id": present("id"), "journal": present("journal")})


def publication_mart_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all studies to ``out_dir/studies`` and return them; rows without a usable date go to ``out_dir/quarantine``.

    Earlier output of both is replaced.
    """
    dictionary = cleaning.load_clean_dictionary(spark, data_dir)
    rows = read_all_feeds(spark, data_dir)
    out_dir = out_dir or new_run_folder(spark, "publication_mart")
    rows.where("date is null").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    mart = with_drugs(studies(rows.where("date is not null")), dictionary)
    mart.select(*RECORD, "drugs", "source_rows").write.mode("overwrite").parquet(f"{out_dir}/studies")
    return spark.read.parquet(f"{out_dir}/studies")
