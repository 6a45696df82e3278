"""Articles that follow trials on the same drug in the same journal, while both feeds stream in.

A pair of rows for each article and trial would grow with the square of a busy journal. Instead, trials are
counted up to a point in time: what an article follows is the count before it, less the count before the start of
its horizon. Counts run within a day and over whole days apart, so no task holds more than a day of one journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..operators.linking import link_mentions
from ..plans import cleaning
from ..sources.tables import CLINICAL_TRIALS, PUBMED, TRIAL_FEEDS
from ..workspace import materialize
from .common import feed_stream, previous_state, read_batches, run_to_end, write_batch

HORIZON_DAYS = 90
_KEYS = ["drug", "journal"]
TRIAL_STATE = StructType([
    StructField("drug", StringType()), StructField("journal", StringType()), StructField("at", TimestampType()),
    StructField("trials", LongType()), StructField("id", StringType()),
])
FOLLOW_UP = StructType([
    StructField("drug", StringType()), StructField("journal", StringType()), StructField("article_id", StringType()),
    StructField("article_at", TimestampType()), StructField("trials", LongType()),
    StructField("last_trial_at", TimestampType()), StructField("last_trial_id", StringType()),
])


def trials_by_time(trials: DataFrame) -> DataFrame:
    """``trials`` (drug, journal, at, trials, id) summed by time, with the smallest id of each."""
    return trials.groupBy(*_KEYS, "at").agg(F.sum("trials").alias("trials"), F.min("id").alias("id"))


def _known_before(trials: DataFrame, times: DataFrame) -> DataFrame:
    """``times`` (drug, journal, at) with ``n``, the trials before each, and ``last``, the latest of them."""
    none = F.lit(None).cast("struct<at: timestamp, id: string>")
    events = trials.select(*_KEYS, "at", F.lit(1).alias("is_trial"), "trials", F.struct("at", "id").alias("trial"))
    events = events.unionByName(times.distinct().select(*_KEYS, "at", F.lit(0).alias("is_trial"), F.lit(0).alias("trials"), none.alias("trial")))
    events = events.withColumn("day", F.floor(F.unix_micros("at") / 86_400_000_000))
    days = events.groupBy(*_KEYS, "day").agg(F.sum("trials").alias("trials"), F.max("trial").alias("trial"))
    earlier = Window.partitionBy(*_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*_KEYS, "day", F.sum("trials").over(earlier).alias("days_n"), F.max("trial").over(earlier).alias("days_last"))
    # a time comes before the trials of the same moment
    within = Window.partitionBy(*_KEYS, "day").orderBy("at", "is_trial").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumns({"day_n": F.sum("trials").over(within), "day_last": F.max("trial").over(within)}).where("is_trial = 0")
    return counted.join(days, [*_KEYS, "day"]).select(
        *_KEYS, "at", (F.col("day_n") + F.coalesce("days_n", F.lit(0))).alias("n"), F.coalesce("day_last", "days_last").alias("last")
    )


def follow_ups(trials: DataFrame, articles: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Rows of ``articles`` (drug, journal, article_id, article_at) after ``trials_by_time``, as ``FOLLOW_UP``.

    A trial counts if it arrived before the article, by ``horizon_days`` times 24 hours at most.
    """
    start = F.timestamp_micros(F.unix_micros("article_at") - horizon_days * 86_400_000_000)
    articles = articles.withColumn("start", start)
    times = articles.select(*_KEYS, F.explode(F.array("article_at", "start")).alias("at"))
    known = materialize(_known_before(trials, times))
    at = lambda name, n: known.select(*_KEYS, F.col("at").alias(name), F.col("n").alias(n), F.col("last").alias(f"{n}_last"))
    found = articles.join(at("article_at", "upto"), [*_KEYS, "article_at"]).join(at("start", "gone"), [*_KEYS, "start"])
    return found.where("upto > gone").select(
        *_KEYS, "article_id", "article_at", (F.col("upto") - F.col("gone")).alias("trials"),
        F.col("upto_last.at").alias("last_trial_at"), F.col("upto_last.id").alias("last_trial_id"),
    )


def _mentions(names: DataFrame, batch: DataFrame) -> DataFrame:
    """(drug, journal, type, id, ingested_at): each name once for each row of ``batch`` that has it, where the journal is known."""
    is_trial = F.col("feed").isin(*TRIAL_FEEDS)
    rows = cleaning.clean_article_rows(batch.where(~is_trial), ["ingested_at"]).unionByName(
        cleaning.clean_trial_rows(batch.where(is_trial), ["ingested_at"])
    )
    return link_mentions(names, rows.where("journal != ''")).select("drug", "journal", "type", "id", "ingested_at")


def trial_article_stream(spark: SparkSession, landing_dir: str, dictionary: DataFrame, out_dir: str,
                         horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Append each article that follows trials to ``out_dir``, exactly once; returns all rows written so far.

    Rows land in the order of their arrival. Trials are remembered for as long as a later article can follow them.
    A batch that is repeated after a stop replaces what its first try wrote.
    """
    found_dir, state_dir = f"{out_dir}/follow_ups", f"{out_dir}/trials"
    names = dictionary.where(F.col("drug").isNotNull()).select("drug").distinct()

    def each(batch: DataFrame, batch_id: int) -> None:
        linked = materialize(_mentions(names, batch))
        new = linked.where(F.col("type") == CLINICAL_TRIALS).select(*_KEYS, F.col("ingested_at").alias("at"), F.lit(1).cast("long").alias("trials"), "id")
        before = previous_state(spark, state_dir, batch_id, TRIAL_STATE)
        trials = materialize(trials_by_time(before.select(*TRIAL_STATE.names).unionByName(new)))
        articles = linked.where(F.col("type") == PUBMED).select(*_KEYS, F.col("id").alias("article_id"), F.col("ingested_at").alias("article_at"))
        write_batch(follow_ups(trials, articles, horizon_days), found_dir, batch_id)
        newest = F.coalesce(F.lit(batch.agg(F.max("ingested_at")).first()[0]), F.col("at"))
        write_batch(trials.where(F.col("at") >= newest - F.expr(f"INTERVAL {24 * horizon_days} HOURS")), state_dir, batch_id)

    run_to_end(feed_stream(spark, landing_dir).writeStream.foreachBatch(each), f"{out_dir}/_checkpoint")
    return read_batches(spark, found_dir, FOLLOW_UP)
