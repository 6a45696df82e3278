"""A stored index of all publication titles, and the titles that hold a phrase's words closest together.

The index lists for each word the titles that have it, and where. Lists are cut into blocks of titles, so that
the list of a common word is many rows of bounded size. Rows lie in the order of their words: a search reads only
the parts of the files that hold its own words. Titles are numbered in their alphabetical order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import ARTICLE_FEEDS
from ..workspace import new_run_folder
from .spelling import publications_with_raw_ids, words_of

PHRASES = ("pain in children", "acute renal injury", "cardiac risk", "naïve patients")
BEST = 10
#: Titles in a block of the index are those whose numbers differ in this many bits at most.
BLOCK_BITS = 13


def build_index(publications: DataFrame, folder: str) -> None:
    """Write the distinct titles of cleaned ``publications`` to ``folder``, and the places of their words."""
    spark = publications.sparkSession
    titles = publications.where(F.col("title").isNotNull()).groupBy("title").agg(F.count("*").alias("publications"))
    titles = titles.orderBy("title").withColumn("title_id", F.monotonically_increasing_id())
    titles.write.mode("overwrite").parquet(f"{folder}/titles")

    words = spark.read.parquet(f"{folder}/titles").select("title_id", words_of(F.lower("title")).alias("words"))
    placed = words.select("title_id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
    lists = placed.groupBy("word", "title_id", "n_words").agg(F.sort_array(F.collect_list("at")).alias("places"))
    blocks = lists.groupBy("word", F.shiftright("title_id", BLOCK_BITS).alias("block")).agg(
        F.collect_list(F.struct("title_id", "n_words", "places")).alias("titles")
    )
    blocks.repartitionByRange("word", "block").sortWithinPartitions("word", "block").write.mode("overwrite").parquet(f"{folder}/words")


def _from(places: Column, at: Column) -> Column:
    """The first of ``places`` that is not before ``at``."""
    return F.array_min(F.filter(places, lambda p: p >= at))


def _span(lists: Column) -> Column:
    """The words in the shortest stretch with a place of each of ``lists``."""
    whole = lambda at: F.forall(lists, lambda places: F.array_max(places) >= at)
    length = lambda at: F.array_max(F.transform(lists, lambda places: _from(places, at))) - at + 1
    return F.array_min(F.transform(F.flatten(lists), lambda at: F.when(whole(at), length(at))))


def _in_order(lists: Column, span: Column) -> Column:
    """Whether a stretch of ``span`` words has a place of each of ``lists`` one after the other."""
    others = F.slice(lists, F.lit(2), F.size(lists))
    last = lambda at: F.aggregate(others, at, lambda end, places: _from(places, end + 1))
    return F.exists(F.get(lists, F.lit(0)), lambda at: F.coalesce(last(at) - at + 1 == span, F.lit(False)))


def search(spark: SparkSession, folder: str, phrases: Sequence[str] = PHRASES, best: int = BEST) -> DataFrame:
    """(phrase, rank, title, span, in_order, publications): the ``best`` titles for each of ``phrases`` in an index.

    A title must have every word of the phrase. Best are those with the words closest together (``span`` words from
    the first to the last), then in the phrase's order, then short ones, then by the alphabet.
    """
    numbered = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    wanted = numbered.select("phrase", words_of(F.lower("phrase")).alias("words"))
    wanted = wanted.select("phrase", F.size("words").alias("needed"), F.posexplode("words").alias("place", "word"))
    words = [r.word for r in wanted.select("word").distinct().collect()]
    # phrases come from a person, so their words are few
    lists = spark.read.parquet(f"{folder}/words").where(F.col("word").isin(words)).join(F.broadcast(wanted), "word")
    entries = lists.select("phrase", "needed", "place", F.explode("titles").alias("t"))
    hits = entries.groupBy("phrase", "needed", "t.title_id", "t.n_words").agg(
        F.sort_array(F.collect_list(F.struct("place", "t.places"))).alias("found")
    ).where(F.size("found") == F.col("needed"))
    lists = F.col("found.places")
    hits = hits.withColumn("span", _span(lists)).withColumn("in_order", _in_order(lists, F.col("span")))
    order = Window.partitionBy("phrase").orderBy("span", F.desc("in_order"), "n_words", "title_id")
    top = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    titles = spark.read.parquet(f"{folder}/titles")
    return titles.join(F.broadcast(top), "title_id").select("phrase", "rank", "title", "span", "in_order", "publications")


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the titles of all feeds, and answer the usual phrases from the index."""
    folder = new_run_folder(spark, "title_search")
    build_index(publications_with_raw_ids(spark, data_dir, (*ARTICLE_FEEDS, "pubmed_update")), folder)
    return search(spark, folder)
