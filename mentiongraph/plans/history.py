"""The edge list with its past: every edge with the first day it was in force and the day it ceased to be.

An edge is in force while its dictionary entry is in the dictionary and its publication has arrived. The store
only gains files. Each update covers the days since the last one: it adds the edges that came into force and
a short list of the entries that left the dictionary, which readers turn into the end of their edges. The
record of an update is written last and makes it count, so a stopped update is invisible and is done again in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.joins import join_reference
from ..operators.linking import link_mentions
from ..workspace import materialize
from . import graph
from .maintenance import read_parquet_or_none

ENTRY = ["atccode", "drug"]
EMPTY_HISTORY = (
    "source_id string, source_name string, destination_id string, date date, "
    "journal string, title string, edge_type string, valid_from date, valid_to date"
)


def advance(spark: SparkSession, store: str, until: dt.date, dictionary: DataFrame, publications: DataFrame) -> bool:
    """Bring ``store`` from its last day up to the day before ``until``; False if it is there already.

    ``dictionary`` holds the cleaned entries in force on all of these days, ``publications`` the cleaned
    publications with the day of arrival in ``arrived``; those without one are never in force. New entries are
    linked to all publications so far, lasting ones only to new arrivals. Copies of an entry are numbered, so
    that one of them can leave.
    """
    number, start = _last_update(spark, store)
    if start is not None and until <= start:
        return False
    entries = dictionary.groupBy(*ENTRY).agg(F.count("*").alias("copies")).withColumn("before", F.lit(0))
    if number:
        last = spark.read.parquet(f"{store}/dictionary/update={number}")
        entries = entries.unionByName(last.select(*ENTRY, F.lit(0).alias("copies"), F.col("copies").alias("before")))
    entries = materialize(entries.groupBy(*ENTRY).agg(F.sum("copies").alias("copies"), F.sum("before").alias("before")))

    arrived = publications.where(F.col("arrived") < F.lit(until))
    since = F.lit(start).cast("date")
    edges = _link(_copies(entries, F.col("before"), F.col("copies")), arrived, F.greatest("arrived", since))
    if number:
        lasting = _copies(entries, F.lit(0), F.least("before", "copies"))
        edges = edges.unionByName(_link(lasting, arrived.where(F.col("arrived") >= since), F.col("arrived")))
    write = lambda rows, part: rows.write.mode("overwrite").parquet(f"{store}/{part}/update={number + 1}")
    write(edges, "edges")
    write(_copies(entries, F.col("copies"), F.col("before")).withColumn("day", since), "ended")
    write(entries.where("copies > 0").select(*ENTRY, "copies"), "dictionary")
    write(spark.range(1, numPartitions=1).select(F.lit(until).alias("until")), "updates")
    return True


def _last_update(spark: SparkSession, store: str) -> tuple[int, dt.date | None]:
    """The number of the last complete update, and the first day that it does not cover."""
    updates = read_parquet_or_none(spark, f"{store}/updates")
    last = None if updates is None else updates.orderBy(F.desc("update")).first()
    return (last["update"], last["until"]) if last else (0, None)


def _copies(entries: DataFrame, after, last) -> DataFrame:
    """One row for each copy of an entry that is numbered above ``after`` and up to ``last``."""
    numbers = F.sequence(after.cast("long") + 1, last.cast("long"))
    return entries.where(last > after).select(*ENTRY, F.explode(numbers).alias("copy"))


def _link(entries: DataFrame, publications: DataFrame, valid_from) -> DataFrame:
    return graph.mentions_to_edges(link_mentions(entries, publications), ["copy", valid_from.alias("valid_from")])


def edge_history(spark: SparkSession, store: str) -> DataFrame:
    """Every edge ever in force, from ``valid_from`` up to the day before ``valid_to`` (null: still in force)."""
    number, _ = _last_update(spark, store)
    if not number:
        return spark.createDataFrame([], EMPTY_HISTORY)
    edges = spark.read.parquet(f"{store}/edges").where(F.col("update") <= number)
    ended = spark.read.parquet(f"{store}/ended").where(F.col("update") <= number)
    # at most one end for each update
    ends = ended.groupBy(*ENTRY, "copy").agg(F.array_sort(F.collect_list(F.struct("update", "day"))).alias("ends"))
    ends = ends.withColumnRenamed("copy", "_copy")
    same = F.col("source_id").eqNullSafe(F.col("atccode")) & (F.col("source_name") == F.col("drug")) & (F.col("copy") == F.col("_copy"))
    first_end = F.get(F.filter("ends", lambda end: end["update"] > F.col("update")), F.lit(0))["day"]
    return join_reference(edges, ends, same, "left").select(*schemas.EDGE.fieldNames(), "valid_from", first_end.alias("valid_to"))


def edges_as_of(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """The edge list as it stood on ``day``."""
    in_force = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return edge_history(spark, store).where(in_force).select(*schemas.EDGE.fieldNames())
