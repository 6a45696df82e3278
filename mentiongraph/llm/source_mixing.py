"""Mixing the documents of many sources to target weights, in Spark SQL alone.

Sources share the words of a mix by weight. A source with fewer words than its target is read several times:
first all of it, as often as it fits, then a random part of its documents, in which better documents are
likelier (sampling by Efraimidis and Spirakis). Each document draws an exponential key, divided by its quality
weight, and documents are taken by rising key until the target is reached. The last one is cut there.

Keys are dealt into bins of equal chance. Only the bin in which a source reaches its target needs its
documents sorted; all others are taken or left as a whole. Bins and their documents both grow with the square
root of a source, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import join_reference
from ..sources.tables import read_table
from ..workspace import materialize

SPACE = " \t\n\x0b\f\r"
#: Weights of the sources in the order of their names, over and over.
SHARES = (5, 2, 1)
#: Times that a source is read, at most.
MOST_EPOCHS = 3
#: Characters that prose has few of.
JUNK = "0123456789#*$%&|<>{}[]=_\\/^~@+"
#: A document's weight lies between 1 and this.
MOST_WEIGHT = 4.0


def word_count(text: Column) -> Column:
    """The stretches between ASCII white space; none in a null text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, "[ \t-\r]+", -1))).cast("long")


def quality_weight(text: Column) -> Column:
    """``MOST_WEIGHT`` for plain prose, down to 1 for texts with a fifth or more of ``JUNK``."""
    junk = 1 - F.try_divide(F.length(F.translate(text, JUNK, "")), F.length(text))
    return 1 + (MOST_WEIGHT - 1) * F.greatest(F.lit(0.0), 1 - 5 * F.coalesce(junk, F.lit(0.0)))


def source_targets(sources: DataFrame, shares: Sequence[float] = SHARES, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size) with the ``target`` of each.

    Sources in the order of their names, null last, have the weights ``shares``, over and over. Together the
    targets are as large as all sources. None is above ``most_epochs`` times its source; what that cuts off
    goes to the others by weight. There is one row per source, so one task can order them.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weighed = sources.withColumn("_weight", F.get(F.array(*map(F.lit, shares)), (number - 1) % len(shares)).cast("double"))
    weighed = weighed.withColumn("_most", most_epochs * F.col("source_size"))
    # as the level of water rises, vessels fill in this order; with those before it full, each row has a level for the rest
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.asc_nulls_last("source"))
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = lambda column, before_it: F.sum(column).over(everything) - F.coalesce(F.sum(before_it).over(before), F.lit(0))
    levels = weighed.withColumn("_level", left("source_size", "_most") / left("_weight", "_weight"))
    # the level is highest where the full ones end
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * F.max("_level").over(everything))
    return levels.withColumn("target", target).select(*sources.columns, "target")


def mix(documents: DataFrame, weight: Column | None = None, shares: Sequence[float] = SHARES,
        most_epochs: int = MOST_EPOCHS, seed: int = 13) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of each of ``documents`` (doc_id, source, text).

    ``size`` counts its words, ``source_size`` those of its source, ``target`` the words that the mix takes from
    the source, and ``taken`` those that it takes from the document, repeats included. ``weight`` is the quality
    weight, from 1 to ``MOST_WEIGHT``; by default it follows from the text. The choice depends on ``seed``, ids and
    texts alone. Null and empty texts have no words, null sources are one source, and repeated rows count each.
    """
    weight = quality_weight(F.col("text")) if weight is None else weight
    weight = F.greatest(F.lit(1.0), F.least(F.lit(MOST_WEIGHT), F.coalesce(weight, F.lit(1.0))))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    sized = materialize(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), (-F.ln(chance) / weight).alias("key")
    ))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("bins"))
    plan = source_targets(sources, shares, most_epochs).withColumnRenamed("source", "of")
    plan = plan.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    plan = materialize(plan.withColumn("part", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")))

    # keys below a bin's bound are as likely in each bin for the least weight, and at most MOST_WEIGHT times likelier for others
    rows = join_reference(sized, plan, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "bin", F.floor((1 - F.exp(-F.col("key"))) * F.col("bins"))
    )
    sums = rows.groupBy("of", "bin").agg(F.sum("size").alias("in_bin"), F.first("part").alias("part"))
    before = F.coalesce(F.sum("in_bin").over(Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = sums.withColumn("before", before).where("before < part and part <= before + in_bin")
    reached = reached.select(F.col("of").alias("ends_of"), F.col("bin").alias("last_bin"), (F.col("part") - F.col("before")).alias("rest"))
    rows = materialize(join_reference(rows, materialize(reached), F.col("of").eqNullSafe(F.col("ends_of")), "left"))

    last = F.coalesce(F.col("bin") == F.col("last_bin"), F.lit(False))
    by_key = Window.partitionBy("of").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.coalesce(F.sum("size").over(by_key), F.lit(0))
    whole = rows.where(~last).withColumn("once_more", F.when(F.col("bin") < F.col("last_bin"), F.col("size")).otherwise(0))
    cut = rows.where(last).withColumn("once_more", F.greatest(F.lit(0), F.least("size", left)))
    return whole.unionByName(cut).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("once_more")).cast("long").alias("taken")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from each document."""
    return mix(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
