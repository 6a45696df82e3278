"""Words of publication titles that look like drug names but are missing from the dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables
from ..workspace import materialize
from .publication_mart import read_all_feeds

#: Length of the pieces that words are compared by, their beginning and end included.
PIECE = 3


def words_of(text: str) -> Column:
    """The distinct words of a text; a word is a longest run of letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1)))


def _pieces(word: str, titles: str) -> Column:
    """The pieces of a word and, as one more, the order of magnitude of its number of titles."""
    marked = F.concat(F.lit("<"), F.col(word), F.lit(">"))
    letters = F.regexp_extract_all(marked, F.lit(f"(?=(.{{{PIECE}}}))"), F.lit(1))
    return F.array_distinct(F.array_append(letters, F.floor(F.log2(titles)).cast("string")))


def unknown_words(titles: DataFrame, names: DataFrame) -> DataFrame:
    """(word, titles, score) for each word of ``titles`` that is in no name of ``names``.

    Drug names share stems and endings, and each is in few titles. A piece of a word speaks for a drug name as far as
    it is more frequent in known names than in the other unknown words. A word's pieces are summed, divided by the
    root of their number and drawn to 0 to 1. A word is no witness against itself, so that a missing name that is
    the only one of its kind is not held back.
    """
    known = names.select(F.explode(words_of("name")).alias("word")).distinct().withColumn("known", F.lit(True))
    found = titles.select(F.explode(words_of("title")).alias("word")).groupBy("word").agg(F.count("*").alias("titles"))
    words = materialize(found.join(known, "word", "full").select("word", "titles", F.col("known").isNotNull().alias("known")))
    size = words.agg(F.count_if("known").alias("known"), F.count_if(~F.col("known")).alias("unknown")).first()

    pieces = words.select("*", F.explode(F.array_compact(_pieces("word", "titles"))).alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count_if("known").alias("named"), F.count_if(~F.col("known")).alias("others"))
    share = lambda count, size: (count + 0.5) / (size + 1.0)
    evidence = F.ln(share(F.col("named"), size["known"]) / share(F.col("others") - 1, size["unknown"]))
    weighed = counts.where("others > 0").select("piece", evidence.alias("evidence"))
    total = F.sum("evidence") / F.sqrt(F.count("*"))
    scored = pieces.where(~F.col("known")).join(weighed, "piece").groupBy("word", "titles").agg(total.alias("evidence"))
    return scored.select("word", "titles", (1 / (1 + F.exp(-F.col("evidence")))).alias("score"))


# --- jobs over a data folder -------------------------------------------------------------


def drug_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unknown words of all feeds' titles; names and synonyms of the dictionary are known."""
    names = tables.read_drugs(spark, data_dir).select(F.col("drug").alias("name"))
    synonyms = tables.read_table(spark, data_dir, "drug_synonyms").select(F.col("synonym").alias("name"))
    return unknown_words(read_all_feeds(spark, data_dir), names.unionByName(synonyms))
