"""Drug names that titles spell with one wrong letter.

Two spellings differ by one letter only if they are equal once a letter is taken out of either or both. So names
and title words are joined on what is left of them without each of their letters, and Levenshtein's distance
confirms the candidates. Each distinct spelling is looked up once, however many titles have it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_reference
from ..sources import tables
from ..workspace import materialize
from . import cleaning

WORDS = r"[\p{L}\p{Nd}]+"
#: One wrong letter makes ordinary words of shorter names.
LEAST_LENGTH = 5


def words_of(text: Column) -> Column:
    """The longest runs of letters and decimal digits."""
    return F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))


def _stretches(words: Column, size: int) -> Column:
    """Every ``size`` words in a row, joined by blanks."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    return F.coalesce(F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(size)), " ")), F.array().cast("array<string>"))


def _without_a_letter(text: Column) -> Column:
    """``text``, and what is left of it without each of its characters."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), cut))


def near_spellings(names: DataFrame, spellings: DataFrame) -> DataFrame:
    """(name, spelling) that differ by one character, of distinct ``names`` (name) and ``spellings`` (spelling)."""
    keyed = lambda df, column: df.select(column, F.explode(_without_a_letter(F.col(column))).alias("left"))
    pairs = join_reference(keyed(spellings, "spelling"), keyed(names, "name"), "left")
    return pairs.where(F.levenshtein("name", "spelling") == 1).select("name", "spelling").distinct()


def misspelled_mentions(dictionary: DataFrame, publications: DataFrame) -> DataFrame:
    """(drug, spelling, type, id, title) for each misspelled name in each row of ``publications`` (type, id, title).

    Both sides are cleaned. A spelling has as many words as the name. It is none if it is a name itself, or if the
    title has the right name as well, even inside a longer word.
    """
    reduced = F.array_join(words_of(F.col("drug")), " ")
    known = materialize(dictionary.select(reduced.alias("name")).where("name != ''").distinct())
    names = known.where(F.length("name") >= LEAST_LENGTH)
    shape = names.select(F.length("name").alias("length"), F.size(F.split("name", " ")).alias("words"))
    # names have few words, so there are few sizes
    sizes = sorted(r.words for r in shape.select("words").distinct().collect())
    if not sizes:
        return publications.select(F.lit("").alias("drug"), F.lit("").alias("spelling"), "type", "id", "title").limit(0)
    titled = publications.where(F.col("title").isNotNull()).select("type", "id", "title", words_of(F.col("title")).alias("_words"))
    stretches = F.array_distinct(F.concat(*(_stretches(F.col("_words"), size) for size in sizes)))
    longest = shape.agg(F.max("length")).first()[0]
    spelled = titled.withColumn("spelling", F.explode(stretches)).where(F.length("spelling").between(LEAST_LENGTH - 1, longest + 1))
    spellings = spelled.select("spelling").distinct().join(known.withColumnRenamed("name", "spelling"), "spelling", "left_anti")
    near = near_spellings(names, spellings).where(F.size(F.split("name", " ")) == F.size(F.split("spelling", " ")))
    found = join_reference(spelled, materialize(near), "spelling")
    found = found.where(~F.array_join("_words", " ").contains(F.col("name")))
    return found.select(F.col("name").alias("drug"), "spelling", "type", "id", "title")


def publications_with_raw_ids(spark: SparkSession, data_dir: str, article_feeds=tables.ARTICLE_FEEDS) -> DataFrame:
    """Cleaned publications of all feeds whose ids are as the feeds have them."""
    articles = cleaning.clean_article_rows(tables.read_article_feeds(spark, data_dir, article_feeds))
    return articles.unionByName(cleaning.clean_trial_rows(tables.read_trial_feed(spark, data_dir)))


def misspelled_drug_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return misspelled_mentions(cleaning.load_clean_dictionary(spark, data_dir), publications_with_raw_ids(spark, data_dir))
