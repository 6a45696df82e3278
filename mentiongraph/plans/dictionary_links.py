"""Mentions seen through the dictionary: by synonym as well as by name, and by therapeutic group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.linking import link_mentions
from ..sources import tables
from . import cleaning, graph
from .mentions import MENTION_EDGES_SQL

#: Characters of a classification code that name its group, by level.
GROUP_LENGTHS = (1, 3, 4, 5)
CODE_PATTERN = "^[A-Z][0-9]{2}[A-Z]{2}$"


def synonym_edges(dictionary: DataFrame, synonyms: DataFrame, publications: DataFrame) -> DataFrame:
    """One edge per dictionary row and publication row whose title contains the drug's name or a synonym.

    ``by_name`` tells whether the name itself is there, ``synonyms`` which others are. Names and synonyms are
    linked together to the distinct titles, then each title's finds go to all its publications.
    """
    rows = dictionary.groupBy("atccode", "drug").agg(F.count("*").alias("_copies"))
    others = synonyms.where(F.regexp_like("synonym", F.lit(r"\S"))).select("atccode", F.lower("synonym").alias("_term")).distinct()
    terms = rows.where(F.col("drug").isNotNull()).withColumns({"_term": F.col("drug"), "_named": F.lit(True)})
    terms = terms.unionByName(rows.join(others, "atccode").withColumn("_named", F.lit(False)))
    titles = publications.select("title").where(F.col("title").isNotNull()).distinct()
    found = link_mentions(terms, titles, name_col="_term").groupBy("atccode", "drug", "title").agg(
        F.bool_or("_named").alias("by_name"),
        F.array_sort(F.collect_set(F.when(~F.col("_named"), F.col("_term")))).alias("synonyms"),
        F.max("_copies").alias("_copies"),
    )
    repeated = found.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    return graph.mentions_to_edges(repeated.join(publications, "title"), ["by_name", "synonyms"])


def group_mentions(edges: DataFrame) -> DataFrame:
    """Edges, codes, drug names and publications of each group of the classification.

    A well-formed code counts in its four groups (levels 1 to 4); all others share the null group of level 0.
    """
    levels = F.array(*(F.struct(F.lit(i).alias("level"), F.substring("source_id", 1, n).alias("atc_group"))
                       for i, n in enumerate(GROUP_LENGTHS, 1)))
    none = F.array(F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("atc_group")))
    publication = F.md5(F.to_json(F.struct("edge_type", "destination_id", "title", "date", "journal")))
    rows = edges.select("source_id", "source_name", publication.alias("_publication"))
    # edges of one drug and publication are summed before they are dealt to groups
    rows = rows.groupBy("source_id", "source_name", "_publication").agg(F.count("*").alias("_edges"))
    dealt = rows.select("*", F.inline(F.when(F.regexp_like("source_id", F.lit(CODE_PATTERN)), levels).otherwise(none)))
    return dealt.groupBy("level", "atc_group").agg(
        F.sum("_edges").alias("edges"), F.count_distinct("source_id").alias("codes"),
        F.count_distinct("source_name").alias("drugs"), F.count_distinct("_publication").alias("publications"),
    )


# --- jobs over a data folder -------------------------------------------------------------


def drug_synonym_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges by name or synonym over all publications, those of the supplementary article feed included."""
    feeds = tables.read_article_feeds(spark, data_dir, (*tables.ARTICLE_FEEDS, "pubmed_update"))
    articles = cleaning.clean_article_rows(cleaning.assign_generated_ids(feeds))
    return synonym_edges(
        cleaning.load_clean_dictionary(spark, data_dir), tables.read_table(spark, data_dir, "drug_synonyms"),
        articles.unionByName(cleaning.load_clean_trials(spark, data_dir)),
    )


def atc_group_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention counts rolled up the classification's hierarchy."""
    return group_mentions(graph.build_edges(spark, data_dir))


# --- reference SQL (DuckDB) over the raw tables, for tests ----------------------------------

ATC_GROUP_MENTIONS_SQL = f"""
WITH {MENTION_EDGES_SQL},
dealt AS (
  SELECT *, unnest(CASE WHEN regexp_full_match(source_id, '[A-Z][0-9][0-9][A-Z][A-Z]') THEN [1, 2, 3, 4] ELSE [0] END) AS level
  FROM edges)
SELECT CAST(level AS INTEGER) AS level,
       CASE level WHEN 1 THEN source_id[1:1] WHEN 2 THEN source_id[1:3] WHEN 3 THEN source_id[1:4] WHEN 4 THEN source_id END AS atc_group,
       count(*) AS edges, count(DISTINCT source_id) AS codes, count(DISTINCT source_name) AS drugs,
       count(DISTINCT {{'t': edge_type, 'k': pub_key, 'n': title, 'd': date, 'j': journal}}) AS publications
FROM dealt GROUP BY 1, 2
"""
