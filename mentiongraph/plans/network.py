"""Network views of the mention graph: drug co-occurrence components and communities,
drug-journal PageRank and journal similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.communities import modularity_communities
from ..operators.graph_algorithms import connected_components, weighted_pagerank
from ..operators.paths import shortest_paths
from ..operators.ranking import global_rank
from ..operators.similarity import DEFAULT_BLOCK_ENTITIES, top_k_jaccard
from ..workspace import materialize
from . import graph, mentions


def cooccurrence_components(edges: DataFrame) -> DataFrame:
    vertices = edges.select(F.col("source_name").alias("vertex")).where(F.col("vertex").isNotNull()).distinct()
    pairs = mentions.drug_cooccurrence_report(edges).select(F.col("drug_a").alias("src"), F.col("drug_b").alias("dst"))
    labels = connected_components(vertices, pairs)
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(F.col("vertex").alias("drug"), "component", "component_size")


def cooccurrence_communities(edges: DataFrame) -> DataFrame:
    """Groups of names that share publications more often than chance would have it.

    Links weigh as many publications as name both. Names that share none have no row.
    """
    pairs = mentions.drug_cooccurrence_report(edges)
    found = materialize(modularity_communities(
        pairs.select(F.col("drug_a").alias("src"), F.col("drug_b").alias("dst"), F.col("publications").alias("weight"))
    ))
    sizes = found.groupBy("community").agg(F.count("*").alias("community_size"))
    return found.join(sizes, "community").select(F.col("vertex").alias("drug"), "community", "community_size")


def paths_between_neighbours(edges: DataFrame) -> DataFrame:
    """The shortest chain of shared publications from each name to the next one in alphabetical order.

    ``links`` and ``chain`` are null where no chain connects them.
    """
    # written once without titles: both the links and the names are read from it
    sets = materialize(mentions.names_by_publication(edges))
    pairs = mentions.cooccurring_pairs(sets).select(F.col("drug_a").alias("src"), F.col("drug_b").alias("dst"))
    names = sets.select(F.explode("names").alias("src")).distinct()
    # names are those of the dictionary, so one task can order them
    questions = names.withColumn("dst", F.lead("src").over(Window.orderBy("src"))).where("dst is not null")
    return shortest_paths(pairs, questions).select(
        F.col("src").alias("from_drug"), F.col("dst").alias("to_drug"), (F.size("path") - 1).alias("links"), F.col("path").alias("chain")
    )


def drug_journal_pagerank_scores(drug_journal: DataFrame) -> DataFrame:
    links = drug_journal.select(
        F.struct(F.lit("drug").alias("kind"), F.col("drug").alias("name")).alias("src"),
        F.struct(F.lit("journal").alias("kind"), F.col("journal").alias("name")).alias("dst"),
        F.col("weight").cast("double").alias("weight"),
    )
    scores = weighted_pagerank(links).select(
        F.col("vertex.kind").alias("kind"), F.col("vertex.name").alias("name"), "score"
    )
    return global_rank(scores, "score", rank_col="rank")


def journal_similarity(drug_journal: DataFrame, k: int = 5, block_journals: int = DEFAULT_BLOCK_ENTITIES) -> DataFrame:
    """Jaccard similarity of journals' drug-name sets; per journal the top ``k`` (ties kept).

    Computed block by block (``operators/similarity.py``): journal pairs are never listed per
    shared drug, so a drug named by most journals costs one matrix product per block pair.
    """
    top = top_k_jaccard(drug_journal, "journal", "drug", k, block_journals)
    return top.select(F.col("entity").alias("journal"), F.col("other").alias("other_journal"),
                      "similarity", "shared", "rank")


# --- jobs over a data folder -------------------------------------------------------------


def drug_cooccurrence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence_components(graph.build_edges(spark, data_dir))


def drug_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence_communities(graph.build_edges(spark, data_dir))


def drug_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths_between_neighbours(graph.build_edges(spark, data_dir))


def drug_journal_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_journal_pagerank_scores(mentions.drug_journal_edges_report(graph.build_edges(spark, data_dir)))


def similar_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_similarity(mentions.drug_journal_edges_report(graph.build_edges(spark, data_dir)))


# --- reference SQL (DuckDB) over the raw tables, for tests ----------------------------------

SIMILAR_JOURNALS_SQL = f"""
WITH {mentions.MENTION_EDGES_SQL},
sets AS (SELECT DISTINCT journal, source_name AS drug FROM edges WHERE journal IS NOT NULL),
sizes AS (SELECT journal, count(*) AS n FROM sets GROUP BY journal),
shared AS (SELECT a.journal, b.journal AS other_journal, count(*) AS shared
           FROM sets a JOIN sets b ON a.drug = b.drug AND a.journal <> b.journal GROUP BY 1, 2),
sim AS (SELECT s.journal, s.other_journal, s.shared / (na.n + nb.n - s.shared) AS similarity, s.shared
        FROM shared s JOIN sizes na ON na.journal = s.journal JOIN sizes nb ON nb.journal = s.other_journal),
ranked AS (SELECT *, rank() OVER (PARTITION BY journal ORDER BY similarity DESC) AS rank FROM sim)
SELECT journal, other_journal, similarity, shared, rank FROM ranked WHERE rank <= 5
"""
