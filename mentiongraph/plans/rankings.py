"""Journal rankings, read from the written graphs.

A *dated journal* is the pair (journal name, date); a null name or date is its own group and an
empty name is not null.

* ``top_journals``: from the compact graph, the ten dated journals that mention the most
  distinct drug **names**, with their rank (ties at the tenth place broken by name, then date).
* ``best_journals``: from the edge list, every dated journal tied for the most distinct drug
  **codes**.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import max_with_ties, top_k_with_rank
from ..sources import graph_files, tables
from ..workspace import new_run_folder
from . import graph, mentions

TOP_K = 10


def rank_top_journals(compact: DataFrame, k: int = TOP_K) -> DataFrame:
    mentions = compact.select("drug", F.inline("journal"))
    counts = mentions.groupBy(F.col("title").alias("journal"), "date").agg(
        F.count_distinct("drug").alias("drug_count")
    )
    top = top_k_with_rank(
        counts, "drug_count", k, [F.col("journal").asc_nulls_last(), F.col("date").asc_nulls_last()], "count_rank"
    )
    return top.select("journal", "date", "drug_count", "count_rank")


def rank_best_journals(edges: DataFrame) -> DataFrame:
    counts = edges.groupBy("journal", "date").agg(F.count_distinct("source_id").alias("drug_count"))
    return max_with_ties(counts, "drug_count").select("journal", "date", "drug_count")


def top_journals_from_folder(spark: SparkSession, compact_dir: str, k: int = TOP_K) -> DataFrame:
    return rank_top_journals(graph_files.read_compact_json(spark, compact_dir), k)


def best_journals_from_folder(spark: SparkSession, edges_dir: str) -> DataFrame:
    return rank_best_journals(graph_files.read_edges_json(spark, edges_dir))


def run_graphs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    granular: bool = True,
    compact: bool = True,
    rankings: bool = True,
) -> DataFrame | None:
    """Build and write the requested graphs from the raw feeds in one run, then rank.

    Cleaning and linking run once: the edge list is written first, and the compact graph is
    built from the written edges. Rankings are computed from the folders written in this run,
    one per graph built. Returns the rankings (``ranking``, journal, date, drug_count,
    count_rank) or None when rankings are off.
    """
    edges_dir = f"{out_dir}/granular_graph"
    compact_dir = f"{out_dir}/compact_graph"
    edges = graph.build_edges(spark, data_dir)
    if granular or compact:
        # The written edge table is the one materialisation of the linked mentions.
        link_dir = edges_dir if granular else f"{out_dir}/_edges"
        graph_files.write_edges_json(edges, link_dir)
        edges = graph_files.read_edges_json(spark, link_dir)
    if compact:
        graph_files.write_compact_json(graph.edges_to_compact(edges), compact_dir)
    if not rankings:
        return None
    parts = []
    if compact:
        parts.append(top_journals_from_folder(spark, compact_dir).select(
            F.lit("top_journals").alias("ranking"), "journal", "date", "drug_count", "count_rank"
        ))
    if granular:
        parts.append(best_journals_from_folder(spark, edges_dir).select(
            F.lit("best_journals").alias("ranking"), "journal", "date", "drug_count",
            F.lit(None).cast("bigint").alias("count_rank"),
        ))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# --- jobs over a data folder -------------------------------------------------------------


def top_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compact graph, then rank dated journals by distinct drug names (top 10)."""
    out_dir = new_run_folder(spark, "top_journals")
    graph.compact_graph(spark, data_dir, out_dir)
    return top_journals_from_folder(spark, out_dir)


def best_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge list, then return every dated journal tied for the most drug codes."""
    out_dir = new_run_folder(spark, "best_journals")
    graph.granular_graph(spark, data_dir, out_dir)
    return best_journals_from_folder(spark, out_dir)


def drug_graph_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both graphs and both rankings from one run; fails at once when one of the four inputs is missing."""
    for name in ("drugs", *tables.ARTICLE_FEEDS, *tables.TRIAL_FEEDS):
        tables.read_table(spark, data_dir, name)
    return run_graphs(spark, data_dir, new_run_folder(spark, "drug_graph_run"))


# --- reference SQL (DuckDB) over the raw tables, for tests ----------------------------------

BEST_JOURNALS_SQL = f"""
WITH {mentions.MENTION_EDGES_SQL},
counts AS (SELECT journal, date, count(DISTINCT source_id) AS drug_count FROM edges GROUP BY journal, date)
SELECT journal, date, drug_count FROM counts WHERE drug_count = (SELECT max(drug_count) FROM counts)
"""
