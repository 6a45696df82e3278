"""The mention graph in its two shapes.

* Edges: one row per (dictionary row, publication row) whose cleaned title contains the cleaned
  name. ``source_id``/``source_name`` are the drug's code and name, ``destination_id`` the
  publication's id, ``edge_type`` its feed type.
* Compact records: one row per mentioned (atccode, drug) with three lists: article entries,
  trial entries, and one journal entry per edge (repeats kept, even with a null name or date).

The edge list is the primary form: a compact record holds every mention of its drug and must
fit one task, so a very hot drug makes a very large record. Compact records are built from
edges with ``collect_list``, which aggregates partially on the map side before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.linking import link_mentions
from ..sources import graph_files
from ..sources.tables import CLINICAL_TRIALS, PUBMED
from ..workspace import new_run_folder
from . import cleaning

EDGE_COLUMNS = ["source_id", "source_name", "destination_id", "date", "journal", "title", "edge_type"]


def mentions_to_edges(mentions: DataFrame, extra=()) -> DataFrame:
    """Rename linked rows into the edge shape (this also fixes the column order)."""
    return mentions.select(
        F.col("atccode").alias("source_id"),
        F.col("drug").alias("source_name"),
        F.col("id").alias("destination_id"),
        "date",
        "journal",
        "title",
        F.col("type").alias("edge_type"),
        *extra,
    )


def link_publications(dictionary: DataFrame, publications: DataFrame, extra=()) -> DataFrame:
    """Cleaned dictionary x cleaned publications -> edges (plus ``extra`` publication columns)."""
    pubs = publications.select("id", "title", "date", "journal", "type", *extra)
    return mentions_to_edges(link_mentions(dictionary, pubs), extra)


def build_edges(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Edges of the whole data folder: clean the dictionary and the three feeds, then link."""
    dictionary = cleaning.load_clean_dictionary(spark, data_dir)
    publications = cleaning.load_publications(spark, data_dir, extra)
    return link_publications(dictionary, publications, extra)


def _entry(type_label: str):
    record = F.struct(F.col("destination_id").alias("id"), "title", "date")
    return F.when(F.col("edge_type") == type_label, record)


def edges_to_compact(edges: DataFrame, *parts) -> DataFrame:
    """One nested record per (source_id, source_name); lists sorted, repeats kept, never null.

    With ``parts``, further columns to group by, a record is divided into one row per value of them."""
    journal = F.struct(F.col("journal").alias("title"), "date")
    return edges.groupBy(
        F.col("source_id").alias("atccode"), F.col("source_name").alias("drug"), *parts
    ).agg(
        F.sort_array(F.collect_list(_entry(PUBMED))).alias("pubmed"),
        F.sort_array(F.collect_list(_entry(CLINICAL_TRIALS))).alias("clinical_trials"),
        F.sort_array(F.collect_list(journal)).alias("journal"),
    )


# --- jobs over a data folder -------------------------------------------------------------


def granular_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the edge list, write it as JSON Lines and return the written edges."""
    out_dir = out_dir or new_run_folder(spark, "granular_graph")
    graph_files.write_edges_json(build_edges(spark, data_dir), out_dir)
    return graph_files.read_edges_json(spark, out_dir)


def compact_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the nested records, write them as JSON Lines and return the written records."""
    out_dir = out_dir or new_run_folder(spark, "compact_graph")
    graph_files.write_compact_json(edges_to_compact(build_edges(spark, data_dir)), out_dir)
    return graph_files.read_compact_json(spark, out_dir)


def granular_graph_by_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the edge list as a parquet table partitioned by date; return the table."""
    out_dir = out_dir or new_run_folder(spark, "granular_graph_by_date")
    graph_files.write_edges_by_date(build_edges(spark, data_dir), out_dir)
    return graph_files.read_edges_by_date(spark, out_dir)
