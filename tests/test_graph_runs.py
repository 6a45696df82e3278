"""Graph runs as a whole: nested records and rankings against plain counts, missing inputs, stopped
runs, and samples and estimates that hold whatever the partitioning."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mentiongraph.operators.graph_algorithms import connected_components
from mentiongraph.plans import graph, mentions, rankings, sales


@pytest.fixture(scope="module")
def edges(spark, sf001):
    return graph.build_edges(spark, sf001).collect()


def test_compact_graph_holds_every_edge_once(spark, sf001, edges):
    records = graph.compact_graph(spark, sf001).collect()
    expected = defaultdict(Counter)
    for e in edges:
        expected[e.source_id, e.source_name][e.edge_type] += 1
    found = {(r.atccode, r.drug): {k: n for k, n in (("pubmed", len(r.pubmed or [])), ("clinical_trials", len(r.clinical_trials or []))) if n} for r in records}
    assert found == {k: dict(v) for k, v in expected.items()}


def test_top_journals_have_the_most_names(spark, sf001, edges):
    names = defaultdict(set)
    for e in edges:
        names[e.journal, e.date].add(e.source_name)
    expected = sorted((len(v) for v in names.values()), reverse=True)[:10]
    rows = rankings.top_journals(spark, sf001).collect()
    assert sorted((r.drug_count for r in rows), reverse=True) == expected


def test_a_run_needs_all_inputs(spark, sf001, scratch):
    for name in ("drugs", "pubmed_csv", "clinical_trials"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        rankings.drug_graph_run(spark, scratch)


def test_samples_do_not_depend_on_partitions(spark, sf01):
    name = "spark.sql.files.maxPartitionBytes"
    before, samples = spark.conf.get(name), []
    for size in ("128m", "100k"):
        spark.conf.set(name, size)
        samples.append(Counter(sales.sample_transactions_by_month(spark, sf01).toJSON().collect()))
    spark.conf.set(name, before)
    total = sales.tables.read_transactions(spark, sf01).count()
    assert samples[0] == samples[1]
    assert samples[0].total() == pytest.approx(total / 100, rel=0.3)


def test_estimates_are_near_the_exact_counts(spark, sf01):
    codes = defaultdict(set)
    for e in graph.build_edges(spark, sf01).collect():
        codes[e.journal, e.date].add(e.source_id)
    rows = mentions.approx_distinct_drugs_per_journal(spark, sf01).collect()
    keys = [c for c in rows[0].asDict() if c in ("journal", "date")]
    exact = defaultdict(set)
    for (journal, date), found in codes.items():
        exact[tuple({"journal": journal, "date": date}[k] for k in keys)] |= found
    assert all(abs(r.approx_drug_codes - len(exact[tuple(r[k] for k in keys)])) <= 1 for r in rows)


def test_components_of_a_long_path(spark):
    links = spark.range(1, 600).select((F.col("id") * 7 % 601).alias("src"), ((F.col("id") + 1) * 7 % 601).alias("dst"))
    vertices = spark.range(0, 601).select(F.col("id").alias("vertex"))
    rows = connected_components(vertices, links).collect()
    assert {r.vertex: r.component for r in rows} == {v: min(v, 1) for v in range(601)}
