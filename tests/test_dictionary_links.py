"""Synonym links, therapeutic groups and restored text against brute-force versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from mentiongraph.functions.text import restore_hex_escapes
from mentiongraph.plans import cleaning, dictionary_links, graph

from .helpers import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    tables = ["drugs", "pubmed_csv", "pubmed_json", "clinical_trials"]
    assert_same_rows(dictionary_links.atc_group_mentions(spark, folder).collect(), duck(folder, tables, dictionary_links.ATC_GROUP_MENTIONS_SQL))


def test_synonym_links_match_a_nested_loop(spark):
    # names and titles are made up for the test
    drugs = [("A01AA", "ibu"), ("A01AA", "ibu"), ("A01AA", None), ("B02BB", "zed"), ("C03CC", "none")]
    synonyms = [("A01AA", "Brand"), ("A01AA", "brand"), ("A01AA", " "), ("B02BB", None), ("B02BB", "ibu"), ("X", "zed")]
    titles = ["ibu brand zed", "the brand", "the brand", "zed", "nothing", None, ""]
    rows = [(str(i % 3), t, None, "j", "pubmed") for i, t in enumerate(titles)]
    got = dictionary_links.synonym_edges(
        spark.createDataFrame(drugs, "atccode string, drug string"), spark.createDataFrame(synonyms, "atccode string, synonym string"),
        spark.createDataFrame(rows, "id string, title string, date date, journal string, type string"),
    ).collect()
    want = Counter()
    for code, drug in drugs:
        for i, title, *_ in rows:
            named = bool(title and drug and drug in title)
            others = sorted({s.lower() for c, s in synonyms if c == code and s and s.strip() and title and s.lower() in title})
            if named or others:
                want[code, drug, i, title, named, tuple(others)] += 1
    assert Counter((r.source_id, r.source_name, r.destination_id, r.title, r.by_name, tuple(r.synonyms)) for r in got) == want


def test_links_by_name_are_those_of_the_graph(spark, sf001):
    edges = dictionary_links.synonym_edges(
        cleaning.load_clean_dictionary(spark, sf001), spark.read.parquet(f"{sf001}/drug_synonyms.parquet"), cleaning.load_publications(spark, sf001)
    )
    columns = graph.EDGE_COLUMNS
    named = Counter(map(tuple, edges.where("by_name").select(columns).collect()))
    assert named == Counter(map(tuple, graph.build_edges(spark, sf001).select(columns).collect()))


def test_escaped_bytes_become_characters(spark):
    cases = {
        r"caf\xc3\xa9s": "cafés", r"\xc3\x28": "(", r"\xE2\x82\xac5": "€5", r"a\xe2\x82b": "ab", r"\x41bc": "Abc",
        r"\xf0\x9f\x98\x80": "\U0001f600", r"\xed\xa0\x80": "", r"\x": r"\x", "a\\": "a\\", r"\\xc3\xa9": "\\é", "\n": "\n", "": "",
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", restore_hex_escapes(F.col("t")).alias("r")).collect()
    assert {r.t: r.r for r in rows} == cases
