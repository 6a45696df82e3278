"""The study table against a plain grouping of the cleaned rows; small rows are made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from mentiongraph.plans import cleaning, publication_mart

DAY = dt.date(2020, 1, 1)
COLUMNS = "type string, id string, title string, date date, journal string"


def _studies(rows):
    groups = defaultdict(Counter)
    for kind, key, title, date, journal in rows:
        alone = not (title or "").strip()
        groups[(kind, title, date, (key, journal) if alone else None)][key, journal] += 1
    out = Counter()
    for (kind, title, date, _), records in groups.items():
        ids, journals = ({r[i] for r in records} - {None} for i in (0, 1))
        if len(ids) <= 1 and len(journals) <= 1:
            out[kind, min(ids, default=None), title, date, min(journals, default=None), records.total()] += 1
        else:
            out.update((kind, key, title, date, journal, n) for (key, journal), n in records.items())
    return out


def test_records_of_one_study(spark):
    rows = [
        ("t", "1", "split", DAY, None), ("t", None, "split", DAY, "a"), ("t", None, "split", DAY, "a"),
        ("p", "1", "split", DAY, "b"),
        ("t", "2", "contradiction", DAY, "a"), ("t", "3", "contradiction", DAY, None), ("t", None, "contradiction", DAY, None),
        ("t", None, "nothing known", DAY, None), ("t", "4", " ", DAY, None), ("t", None, " ", DAY, "a"),
        ("t", None, None, DAY, "a"), ("t", None, None, DAY, "a"), ("t", "5", None, DAY, None),
    ]
    found = publication_mart.studies(spark.createDataFrame(rows, COLUMNS)).collect()
    assert Counter(map(tuple, found)) == _studies(rows)
    assert publication_mart.studies(spark.createDataFrame([], COLUMNS)).isEmpty()


def test_run_over_all_feeds(spark, sf001, scratch):
    for _ in range(2):  # the second run replaces the output of the first
        found = publication_mart.publication_mart_run(spark, sf001, scratch).collect()
    rows = publication_mart.read_all_feeds(spark, sf001).select("type", "id", "title", "date", "journal").collect()
    assert Counter((r.type, r.id, r.title, r.date, r.journal, r.source_rows) for r in found) == _studies([r for r in rows if r.date])
    assert sum(r.source_rows for r in found) + spark.read.parquet(f"{scratch}/quarantine").count() == len(rows)
    names = {r.drug for r in cleaning.load_clean_dictionary(spark, sf001).collect()} - {None}
    assert all(r.drugs == sorted(n for n in names if n in (r.title or "")) for r in found)
    assert any(r.drugs for r in found)


def test_a_missing_feed_stops_the_run(spark, scratch):
    with pytest.raises((AnalysisException, FileNotFoundError)):
        publication_mart.publication_mart_run(spark, scratch)
