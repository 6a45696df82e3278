"""The stored history must equal graphs built for each day; the rows are made up for the tests."""

import datetime as dt

from mentiongraph.plans import graph, history

from .helpers import bag

FIRST = dt.date(2020, 1, 1)


def _day(n):
    return FIRST + dt.timedelta(days=n)


def test_every_past_day_equals_a_graph_built_for_it(spark, scratch):
    titles = ["aspirin and codeine", "codeine", "aspirin", None, "codeine", "codeine", "iron"]
    arrivals = [0, 1, 3, 3, 4, 4, None]
    publications = spark.createDataFrame(
        [(None if i == 2 else str(i // 5), t, None, "a", "pubmed", None if d is None else _day(d)) for i, (t, d) in enumerate(zip(titles, arrivals, strict=True))],
        "id string, title string, date date, journal string, type string, arrived date",
    )
    # the dictionary from each of these days on: entries are repeated, leave, and come back
    versions = {
        0: [("A", "aspirin"), (None, "codeine"), ("I", "iron")],
        2: [("A", "aspirin"), ("A", "aspirin"), ("B", None)],
        3: [("A", "aspirin"), (None, "codeine"), (None, "codeine")],
        5: [(None, "codeine")],
    }
    assert history.edge_history(spark, scratch).isEmpty()
    ends = [*list(versions)[1:], 7]
    for end, entries in zip(ends, versions.values(), strict=True):
        dictionary = spark.createDataFrame(entries, "atccode string, drug string")
        assert history.advance(spark, scratch, _day(end), dictionary, publications)
        assert not history.advance(spark, scratch, _day(end), dictionary, publications)
    rows = history.edge_history(spark, scratch).collect()
    assert all(r.valid_to is None or r.valid_from < r.valid_to for r in rows)
    for n in range(7):
        entries = versions[max(d for d in versions if d <= n)]
        present = publications.where(publications.arrived <= _day(n))
        want = graph.link_publications(spark.createDataFrame(entries, "atccode string, drug string"), present)
        assert bag(history.edges_as_of(spark, scratch, _day(n)).collect()) == bag(want.collect()), n


def test_a_stopped_update_is_invisible(spark, scratch):
    publications = spark.createDataFrame([("1", "iron", None, "a", "pubmed", FIRST)], "id string, title string, date date, journal string, type string, arrived date")
    dictionary = spark.createDataFrame([("I", "iron")], "atccode string, drug string")
    history.advance(spark, scratch, _day(1), dictionary, publications)
    before = history.edge_history(spark, scratch).collect()
    # an update that wrote its edges and ends, but not its record
    spark.read.parquet(f"{scratch}/edges/update=1").write.parquet(f"{scratch}/edges/update=2")
    spark.createDataFrame([("I", "iron", 1, _day(1))], "atccode string, drug string, copy long, day date").write.parquet(f"{scratch}/ended/update=2")
    assert history.edge_history(spark, scratch).collect() == before
    history.advance(spark, scratch, _day(2), dictionary, publications)
    assert history.edge_history(spark, scratch).collect() == before
