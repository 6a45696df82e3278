"""Generated ids for article rows that lack one."""

import datetime as dt

from mentiongraph.plans.cleaning import assign_generated_ids

SCHEMA = "feed string, id string, title string, date string, journal string, ingested_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_rows_get_distinct_stable_ids(spark):
    at = dt.datetime(2020, 1, 2, 3, 4, 5)
    hot = ("pubmed_csv", None, "a hot title", "2020-01-01", "j", at)
    rows = [hot] * 2500 + [
        ("pubmed_csv", "", "a hot title", "2020-01-01", "j", at),  # empty id: hashed apart from null
        ("pubmed_json", "007", "kept id", "2020-01-01", "j", at),
        ("pubmed_json", " ", "blank id is kept", None, None, at),
    ]
    df = _rows(spark, rows)
    small = assign_generated_ids(df, chunk_rows=300).collect()
    whole = assign_generated_ids(df).collect()
    ids = [r.id for r in small]
    assert len(small) == len(rows)
    assert len(set(ids)) == len(rows)
    assert {"007", " "} <= set(ids)
    generated = [i for i in ids if i.startswith("gen-")]
    assert len(generated) == 2501
    hot_numbers = sorted(int(i.rsplit("-", 1)[1]) for r, i in zip(small, ids) if r.title == "a hot title")
    assert hot_numbers.count(1) == 2 and max(hot_numbers) == 2500
    # chunking never changes which ids are produced
    assert sorted(map(tuple, small)) == sorted(map(tuple, whole))


def test_ids_do_not_depend_on_other_rows(spark):
    at = dt.datetime(2021, 5, 6)
    row = ("pubmed_csv", None, "title", "2021-05-06", "journal", at)
    other = ("pubmed_csv", None, "another title", "2021-05-07", "journal", at)
    alone = assign_generated_ids(_rows(spark, [row])).collect()[0].id
    mixed = [r.id for r in assign_generated_ids(_rows(spark, [other, row, other])).collect() if r.title == "title"]
    assert mixed == [alone]
