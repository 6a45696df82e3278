import datetime as dt

import pytest
from pyspark.sql import functions as F

from mentiongraph.functions import (
    collapse_whitespace,
    count_whitespace_runs,
    date_format_name,
    has_escape,
    parse_publication_date,
    strip_hex_escapes,
)

MARCH_4 = dt.date(2021, 3, 4)


@pytest.mark.parametrize(
    "text,expected,form",
    [
        ("2021-03-04", MARCH_4, "iso"),
        ("2021-3-4", MARCH_4, "iso"),
        ("4 March 2021", MARCH_4, "long"),
        ("04 march 2021", MARCH_4, "long"),
        ("4 MARCH 2021", MARCH_4, "long"),
        ("4/3/2021", MARCH_4, "day_first"),
        ("04/03/2021", MARCH_4, "day_first"),
        ("01/02/2020", dt.date(2020, 2, 1), "day_first"),
        ("4  March  2021", MARCH_4, "long"),
        ("2021-03-04 ", MARCH_4, "iso"),
        ("\t2021-03-04", MARCH_4, "iso"),
        ("31/02/2021", None, None),
        ("03/25/2021", None, None),
        ("4/3/21", None, None),
        ("4 Mar 2021", None, None),
        ("4 mars 2021", None, None),
        ("2021-03-04T00:00:00", None, None),
        ("2021-003-04", None, None),
        ("02021-03-04", None, None),
        ("2021/03/04", None, None),
        ("n/a", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_publication_dates(spark, text, expected, form):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(parse_publication_date("s").alias("d"), date_format_name("s").alias("f")).first()
    assert row.d == expected
    assert row.f == form


def test_escape_removal_is_greedy(spark):
    # made-up titles holding literal escape text, as some feeds deliver it
    df = spark.createDataFrame([("caf\\xc3\\xa9 x",), ("r\\xc3\\xa9action",), ("plain",), (None,)], "s string")
    rows = df.select(
        strip_hex_escapes("s").alias("greedy"),
        strip_hex_escapes("s", two_digit=True).alias("two"),
        has_escape("s").alias("has"),
    ).collect()
    assert [r.greedy for r in rows] == ["caf x", "rtion", "plain", None]
    assert [r.two for r in rows] == ["caf x", "raction", "plain", None]
    assert [r.has for r in rows] == [True, True, False, None]


def test_whitespace_collapse(spark):
    nbsp2 = "a  b"
    df = spark.createDataFrame([("  ",), ("a\tb",), (nbsp2,), ("a \t\n b  c",), ("x\x0b\x0by",)], "s string")
    rows = df.select(collapse_whitespace("s").alias("c"), count_whitespace_runs("s").alias("n")).collect()
    assert [r.c for r in rows] == [" ", "a\tb", nbsp2, "a b c", "x y"]
    assert [r.n for r in rows] == [1, 0, 0, 2, 1]


def test_lowercase_keeps_accents(spark):
    df = spark.createDataFrame([("ÉBANESEMIDE",), (" Padded ",)], "s string")
    assert [r[0] for r in df.select(F.lower("s")).collect()] == ["ébanesemide", " padded "]
