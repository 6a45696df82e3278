"""Small helpers shared by the tests."""

from collections import Counter

import duckdb


def bag(rows, columns=None):
    """Rows as a multiset of tuples (optionally restricted to ``columns``)."""
    if columns is None:
        return Counter(tuple(r) for r in rows)
    return Counter(tuple(r[c] for c in columns) for r in rows)


def duck(data_dir, tables, sql):
    """Run ``sql`` in DuckDB over the parquet ``tables`` of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    import datetime as dt
    import decimal
    import math

    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int | float):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return ("n", float(f"{float(v):.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows):
    a, b = normalized_bag(spark_rows), normalized_bag(duck_rows)
    only_spark, only_duck = a - b, b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
