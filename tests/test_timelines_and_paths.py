"""Absences, revenue levels and shortest paths against SQL and plain searches."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from mentiongraph.operators import paths
from mentiongraph.operators.paths import shortest_paths
from mentiongraph.plans import timelines
from mentiongraph.workspace import new_run_folder

from .helpers import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_absences_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = timelines.time_to_next_purchase(spark, folder).collect()
    assert_same_rows(got, duck(folder, ["shop_transactions"], timelines.TIME_TO_NEXT_PURCHASE_SQL))
    assert len(got) > 5


def divisions(n, least, first=0):
    yield [first]
    for second in range(first + least, n - least + 1):
        yield from ([first, *rest] for rest in divisions(n, least, second))


@pytest.mark.parametrize("seed", range(6))
def test_levels_equal_an_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.integers(0, 4, 4) * 3.0, 5) + rng.integers(0, 2 + seed % 3, 20)
    x = np.zeros(20) if seed == 5 else x
    price = 3 * np.log(20) * np.mean(np.diff(x) ** 2) / 2

    def cost(starts):
        return sum(((p := x[a:b]) - p.mean()) @ (p - p.mean()) for a, b in zip(starts, [*starts[1:], 20], strict=True)) + price * (len(starts) - 1)

    assert timelines.find_levels(x, 3) == min(divisions(20, 3), key=lambda s: (round(cost(s), 6), len(s), s))


def test_level_shifts_of_categories(spark):
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(days=i)
    rows = [("a", day(i), 10.0 + i % 2 + (50 if i >= 40 else 0)) for i in range(80)] + [("b", day(5), 7.0), (None, day(200), 1.0)]
    got = timelines.level_shifts(spark.createDataFrame(rows, "category string, date date, amount double")).orderBy("category", "first_day").collect()
    assert [tuple(r)[:3] for r in got] == [("a", day(0), day(39)), ("a", day(40), day(79)), ("b", day(0), day(79))]
    assert [r.change for r in got] == [None, pytest.approx(50), None] and got[0].daily_revenue == pytest.approx(10.5)
    assert timelines.level_shifts(spark.createDataFrame([], "category string, date date, amount double")).count() == 0


def test_paths_equal_a_plain_search(spark):
    rng = random.Random(6)
    names = [f"v{i:02d}" for i in range(30)]
    links = [(a, b) for a, b in zip(names[:9], names[1:10], strict=True)] + [(rng.choice(names[10:]), rng.choice(names[10:])) for _ in range(22)]
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)

    def steps(a, b):
        seen, edge, n = {a}, {a}, 0
        while edge and b not in seen:
            edge, n = {y for x in edge for y in near[x]} - seen, n + 1
            seen |= edge
        return n if b in seen else None

    questions = [(a, b) for a in names[::4] for b in names[::3]] + [(names[0], names[9]), ("absent", names[0])]
    frame = lambda rows: spark.createDataFrame(rows, "src string, dst string")
    got = shortest_paths(frame(links), frame(questions)).collect()
    assert sorted((r.src, r.dst) for r in got) == sorted(questions)
    for r in got:
        assert (r.path and len(r.path) - 1) == steps(r.src, r.dst)
        assert not r.path or (r.path[0], r.path[-1]) == (r.src, r.dst) and all(b in near[a] for a, b in zip(r.path, r.path[1:]))


def test_neighbours_of_a_busy_vertex_are_not_listed_for_each_question(spark, monkeypatch):
    written = []
    monkeypatch.setattr(paths, "new_run_folder", lambda *a: written.append(new_run_folder(*a)) or written[-1])
    # two hubs that are linked, each with 300 leaves; every question leads from a leaf of one to a leaf of the other
    leaves = spark.range(300).selectExpr("concat('a', id) AS a", "concat('b', id) AS b")
    links = leaves.selectExpr("a AS src", "'hub a' AS dst").union(leaves.selectExpr("b", "'hub b'")).union(spark.sql("SELECT 'hub a', 'hub b'"))
    got = shortest_paths(links, leaves.selectExpr("a AS src", "b AS dst")).collect()
    assert sorted(r.path for r in got) == sorted([r.src, "hub a", "hub b", r.dst] for r in got) and len(got) == 300
    assert spark.read.parquet(f"{written[0]}/reached").count() <= 4 * 300
