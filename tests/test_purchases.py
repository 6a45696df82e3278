"""Returns, recommendations and the sales table against plain loops over made-up lines and against SQL."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from mentiongraph import schemas
from mentiongraph.plans import purchases

from .helpers import assert_same_rows, bag, duck


def _lines(n=600):
    rng = random.Random(3)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(25))
    return [(day(), rng.choice([1, 1, 1, 2, None]), rng.choice([1, 2, 3]), None, rng.choice([3, 2, 1, 0, None, -1, -2, -4]), None) for _ in range(n)]


@pytest.mark.parametrize("n", [0, 20, 600])
def test_returned_units_are_taken_from_the_oldest_sale(spark, n):
    rows, want = _lines(n), Counter()
    held = defaultdict(list)
    for day, client, product, _, units, _ in sorted((r for r in rows if r[4]), key=lambda r: (r[0], r[4] < 0)):
        stock = held[client, product]
        if units > 0:
            stock += [day] * units
        for _ in range(-units):
            want[client, product, day, stock.pop(0) if stock else None] += 1
    got = purchases.match_returned_units(spark.createDataFrame(rows, schemas.TRANSACTIONS)).collect()
    assert {(r.client_id, r.prod_id, r.return_date, r.sale_date): r.units for r in got} == dict(want)
    assert len(got) == len(want)
    assert all(r.days_kept == (r.sale_date and (r.return_date - r.sale_date).days) for r in got)


def test_only_products_that_were_brought_back_are_put_in_order(spark):
    matched = purchases.match_returned_units(spark.createDataFrame(_lines(20), schemas.TRANSACTIONS))
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    inputs = [part for part in plan.split("Window")[1:] if "LogicalRDD" in part]
    assert inputs and all("Join LeftSemi" in part for part in inputs)


def test_recommended_are_the_most_bought_products_that_a_client_lacks(spark):
    rng = random.Random(4)
    rows = [(None, rng.randrange(12), int(rng.triangular(0, 14, 2)), None, rng.choice([1, 2, -1]), None) for _ in range(250)]
    rows += [(None, 99, p, None, 1, None) for p in range(14)]
    has = defaultdict(set)
    for _, client, product, _, units, _ in rows:
        if units > 0:
            has[client].add(product)
    buyers = Counter(p for products in has.values() for p in products)
    order = sorted(buyers, key=lambda p: (-buyers[p], -p))
    want = {(c, p, i) for c in has for i, p in enumerate([p for p in order if p not in has[c]][:5], 1)}
    got = purchases.recommend(spark.createDataFrame(rows, schemas.TRANSACTIONS)).collect()
    assert bag(got) == Counter(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_table_matches_sql(spark, data_root, scratch, scale):
    folder = f"{data_root}/{scale}"
    got = purchases.sales_mart_run(spark, folder, scratch).collect()
    assert_same_rows(got, duck(folder, ["shop_transactions", "product_nomenclature"], purchases.SALES_MART_SQL))
    distinct = duck(folder, ["shop_transactions"], "SELECT count(*) FROM (SELECT DISTINCT * FROM shop_transactions)")[0][0]
    assert len(got) + spark.read.parquet(f"{scratch}/quarantine").count() == distinct
