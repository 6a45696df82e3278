"""Streams over made-up rows, stopped and continued, against plain loops; hot clients and emptied dates."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

from mentiongraph import schemas
from mentiongraph.plans import sales
from mentiongraph.streaming import ledger


def _lines(n=400):
    """Till lines in the order of their recording, most of them of one client."""
    rng = random.Random(5)
    at, rows = dt.datetime(2020, 1, 1, 8), []
    for _ in range(n):
        at += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 200]))
        day = at.date() - dt.timedelta(days=rng.choice([0, 0, 0, 1, 3, 4, 9]))
        rows.append((day, rng.choice([1, 1, 1, 2]), rng.randrange(9), rng.choice([None, Decimal("2.50")]), rng.choice([1, 2, -1]), at))
    return rows


def _in_two_parts(spark, rows, schema, scratch, run):
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        result = run(f"{scratch}/landing", f"{scratch}/out")
    return result


def test_days_are_emitted_once_when_they_close(spark, scratch):
    rows = _lines()
    totals = _in_two_parts(spark, rows, schemas.TRANSACTIONS, scratch, lambda i, o: ledger.daily_sales_stream(spark, i, o)).collect()
    close = lambda day: dt.datetime.combine(day + dt.timedelta(days=4), dt.time())
    revenue, late = defaultdict(lambda: None), Counter()
    for day, _, _, price, n, at in rows:
        late[day] += at >= close(day)
        if at < close(day) and price is not None:
            revenue[day] = (revenue[day] or 0) + price * n
    assert {r.date: (r.ventes, r.late_lines) for r in totals} == {d: (revenue[d], late[d]) for d in late}
    emitted = spark.read.parquet(f"{scratch}/out/closed_days").collect()
    on_time = {r[0] for r in rows if r[5] < close(r[0])}
    closed = [r for r in emitted if r.on_time_lines]
    assert Counter(r.date for r in closed) == Counter(d for d in on_time if close(d) <= rows[-1][5])
    assert all(r.ventes == revenue[r.date] for r in closed)


def test_sessions_of_a_busy_client(spark, scratch):
    rows = _lines()
    got = _in_two_parts(spark, rows, schemas.TRANSACTIONS, scratch, lambda i, o: ledger.client_sessions_stream(spark, i, o)).collect()
    want = []
    for client in (1, 2):
        last = None
        for *_, at in (r for r in rows if r[1] == client):
            if last is None or at - last > dt.timedelta(minutes=30):
                want.append([client, at, at, 0])
            want[-1][2], want[-1][3], last = at, want[-1][3] + 1, at
    assert Counter((r.client_id, r.session_start, r.session_end, r.lines) for r in got) == Counter(map(tuple, want))


def test_large_baskets_are_split_without_losing_pairs(spark):
    bought = [(dt.date(2020, 1, 1 + d), 1, p, None, 1, None) for d in range(3) for p in range(12)]
    tx = spark.createDataFrame(bought, schemas.TRANSACTIONS)
    rows = sales.product_affinity_report(tx, min_support=3, block=5).collect()
    assert Counter((r.prod_a, r.prod_b, r.support) for r in rows) == Counter((a, b, 3) for a in range(12) for b in range(a + 1, 12))


def test_pairs_of_small_and_large_baskets_are_counted_together(spark):
    # Made-up baskets of 1 to 40 products.
    draw = random.Random(1)
    baskets = [draw.sample(range(50), draw.randint(1, 40)) for _ in range(30)]
    tx = spark.createDataFrame([(dt.date(2020, 1, 1 + i), i % 3, p, None, 1, None) for i, b in enumerate(baskets) for p in b], schemas.TRANSACTIONS)
    want = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    for product_block in (7, 1000):
        report = sales.product_affinity_report(tx, min_support=9, block=20, product_block=product_block)
        got = Counter({(r.prod_a, r.prod_b): r.support for r in report.collect()})
        assert got == Counter({pair: n for pair, n in want.items() if n >= 9})
