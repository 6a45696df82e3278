"""What the ledger says over time: how long clients stay away, and when a category's revenue moves to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import tables
from ..workspace import materialize
from . import purchases

#: Days that a level lasts at least.
LEAST_DAYS = 28
#: The penalty for one more level, in units of the logarithm of the days times the day-to-day variance.
PENALTY = 3.0


def absences(tx: DataFrame) -> DataFrame:
    """(days, at_risk, returned, still_away) for each length at which clients came back (Kaplan and Meier's estimate).

    An absence begins on each day with a purchase and ends on the client's next one. The last one of each client is
    still open on the ledger's last day: it counts among those at risk, but not as ended.
    """
    last = F.lit(tx.agg(F.max("date")).first()[0])
    bought = tx.where("prod_qty > 0 and date is not null").select("client_id", "date").distinct()
    # a client has at most one row per calendar day
    following = F.lead("date").over(Window.partitionBy("client_id").orderBy("date"))
    away = bought.select(F.datediff(F.coalesce(following, last), "date").alias("days"), following.isNotNull().alias("ended"))
    lengths = away.groupBy("days").agg(F.count("*").alias("all"), F.count_if("ended").alias("returned"))
    # one row per length from here on, so no more than the ledger has days
    by_length = Window.orderBy("days")
    at_risk = F.sum("all").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    ended = lengths.withColumn("at_risk", at_risk).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return ended.select("days", "at_risk", "returned", share.alias("still_away"))


def find_levels(revenue: np.ndarray, least: int = LEAST_DAYS, penalty: float = PENALTY) -> list[int]:
    """Where the levels of a daily series begin, so that squared distances from their means plus penalties are least.

    The best division up to each day follows from the best ones up to earlier days. Of divisions that cost the same,
    the one with fewer levels wins, then the one whose first differing shift is earlier.
    """
    n = len(revenue)
    if n < 2 * least:
        return [0]
    x = revenue - revenue[0]
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    price = penalty * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    same = 1e-12 * squares[-1]
    cost = np.full(n + 1, np.inf)
    cost[0] = -price  # the first level is free
    begins: list[list[int]] = [[]] * (n + 1)
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        total = cost[start] + price + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cost[end] = total.min()
        if np.isfinite(cost[end]):
            equal = np.flatnonzero(total <= cost[end] + same)
            begins[end] = min(([*begins[s], int(s)] for s in equal), key=lambda b: (len(b), b))
    return begins[n]


def level_shifts(sales: DataFrame) -> DataFrame:
    """(category, first_day, last_day, daily_revenue, change) of each level of each category's daily revenue.

    ``sales`` has ``category``, ``date`` and ``amount``; rows without a category don't count. All series run from the
    first to the last day of ``sales``, with 0 on days without rows.
    """
    daily = materialize(sales.where("category is not null and date is not null").groupBy("category", "date").agg(F.sum("amount").cast("double").alias("revenue")))
    first, last = daily.agg(F.min("date"), F.max("date")).first()

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        calendar = pd.date_range(first, last)
        revenue = pd.Series(days["revenue"].to_numpy(), pd.to_datetime(days["date"])).reindex(calendar).fillna(0.0).to_numpy()
        starts = find_levels(revenue)
        ends = [*starts[1:], len(revenue)]
        means = pd.Series([revenue[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        return pd.DataFrame({
            "category": days["category"].iloc[0], "first_day": calendar[starts].date, "last_day": calendar[[e - 1 for e in ends]].date,
            "daily_revenue": means, "change": means.diff().astype(object).where(means.index > 0, None),
        })

    # a group has one row per calendar day
    return daily.groupBy("category").applyInPandas(levels, "category string, first_day date, last_day date, daily_revenue double, change double")


# --- jobs over a data folder -------------------------------------------------------------


def time_to_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return absences(tables.read_transactions(spark, data_dir))


def revenue_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts(purchases.sales_mart_run(spark, data_dir))


# --- reference SQL (DuckDB) over the raw tables, for tests ----------------------------------

TIME_TO_NEXT_PURCHASE_SQL = """
WITH days AS (SELECT DISTINCT client_id, date FROM shop_transactions WHERE prod_qty > 0 AND date IS NOT NULL),
away AS (
  SELECT (SELECT min(n.date) FROM days n WHERE n.client_id IS NOT DISTINCT FROM d.client_id AND n.date > d.date) AS next, date
  FROM days d),
lengths AS (SELECT next IS NOT NULL AS ended, date_diff('day', date, coalesce(next, (SELECT max(date) FROM shop_transactions))) AS days FROM away),
per_length AS (
  SELECT e.days, (SELECT count(*) FROM lengths l WHERE l.days >= e.days) AS at_risk, count(*) AS returned
  FROM lengths e WHERE ended GROUP BY e.days)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       (SELECT product(1 - p.returned / p.at_risk) FROM per_length p WHERE p.days <= q.days) AS still_away
FROM per_length q
"""
