"""Sales reports over the shop's till lines (``shop_transactions``) and product categories
(``product_nomenclature``).

Money is exact: a line amount is ``prod_qty * prod_price`` in decimal, null when either factor
is null, and sums are ``decimal(38,2)``. Joins to the nomenclature keep every matching product
row (a product listed twice counts its lines twice) and drop lines without one, unless a report
says otherwise. Categories are compared lower-cased and otherwise as written.

One client holds a large share of the lines. Every per-client aggregate is therefore a
``groupBy`` with map-side partial aggregation, never a window or a collected list over a
client's raw lines. The nomenclature is a bounded reference table, broadcast behind a count.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import utc_midnight
from ..operators.joins import join_reference
from ..operators.ranking import global_ranks, rank_within
from ..sources import tables
from ..workspace import materialize, new_run_folder

MONEY = "decimal(38,2)"
YEAR_START = dt.date(2020, 1, 1)
YEAR_END = dt.date(2020, 12, 31)
FURNITURE = "meuble"
DECORATION = "deco"


def line_amount() -> F.Column:
    return F.col("prod_qty") * F.col("prod_price")


def money_sum(c) -> F.Column:
    return F.sum(c).cast(MONEY)


def in_range(start: dt.date, end: dt.date) -> F.Column:
    return F.col("date").between(F.lit(start), F.lit(end))


def with_products(tx: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Lines joined to every product row with the same ``prod_id``; adds ``category``."""
    joined = join_reference(tx, products, "prod_id", how)
    return joined.withColumn("category", F.lower("prod_type"))


# --- the two reports of the original study -----------------------------------------------


def daily_sales_report(tx: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    return tx.where(in_range(start, end)).groupBy("date").agg(money_sum(line_amount()).alias("ventes"))


def client_category_sales_report(tx: DataFrame, products: DataFrame, start: dt.date = YEAR_START,
                                 end: dt.date = YEAR_END, furniture: str = FURNITURE,
                                 decoration: str = DECORATION) -> DataFrame:
    joined = with_products(tx.where(in_range(start, end)), products)
    totals = joined.groupBy("client_id").agg(
        money_sum(F.when(F.col("category") == furniture, line_amount())).alias("ventes_meubles"),
        money_sum(F.when(F.col("category") == decoration, line_amount())).alias("ventes_deco"),
    )
    return totals.where(F.coalesce("ventes_meubles", "ventes_deco").isNotNull())


# --- further reports ----------------------------------------------------------------------


def monthly_category_rollup_report(tx: DataFrame, products: DataFrame) -> DataFrame:
    joined = with_products(tx, products).withColumn("month", F.trunc("date", "month"))
    rolled = joined.rollup("month", "category").agg(
        money_sum(line_amount()).alias("revenue"),
        F.count("*").alias("lines"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "category").when(F.col("_g") == 1, "month").otherwise("total")
    return rolled.select("month", "category", level.alias("level"), "revenue", "lines")


def client_category_totals_report(tx: DataFrame, products: DataFrame, start: dt.date = YEAR_START,
                                  end: dt.date = YEAR_END) -> DataFrame:
    joined = with_products(tx.where(in_range(start, end)), products)
    per = joined.groupBy("client_id", "category").agg(money_sum(line_amount()).alias("revenue"))
    # A client has one row per category here, so this window is small even for a busy client.
    client_total = F.sum("revenue").over(Window.partitionBy("client_id"))
    share = F.when(client_total != 0, F.col("revenue").cast("double") / client_total.cast("double"))
    return per.select("client_id", "category", "revenue", share.alias("share"))


def top_clients_per_category_report(tx: DataFrame, products: DataFrame, k: int = 3,
                                    start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    joined = with_products(tx.where(in_range(start, end)), products).where(F.col("category").isNotNull())
    per = joined.groupBy("category", "client_id").agg(money_sum(line_amount()).alias("revenue"))
    per = per.where(F.col("revenue").isNotNull())
    return rank_within(per, ["category"], "revenue", k).select("category", "client_id", "revenue", "rank")


def daily_sales_moving_average_report(tx: DataFrame, days: int = 7) -> DataFrame:
    """Every calendar day between the first and last sale, with a trailing ``days``-day mean.

    The trailing mean is computed by sending each day's total to the ``days`` days it
    contributes to and grouping by target day, which keeps the work distributed (no
    single-partition window over the calendar).
    """
    bounds = tx.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"), "lo", "hi")
    daily = tx.groupBy("date").agg(
        F.sum(line_amount()).alias("_rev"), F.count("*").alias("lines")
    )
    filled = calendar.join(daily, "date", "left").select(
        "date", "lo", "hi",
        F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )
    spread = filled.select(
        F.explode(F.sequence(F.col("date"), F.least(F.date_add("date", days - 1), F.col("hi")))).alias("target"),
        "revenue",
    )
    trailing = spread.groupBy(F.col("target").alias("date")).agg(
        (F.sum(F.col("revenue").cast("double")) / F.count("*")).alias("avg_7d")
    )
    return filled.join(trailing, "date").select("date", "revenue", "lines", "avg_7d")


def returns_by_category_report(tx: DataFrame, products: DataFrame) -> DataFrame:
    returns = with_products(tx.where(F.col("prod_qty") < 0), products, "left")
    returns = returns.withColumn("month", F.trunc("date", "month"))
    return returns.groupBy("month", "category").agg(
        F.count("*").alias("return_lines"),
        (-F.sum("prod_qty")).cast("bigint").alias("units"),
        (-F.sum(line_amount())).cast(MONEY).alias("refund"),
    )


def orphan_product_lines_report(tx: DataFrame, products: DataFrame) -> DataFrame:
    orphans = join_reference(tx, products.select("prod_id"), "prod_id", "left_anti")
    return orphans.groupBy("prod_id").agg(
        F.count("*").alias("lines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("prod_qty").cast("bigint").alias("units"),
        F.count_distinct("client_id").alias("clients"),
    )


def client_purchase_span_report(tx: DataFrame) -> DataFrame:
    return tx.groupBy("client_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("active_days"),
        F.count("*").alias("lines"),
        money_sum(line_amount()).alias("revenue"),
    )


def sales_year_over_year_report(tx: DataFrame) -> DataFrame:
    monthly = tx.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        money_sum(line_amount()).alias("revenue")
    )
    prev = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, ["year", "month"], "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return joined.select("year", "month", "revenue", "prev_revenue", growth.alias("growth"))


def client_retention_cohorts_report(tx: DataFrame) -> DataFrame:
    active = tx.select("client_id", F.trunc("date", "month").alias("month")).distinct()
    cohorts = active.groupBy("client_id").agg(F.min("month").alias("cohort"))
    offsets = active.join(cohorts, "client_id").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"), "client_id"
    )
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count("*").alias("active_clients"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    last = active.agg(F.max("month")).scalar()
    grid = sizes.select(
        "cohort", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int"))).alias("month_offset"),
    )
    out = grid.join(counts, ["cohort", "month_offset"], "left").select(
        "cohort", "month_offset", "cohort_size",
        F.coalesce("active_clients", F.lit(0)).cast("bigint").alias("active_clients"),
    )
    return out.withColumn("retention", F.col("active_clients") / F.col("cohort_size"))


def client_rfm_scores_report(tx: DataFrame) -> DataFrame:
    # The per-client table is written once: it feeds the reference day and all three ranks.
    per = materialize(tx.groupBy("client_id").agg(
        F.max("date").alias("_last"),
        F.count_distinct("date").alias("frequency"),
        F.coalesce(money_sum(line_amount()), F.lit(0).cast(MONEY)).alias("monetary"),
    ))
    ref_day = per.agg(F.max("_last")).scalar()
    per = per.select("client_id", F.datediff(ref_day, "_last").alias("recency_days"), "frequency", "monetary")
    specs = [("recency_days", True, "_rr"), ("frequency", False, "_fr"), ("monetary", False, "_mr")]
    ranked = global_ranks(per, specs, materialized=True)
    ranked = ranked.withColumn("_n", per.agg(F.count("*")).scalar())

    def score(r):
        return (F.lit(5) - F.floor(F.lit(5) * (F.col(r) - 1) / F.col("_n"))).cast("int")

    return ranked.select(
        "client_id", "recency_days", "frequency", "monetary",
        score("_rr").alias("r_score"), score("_fr").alias("f_score"), score("_mr").alias("m_score"),
    )


#: Most products of a basket whose pairs are listed one by one.
LISTED_BASKET = 64
#: About as many products share a side of the tables in which the pairs of larger baskets are counted.
PRODUCT_BLOCK = 4096


def _frequent_pairs(min_support: int):
    """Counts the pairs between two blocks of products in one table: those of large baskets, given as lists of
    products, and those already counted in small ones."""

    def count(key, lists: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        parts = [lists[lists["_block"] == block] for block in key]
        products = [np.unique(np.concatenate([pairs[c].to_numpy(), *part["_items"]])) for c, part in zip(("_p", "_q"), parts, strict=True)]
        counts = np.zeros([len(p) for p in products], np.int32)
        counts[np.searchsorted(products[0], pairs["_p"]), np.searchsorted(products[1], pairs["_q"])] = pairs["_n"].to_numpy()
        others = dict(zip(zip(parts[1]["client_id"], parts[1]["_day"]), parts[1]["_items"]))
        for client, day, items in zip(parts[0]["client_id"], parts[0]["_day"], parts[0]["_items"]):
            if (client, day) in others:
                counts[np.ix_(np.searchsorted(products[0], items), np.searchsorted(products[1], others[client, day]))] += 1
        rows, columns = np.nonzero(counts >= min_support)
        p, q = products[0][rows], products[1][columns]
        out = pd.DataFrame({"prod_a": np.minimum(p, q), "prod_b": np.maximum(p, q), "support": counts[rows, columns].astype("int64")})
        # within one block, the table has each pair of a large basket twice
        return out[p < q] if key[0] == key[1] else out

    return count


def product_affinity_report(tx: DataFrame, min_support: int = 50, block: int = LISTED_BASKET,
                            product_block: int = PRODUCT_BLOCK) -> DataFrame:
    """Product pairs bought in the same basket (client, day) at least ``min_support`` times.

    Apriori pruning first: a pair can only reach the support threshold when both products
    do, so baskets are reduced to their frequent products before pairs are formed. Baskets of up to
    ``block`` products are joined with themselves. The pairs of a larger basket grow with the square of its size and
    are never listed: products are divided into blocks, and one task counts all pairs between two blocks in memory.
    """
    items = materialize(tx.where(F.col("prod_qty") > 0).select("client_id", "date", "prod_id").distinct())
    basket_count = items.select("client_id", "date").distinct().agg(F.count("*")).scalar()
    n_item = items.groupBy("prod_id").agg(F.count("*").alias("n"))
    frequent = materialize(n_item.where(F.col("n") >= min_support).select("prod_id"))
    blocks = max(1, -(-frequent.count() // product_block))
    kept = join_reference(items, frequent, "prod_id", "left_semi")
    # a basket has each product once, so this window holds no more rows than there are products
    kept = kept.withColumn("_size", F.count("*").over(Window.partitionBy("client_id", "date")))

    def block_of(c: str) -> F.Column:
        return F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int")

    small = kept.where(F.col("_size").between(2, block))
    a = small.select("client_id", "date", F.col("prod_id").alias("prod_a"))
    b = small.select("client_id", "date", F.col("prod_id").alias("prod_b"))
    pairs = a.join(b, ["client_id", "date"]).where(F.col("prod_a") < F.col("prod_b"))
    pairs = pairs.groupBy("prod_a", "prod_b").agg(F.count("*").alias("_n"))
    ordered = block_of("prod_a") <= block_of("prod_b")
    pairs = pairs.select(
        F.least(block_of("prod_a"), block_of("prod_b")).alias("_i"), F.greatest(block_of("prod_a"), block_of("prod_b")).alias("_j"),
        F.when(ordered, F.col("prod_a")).otherwise(F.col("prod_b")).alias("_p"),
        F.when(ordered, F.col("prod_b")).otherwise(F.col("prod_a")).alias("_q"), "_n",
    )
    # at most the products of one block in a list
    lists = kept.where(F.col("_size") > block).groupBy("client_id", F.unix_date("date").alias("_day"), block_of("prod_id").alias("_block"))
    lists = lists.agg(F.collect_list("prod_id").alias("_items")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    lists = lists.select(F.least("_block", "_other").alias("_i"), F.greatest("_block", "_other").alias("_j"),
                         "_block", "client_id", "_day", "_items")
    support = lists.groupBy("_i", "_j").cogroup(pairs.groupBy("_i", "_j")).applyInPandas(
        _frequent_pairs(min_support), "prod_a bigint, prod_b bigint, support bigint")
    na = n_item.select(F.col("prod_id").alias("prod_a"), F.col("n").alias("n_a"))
    nb = n_item.select(F.col("prod_id").alias("prod_b"), F.col("n").alias("n_b"))
    out = support.join(na, "prod_a").join(nb, "prod_b").withColumn("_B", basket_count)
    return out.select(
        "prod_a", "prod_b", "support",
        (F.col("support") / F.col("n_a")).alias("confidence_ab"),
        (F.col("support") / F.col("n_b")).alias("confidence_ba"),
        (F.col("support") * F.col("_B") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def top_products_per_category_report(tx: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    joined = with_products(tx, products).where(F.col("category").isNotNull())
    per = joined.groupBy("category", "prod_id").agg(money_sum(line_amount()).alias("revenue"))
    per = per.where(F.col("revenue").isNotNull())
    totals = per.groupBy("category").agg(F.sum("revenue").alias("_total"))
    top = rank_within(per, ["category"], "revenue", k)
    share = F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double"))
    return top.join(totals, "category").select("category", "prod_id", "revenue", "rank", share.alias("share"))


def month_close_restatements_report(tx: DataFrame, close_day: int = 5) -> DataFrame:
    month = F.trunc("date", "month")
    close = utc_midnight(F.date_add(F.add_months(month, 1), close_day - 1))
    on_time = F.col("recorded_at") < close
    out = tx.groupBy(month.alias("month")).agg(
        money_sum(F.when(on_time, line_amount())).alias("closed_revenue"),
        money_sum(line_amount()).alias("final_revenue"),
        F.count(F.when(~on_time, 1)).alias("late_lines"),
    )
    restatement = (F.coalesce("final_revenue", F.lit(0)) - F.coalesce("closed_revenue", F.lit(0))).cast(MONEY)
    return out.withColumn("restatement", restatement)


def dedupe_transaction_lines(tx: DataFrame) -> DataFrame:
    cols = ["date", "client_id", "prod_id", "prod_price", "prod_qty", "recorded_at"]
    return tx.groupBy(*cols).agg(F.count("*").alias("copies"))


def approx_sales_quantiles_report(tx: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    joined = with_products(tx, products).withColumn("_amount", line_amount().cast("double"))
    joined = joined.where(F.col("_amount").isNotNull())
    q = F.percentile_approx("_amount", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("category").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("category", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                      F.col("_q")[2].alias("q99"))


def approx_distinct_clients_per_month_report(tx: DataFrame, products: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct clients by HyperLogLog sketches, which stay as small as their groups; error about 1 %."""
    joined = with_products(tx, products).withColumn("month", F.trunc("date", "month"))
    return joined.groupBy("month", "category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", log_size)).cast("double").alias("approx_clients")
    )


SAMPLE_FRACTION = 0.01


def sample_lines(tx: DataFrame, row_key: list[Column], fraction: float = SAMPLE_FRACTION, seed: int = 20200101) -> DataFrame:
    """Each line is kept when the hash of its ``row_key`` and the seed is in the lowest ``fraction``, so every
    month is sampled at that rate and the same rows give the same sample, however they are partitioned.
    Rows carry their inverse-probability weight."""
    scale = 1_000_000
    kept = F.pmod(F.xxhash64(*row_key, F.lit(seed)), F.lit(scale)) < round(fraction * scale)
    return tx.where(kept).withColumn("sample_weight", F.lit(1.0 / fraction))


# --- jobs over a data folder -------------------------------------------------------------


def _tx(spark, data_dir):
    return tables.read_transactions(spark, data_dir)


def _products(spark, data_dir):
    return tables.read_products(spark, data_dir)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales_report(_tx(spark, data_dir))


def client_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_category_sales_report(_tx(spark, data_dir), _products(spark, data_dir))


def monthly_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_category_rollup_report(_tx(spark, data_dir), _products(spark, data_dir))


def client_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_category_totals_report(_tx(spark, data_dir), _products(spark, data_dir))


def top_clients_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_clients_per_category_report(_tx(spark, data_dir), _products(spark, data_dir))


def daily_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales_moving_average_report(_tx(spark, data_dir))


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_by_category_report(_tx(spark, data_dir), _products(spark, data_dir))


def orphan_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_product_lines_report(_tx(spark, data_dir), _products(spark, data_dir))


def client_purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_purchase_span_report(_tx(spark, data_dir))


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_year_over_year_report(_tx(spark, data_dir))


def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_retention_cohorts_report(_tx(spark, data_dir))


def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_rfm_scores_report(_tx(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_affinity_report(_tx(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_per_category_report(_tx(spark, data_dir), _products(spark, data_dir))


def month_close_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_close_restatements_report(_tx(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated ledger (with copy counts) as a parquet table and return it."""
    out_dir = out_dir or new_run_folder(spark, "dedupe_transactions")
    dedupe_transaction_lines(_tx(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_sales_quantiles_report(_tx(spark, data_dir), _products(spark, data_dir))


def approx_distinct_clients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_clients_per_month_report(_tx(spark, data_dir), _products(spark, data_dir))


def sample_transactions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of the till lines, drawn by where each line stands in its file."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return sample_lines(_tx(spark, data_dir), place)


# --- reference SQL (DuckDB, tables registered as views under their names) -----------------


DAILY_SALES_SQL = """
SELECT date, CAST(sum(prod_qty * prod_price) AS DECIMAL(38,2)) AS ventes
FROM shop_transactions
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
GROUP BY date
"""

CLIENT_CATEGORY_SALES_SQL = """
SELECT * FROM (
  SELECT t.client_id,
         CAST(sum(CASE WHEN lower(p.prod_type) = 'meuble' THEN t.prod_qty * t.prod_price END) AS DECIMAL(38,2)) AS ventes_meubles,
         CAST(sum(CASE WHEN lower(p.prod_type) = 'deco' THEN t.prod_qty * t.prod_price END) AS DECIMAL(38,2)) AS ventes_deco
  FROM shop_transactions t JOIN product_nomenclature p ON t.prod_id = p.prod_id
  WHERE t.date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
  GROUP BY t.client_id)
WHERE ventes_meubles IS NOT NULL OR ventes_deco IS NOT NULL
"""

MONTHLY_CATEGORY_ROLLUP_SQL = """
WITH j AS (
  SELECT date_trunc('month', t.date)::DATE AS month, lower(p.prod_type) AS category,
         t.prod_qty * t.prod_price AS amount
  FROM shop_transactions t JOIN product_nomenclature p ON t.prod_id = p.prod_id)
SELECT month, category, 'category' AS level, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM j GROUP BY month, category
UNION ALL
SELECT month, NULL, 'month', CAST(sum(amount) AS DECIMAL(38,2)), count(*) FROM j GROUP BY month
UNION ALL
SELECT NULL, NULL, 'total', CAST(sum(amount) AS DECIMAL(38,2)), count(*) FROM j
"""

CLIENT_CATEGORY_TOTALS_SQL = """
WITH per AS (
  SELECT t.client_id, lower(p.prod_type) AS category,
         CAST(sum(t.prod_qty * t.prod_price) AS DECIMAL(38,2)) AS revenue
  FROM shop_transactions t JOIN product_nomenclature p ON t.prod_id = p.prod_id
  WHERE t.date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
  GROUP BY 1, 2),
tot AS (SELECT client_id, sum(revenue) AS total FROM per GROUP BY 1)
SELECT per.client_id, category, revenue,
       CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM per JOIN tot USING (client_id)
"""

TOP_CLIENTS_PER_CATEGORY_SQL = """
WITH per AS (
  SELECT lower(p.prod_type) AS category, t.client_id,
         CAST(sum(t.prod_qty * t.prod_price) AS DECIMAL(38,2)) AS revenue
  FROM shop_transactions t JOIN product_nomenclature p ON t.prod_id = p.prod_id
  WHERE t.date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31' AND p.prod_type IS NOT NULL
  GROUP BY 1, 2 HAVING sum(t.prod_qty * t.prod_price) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS BIGINT) AS rank FROM per)
SELECT category, client_id, revenue, rank FROM r WHERE rank <= 3
"""

DAILY_SALES_MOVING_AVERAGE_SQL = """
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM shop_transactions),
cal AS (SELECT CAST(d AS DATE) AS date FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
daily AS (SELECT date, sum(prod_qty * prod_price) AS rev, count(*) AS lines FROM shop_transactions GROUP BY date),
f AS (SELECT cal.date, CAST(coalesce(daily.rev, 0) AS DECIMAL(38,2)) AS revenue,
             CAST(coalesce(daily.lines, 0) AS BIGINT) AS lines
      FROM cal LEFT JOIN daily USING (date))
SELECT date, revenue, lines,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM f
"""

RETURNS_BY_CATEGORY_SQL = """
SELECT date_trunc('month', t.date)::DATE AS month, lower(p.prod_type) AS category,
       count(*) AS return_lines, CAST(-sum(t.prod_qty) AS BIGINT) AS units,
       CAST(-sum(t.prod_qty * t.prod_price) AS DECIMAL(38,2)) AS refund
FROM shop_transactions t LEFT JOIN product_nomenclature p ON t.prod_id = p.prod_id
WHERE t.prod_qty < 0
GROUP BY 1, 2
"""

ORPHAN_PRODUCT_LINES_SQL = """
SELECT prod_id, count(*) AS lines, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(prod_qty) AS BIGINT) AS units, count(DISTINCT client_id) AS clients
FROM shop_transactions t
WHERE NOT EXISTS (SELECT 1 FROM product_nomenclature p WHERE p.prod_id = t.prod_id)
GROUP BY prod_id
"""

CLIENT_PURCHASE_SPAN_SQL = """
SELECT client_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days, count(*) AS lines,
       CAST(sum(prod_qty * prod_price) AS DECIMAL(38,2)) AS revenue
FROM shop_transactions GROUP BY client_id
"""

SALES_YEAR_OVER_YEAR_SQL = """
WITH m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
                  CAST(sum(prod_qty * prod_price) AS DECIMAL(38,2)) AS revenue
           FROM shop_transactions GROUP BY 1, 2)
SELECT m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
"""

CLIENT_RETENTION_COHORTS_SQL = """
WITH act AS (SELECT DISTINCT client_id, date_trunc('month', date)::DATE AS month FROM shop_transactions),
coh AS (SELECT client_id, min(month) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY 1),
last AS (SELECT max(month) AS last FROM act),
grid AS (SELECT cohort, cohort_size, CAST(o AS INTEGER) AS month_offset
         FROM sizes, last, range(0, datediff('month', cohort, last) + 1) r(o)),
cnt AS (SELECT coh.cohort, CAST(datediff('month', coh.cohort, act.month) AS INTEGER) AS month_offset,
               count(*) AS active_clients
        FROM act JOIN coh USING (client_id) GROUP BY 1, 2)
SELECT grid.cohort, grid.month_offset, grid.cohort_size,
       CAST(coalesce(cnt.active_clients, 0) AS BIGINT) AS active_clients,
       coalesce(cnt.active_clients, 0) / grid.cohort_size AS retention
FROM grid LEFT JOIN cnt USING (cohort, month_offset)
"""

CLIENT_RFM_SCORES_SQL = """
WITH ref AS (SELECT max(date) AS d FROM shop_transactions),
per AS (SELECT client_id, CAST((SELECT d FROM ref) - max(date) AS INTEGER) AS recency_days,
               count(DISTINCT date) AS frequency,
               CAST(coalesce(sum(prod_qty * prod_price), 0) AS DECIMAL(38,2)) AS monetary
        FROM shop_transactions GROUP BY client_id),
r AS (SELECT *, rank() OVER (ORDER BY recency_days ASC) AS rr, rank() OVER (ORDER BY frequency DESC) AS fr,
             rank() OVER (ORDER BY monetary DESC) AS mr, count(*) OVER () AS n FROM per)
SELECT client_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM r
"""

PRODUCT_AFFINITY_SQL = """
WITH items AS (SELECT DISTINCT client_id, date, prod_id FROM shop_transactions WHERE prod_qty > 0),
b AS (SELECT count(*) AS nb FROM (SELECT DISTINCT client_id, date FROM items)),
n AS (SELECT prod_id, count(*) AS n FROM items GROUP BY 1),
s AS (SELECT a.prod_id AS prod_a, c.prod_id AS prod_b, count(*) AS support
      FROM items a JOIN items c ON a.client_id = c.client_id AND a.date = c.date AND a.prod_id < c.prod_id
      GROUP BY 1, 2 HAVING count(*) >= 50)
SELECT prod_a, prod_b, support, support / na.n AS confidence_ab, support / nb.n AS confidence_ba,
       support * (SELECT nb FROM b) / (na.n * nb.n) AS lift
FROM s JOIN n na ON na.prod_id = s.prod_a JOIN n nb ON nb.prod_id = s.prod_b
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH per AS (
  SELECT lower(p.prod_type) AS category, t.prod_id,
         CAST(sum(t.prod_qty * t.prod_price) AS DECIMAL(38,2)) AS revenue
  FROM shop_transactions t JOIN product_nomenclature p ON t.prod_id = p.prod_id
  WHERE p.prod_type IS NOT NULL
  GROUP BY 1, 2 HAVING sum(t.prod_qty * t.prod_price) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS BIGINT) AS rank,
             sum(revenue) OVER (PARTITION BY category) AS total FROM per)
SELECT category, prod_id, revenue, rank,
       CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM r WHERE rank <= 10
"""

MONTH_CLOSE_RESTATEMENTS_SQL = """
WITH l AS (SELECT date_trunc('month', date)::DATE AS month, recorded_at, prod_qty * prod_price AS amount,
                  CAST(date_trunc('month', date)::DATE + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP) AS close
           FROM shop_transactions)
SELECT month,
       CAST(sum(amount) FILTER (WHERE recorded_at::TIMESTAMP < close) AS DECIMAL(38,2)) AS closed_revenue,
       CAST(sum(amount) AS DECIMAL(38,2)) AS final_revenue,
       count(*) FILTER (WHERE recorded_at::TIMESTAMP >= close) AS late_lines,
       CAST(coalesce(sum(amount), 0) - coalesce(sum(amount) FILTER (WHERE recorded_at::TIMESTAMP < close), 0) AS DECIMAL(38,2)) AS restatement
FROM l GROUP BY month
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT date, client_id, prod_id, prod_price, prod_qty, recorded_at, count(*) AS copies
FROM shop_transactions GROUP BY ALL
"""
