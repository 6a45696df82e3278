"""What clients buy, bring back and may buy next, and the cleaned sales table that such reports start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import join_reference
from ..operators.ranking import global_rank
from ..sources import tables
from ..workspace import materialize, new_run_folder
from .sales import MONEY, line_amount

PURCHASE = ["client_id", "prod_id"]


def match_returned_units(tx: DataFrame) -> DataFrame:
    """Each returned unit with the day it was sold: the oldest unit of that product that the client still had.

    Units are never listed. Per client and product, the running totals of units sold and of units taken
    back number them, and the two sequences are cut at each other's ends: every piece belongs to one day of
    sale and one of return. Returns that find nothing to take back are the most by which returns have ever
    exceeded sales. They have no ``sale_date``. Lines without a date or quantity are left out.
    """
    units = F.col("prod_qty").cast("long")
    lines = tx.where("date is not null and prod_qty != 0")
    # most clients bring nothing back, and what they bought needs no sorting
    brought_back = lines.where("prod_qty < 0").select(*(F.col(k).alias(f"_{k}") for k in PURCHASE)).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in PURCHASE]
    days = lines.join(brought_back, same, "left_semi").groupBy(*PURCHASE, "date").agg(
        F.sum(F.greatest(units, F.lit(0))).alias("sold"), F.sum(F.greatest(-units, F.lit(0))).alias("returned")
    )
    by_day = Window.partitionBy(*PURCHASE).orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({"_sold": F.sum("sold").over(so_far), "_returned": F.sum("returned").over(so_far)})
    days = days.withColumn("_unmatched", F.greatest(F.lit(0), F.max(F.col("_returned") - F.col("_sold")).over(so_far)))
    days = days.withColumn("unmatched", F.col("_unmatched") - F.lag("_unmatched", 1, 0).over(by_day))

    sale = F.struct(F.col("_sold").alias("end"), F.when(F.col("sold") > 0, F.col("date")).alias("sale_date"), F.lit(None).cast("date").alias("return_date"))
    taken_back = F.struct(
        (F.col("_returned") - F.col("_unmatched")).alias("end"), F.lit(None).cast("date").alias("sale_date"),
        F.when(F.col("returned") > F.col("unmatched"), F.col("date")).alias("return_date"),
    )
    ends = days.select(*PURCHASE, F.explode(F.array(sale, taken_back)).alias("e")).select(*PURCHASE, "e.*")
    ends = ends.where("sale_date is not null or return_date is not null")
    ends = ends.groupBy(*PURCHASE, "end").agg(F.min("sale_date").alias("sale_date"), F.min("return_date").alias("return_date"))
    by_end = Window.partitionBy(*PURCHASE).orderBy("end")
    rest = by_end.rowsBetween(0, Window.unboundedFollowing)
    matched = ends.select(
        *PURCHASE, F.min("return_date").over(rest).alias("return_date"), F.min("sale_date").over(rest).alias("sale_date"),
        (F.col("end") - F.lag("end", 1, 0).over(by_end)).alias("units"),
    ).where("return_date is not null")
    alone = days.where("unmatched > 0").select(*PURCHASE, F.col("date").alias("return_date"), F.lit(None).cast("date").alias("sale_date"), F.col("unmatched").alias("units"))
    return matched.unionByName(alone).withColumn("days_kept", F.datediff("return_date", "sale_date"))


def recommend(tx: DataFrame, k: int = 5) -> DataFrame:
    """For every client, the ``k`` products with the most buyers among those that the client has not bought.

    Products are numbered from the most to the least bought. In the ascending numbers of a client's
    products, number minus position says how many better products are missing. So the numbers of the
    missing ones follow from counts, and no client is paired with products that aren't recommended.
    """
    bought = tx.where("prod_qty > 0 and client_id is not null and prod_id is not null").select(*PURCHASE).distinct()
    bought = materialize(bought)
    buyers = bought.groupBy("prod_id").agg(F.count("*").alias("buyers"))
    order = F.struct("buyers", "prod_id")
    places = materialize(global_rank(buyers.withColumn("_order", order), "_order", rank_col="place").select("prod_id", "place"))
    # a client has each product once, so this window holds no more rows than there are products
    position = F.row_number().over(Window.partitionBy("client_id").orderBy("place"))
    missing = join_reference(bought, places, "prod_id").select("client_id", (F.col("place") - position).alias("missing"))
    free = [(F.lit(i) + F.count_if(F.col("missing") < i)).alias(str(i)) for i in range(1, k + 1)]
    chosen = missing.groupBy("client_id").agg(F.array(*free).alias("free"))
    chosen = chosen.select("client_id", F.posexplode("free").alias("rank", "place"))
    return join_reference(chosen, places, "place").select("client_id", "prod_id", (F.col("rank") + 1).cast("int").alias("rank"))


def product_categories(products: DataFrame) -> DataFrame:
    """(prod_id, category) of the products whose rows agree on one category, whatever its case and padding."""
    category = F.regexp_replace(F.lower("prod_type"), r"^\s+|\s+$", "")
    typed = products.select("prod_id", category.alias("category")).where("category != ''")
    agreed = typed.groupBy("prod_id").agg(F.min("category").alias("category"), F.max("category").alias("_last"))
    return agreed.where("category = _last").drop("_last")


# --- jobs over a data folder -------------------------------------------------------------


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_returned_units(tables.read_transactions(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend(tables.read_transactions(spark, data_dir))


def sales_mart_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each distinct till line once, with its amount and category, to ``out_dir/sales``.

    Lines without a price or a quantity go to ``out_dir/quarantine``. Earlier output of both is replaced.
    """
    out_dir = out_dir or new_run_folder(spark, "sales_mart")
    lines, products = tables.read_transactions(spark, data_dir), tables.read_products(spark, data_dir)
    complete = F.col("prod_price").isNotNull() & F.col("prod_qty").isNotNull()
    sales = join_reference(lines.where(complete).distinct(), product_categories(products), "prod_id", "left")
    sales = sales.select(*lines.columns, "category", line_amount().cast(MONEY).alias("amount"))
    sales.write.mode("overwrite").parquet(f"{out_dir}/sales")
    lines.where(~complete).distinct().write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/sales")


# --- reference SQL (DuckDB) over the raw tables, for tests ----------------------------------

SALES_MART_SQL = r"""
WITH types AS (
  SELECT prod_id, list(DISTINCT regexp_replace(lower(prod_type), '^\s+|\s+$', '', 'g'))
         FILTER (WHERE regexp_replace(lower(prod_type), '^\s+|\s+$', '', 'g') <> '') AS kinds
  FROM product_nomenclature GROUP BY prod_id)
SELECT l.*, CASE WHEN len(kinds) = 1 THEN kinds[1] END AS category, CAST(prod_qty * prod_price AS DECIMAL(38, 2)) AS amount
FROM (SELECT DISTINCT date, client_id, prod_id, prod_price, prod_qty, recorded_at FROM shop_transactions) l
LEFT JOIN types t ON t.prod_id = l.prod_id
WHERE prod_price IS NOT NULL AND prod_qty IS NOT NULL
"""
