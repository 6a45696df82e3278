import pytest

from mentiongraph.plans import sales

from .helpers import assert_same_rows, duck

TABLES = ["shop_transactions", "product_nomenclature"]

CASES = [
    (sales.daily_sales, sales.DAILY_SALES_SQL),
    (sales.client_category_sales, sales.CLIENT_CATEGORY_SALES_SQL),
    (sales.monthly_category_rollup, sales.MONTHLY_CATEGORY_ROLLUP_SQL),
    (sales.client_category_totals, sales.CLIENT_CATEGORY_TOTALS_SQL),
    (sales.top_clients_per_category, sales.TOP_CLIENTS_PER_CATEGORY_SQL),
    (sales.daily_sales_moving_average, sales.DAILY_SALES_MOVING_AVERAGE_SQL),
    (sales.returns_by_category, sales.RETURNS_BY_CATEGORY_SQL),
    (sales.orphan_product_lines, sales.ORPHAN_PRODUCT_LINES_SQL),
    (sales.client_purchase_span, sales.CLIENT_PURCHASE_SPAN_SQL),
    (sales.sales_year_over_year, sales.SALES_YEAR_OVER_YEAR_SQL),
    (sales.client_retention_cohorts, sales.CLIENT_RETENTION_COHORTS_SQL),
    (sales.client_rfm_scores, sales.CLIENT_RFM_SCORES_SQL),
    (sales.product_affinity, sales.PRODUCT_AFFINITY_SQL),
    (sales.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (sales.month_close_restatements, sales.MONTH_CLOSE_RESTATEMENTS_SQL),
    (sales.dedupe_transactions, sales.DEDUPE_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_sales_report_matches_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    got = query(spark, folder).collect()
    assert_same_rows(got, duck(folder, TABLES, sql))
