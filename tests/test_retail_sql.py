"""Retail jobs against plain SQL statements of their results."""

from __future__ import annotations

import pytest

from riverbank.plans import retail, retail_sql
from tests.helpers import assert_same, duck

CASES = [
    ("stg_categories", retail.stg_categories, retail_sql.STG_CATEGORIES_SQL, ()),
    ("stg_orders", retail.stg_orders, retail_sql.STG_ORDERS_SQL, ()),
    ("stg_order_items", retail.stg_order_items, retail_sql.STG_ORDER_ITEMS_SQL, ()),
    ("stg_products", retail.stg_products, retail_sql.STG_PRODUCTS_SQL, ()),
    ("stg_reviews", retail.stg_reviews, retail_sql.STG_REVIEWS_SQL, ()),
    ("stg_inventory_logs", retail.stg_inventory_logs, retail_sql.STG_INVENTORY_LOGS_SQL, ()),
    ("order_details", retail.order_details_table, retail_sql.ORDER_DETAILS_SQL, ("_loaded_at",)),
    ("order_details_by_item_id", retail.order_details_by_item_id_table, retail_sql.ORDER_DETAILS_BY_ITEM_ID_SQL,
     ("_loaded_at",)),
    ("daily_sales", retail.daily_sales_table, retail_sql.DAILY_SALES_SQL, ()),
    ("daily_sales_by_item_id", retail.daily_sales_by_item_id_table, retail_sql.DAILY_SALES_BY_ITEM_ID_SQL, ()),
    ("category_daily_sales", retail.category_daily_sales, retail_sql.CATEGORY_DAILY_SALES_SQL, ()),
    ("product_sales_summary", retail.product_sales_summary, retail_sql.PRODUCT_SALES_SUMMARY_SQL, ()),
    ("top_products_per_category", retail.top_products_per_category, retail_sql.TOP_PRODUCTS_PER_CATEGORY_SQL, ()),
    ("customer_order_summary", retail.customer_order_summary, retail_sql.CUSTOMER_ORDER_SUMMARY_SQL, ()),
    ("segment_monthly_revenue", retail.segment_monthly_revenue, retail_sql.SEGMENT_MONTHLY_REVENUE_SQL, ()),
    ("orders_not_null_failures", retail.orders_not_null_failures, retail_sql.ORDERS_NOT_NULL_FAILURES_SQL, ()),
    ("orders_unique_failures", retail.orders_unique_failures, retail_sql.ORDERS_UNIQUE_FAILURES_SQL, ()),
    ("orders_duplicate_counts", retail.orders_duplicate_counts, retail_sql.ORDERS_DUPLICATE_COUNTS_SQL, ()),
    ("orders_customer_relationship", retail.orders_customer_relationship,
     retail_sql.ORDERS_CUSTOMER_RELATIONSHIP_SQL, ()),
    ("orders_quality_report", retail.orders_quality_report, retail_sql.ORDERS_QUALITY_REPORT_SQL, ()),
    ("categories_freshness", retail.categories_freshness, retail_sql.CATEGORIES_FRESHNESS_SQL, ()),
    ("customer_duplicate_emails", retail.customer_duplicate_emails, retail_sql.CUSTOMER_DUPLICATE_EMAILS_SQL, ()),
    ("order_line_mismatches", retail.order_line_mismatches, retail_sql.ORDER_LINE_MISMATCHES_SQL, ()),
    ("customers_incremental_append", retail.customers_incremental_append,
     retail_sql.CUSTOMERS_INCREMENTAL_APPEND_SQL, ()),
    ("customers_append_monthly_replay", retail.customers_append_monthly_replay,
     retail_sql.CUSTOMERS_APPEND_MONTHLY_REPLAY_SQL, ()),
    ("categories_incremental_merge", retail.categories_incremental_merge,
     retail_sql.CATEGORIES_INCREMENTAL_MERGE_SQL, ()),
    ("orders_latest_version", retail.orders_latest_version, retail_sql.ORDERS_LATEST_VERSION_SQL, ()),
    ("orders_upsert_by_version", retail.orders_upsert_by_version, retail_sql.ORDERS_UPSERT_BY_VERSION_SQL, ()),
    ("product_review_summary", retail.product_review_summary, retail_sql.PRODUCT_REVIEW_SUMMARY_SQL, ()),
    ("product_stock_ledger", retail.product_stock_ledger, retail_sql.PRODUCT_STOCK_LEDGER_SQL, ()),
    ("inventory_running_balance", retail.inventory_running_balance, retail_sql.INVENTORY_RUNNING_BALANCE_SQL, ()),
    ("retail_warehouse_build", retail.retail_warehouse_build, retail_sql.DAILY_SALES_SQL, ()),
    ("inventory_negative_stock", retail.inventory_negative_stock, retail_sql.INVENTORY_NEGATIVE_STOCK_SQL, ()),
    ("reviews_rating_distribution", retail.reviews_rating_distribution,
     retail_sql.REVIEWS_RATING_DISTRIBUTION_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql, drop):
    assert_same(job(spark, sf001), duck(sf001), sql, drop)


# Latest-version jobs may pick any of several different rows tied on the
# newest version; on the odd rows they are checked by key and version, and
# every chosen row must be a row of the source.
TIED = {"orders_latest_version", "orders_upsert_by_version"}
ODD_CASES = [c for c in CASES if c[0] not in TIED]


@pytest.mark.parametrize("name,job,sql,drop", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, drop):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, drop)


@pytest.mark.parametrize("name,job,sql,drop", [c for c in CASES if c[0] in TIED], ids=sorted(TIED))
def test_latest_versions_on_odd_rows(spark, odd_dir, name, job, sql, drop):
    con = duck(odd_dir)
    result = job(spark, odd_dir)
    keys = result.select("order_id", "updated_at")
    assert_same(keys, con, f"SELECT order_id, updated_at FROM ({sql})")
    source = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    assert result.exceptAll(source).isEmpty()
