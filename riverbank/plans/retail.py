"""Retail warehouse jobs.

The raw operational tables of the shop (one Parquet dataset each in a
landing folder) are staged as views, loaded incrementally, joined into
order details and aggregated into marts and data tests.  Each function
here is a job: it takes the session and the landing folder and returns the
job's result as a DataFrame.  Jobs that persist tables create them in a
namespace of their own, so two runs of a job never share state unless the
caller passes the same namespace.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel
from pyspark.util import inheritable_thread_target

from riverbank.operators import customers as customer_ops
from riverbank.operators import baskets, history, incremental, marts, orders as order_ops, products, quality
from riverbank.operators.joins import order_details
from riverbank.operators import staging as staging_ops
from riverbank.operators.staging import CATEGORY_CHANGE_COLUMNS, CUSTOMER_COLUMNS, project
from riverbank.session import fresh_namespace, use_utc
from riverbank.sinks.tables import (
    publish_lasting_view,
    publish_table,
    publish_view,
    register_files_view,
    replace_table_from,
    select_sql,
)
from riverbank.sources.files import read_source, source_path

RAW_TABLES = [
    "raw_categories", "category_changes", "raw_customers", "raw_products", "raw_orders",
    "raw_order_items", "raw_reviews", "raw_inventory_logs",
]

# Column lists and renames of each staging model, for the view SQL.
STAGING_SQL = {
    "stg_categories": ("raw_categories", staging_ops.CATEGORY_COLUMNS, {}),
    "stg_orders": ("raw_orders", staging_ops.ORDER_COLUMNS, staging_ops.ORDER_RENAMES),
    "stg_order_items": ("raw_order_items", staging_ops.ORDER_ITEM_COLUMNS, {}),
    "stg_products": ("raw_products", staging_ops.PRODUCT_COLUMNS, {}),
    "stg_reviews": ("raw_reviews", staging_ops.REVIEW_COLUMNS, staging_ops.REVIEW_RENAMES),
    "stg_inventory_logs": ("raw_inventory_logs", staging_ops.INVENTORY_COLUMNS, staging_ops.INVENTORY_RENAMES),
}

# Run parameters of the incremental loads.
CUSTOMERS_FIRST_LOAD_BEFORE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
CATEGORIES_FIRST_SNAPSHOT = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)
ORDERS_FIRST_LOAD_BEFORE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
MERGE_FLOOR = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
CATEGORY_UPDATE_COLUMNS = ["category_name", "parent_category", "updated_at"]
FRESHNESS_AS_OF = dt.datetime(2025, 4, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- staging

def register_raw(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> None:
    """Expose raw tables of the landing folder as session views."""
    for name in names or RAW_TABLES:
        register_files_view(spark, name, source_path(source_dir, name))


def publish_staging(spark: SparkSession, source_dir: str, model: str) -> DataFrame:
    """Publish one staging model as a view over its raw table."""
    raw, columns, renames = STAGING_SQL[model]
    register_raw(spark, source_dir, [raw])
    return publish_view(spark, model, select_sql(raw, columns, renames))


def publish_all_staging(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {model: publish_staging(spark, source_dir, model) for model in STAGING_SQL}


def publish_lasting_staging(spark: SparkSession, source_namespace: str, namespace: str = "staging") -> list[str]:
    """Publish all staging models as catalog views over the raw tables of ``source_namespace``.

    Later sessions read them by name, without publishing them again, and see
    the rows that the raw tables hold by then.  Returns the names of the views.
    """
    for model, (raw, columns, renames) in STAGING_SQL.items():
        publish_lasting_view(spark, f"{namespace}.{model}", select_sql(f"{source_namespace}.{raw}", columns, renames))
    return [f"{namespace}.{model}" for model in STAGING_SQL]


def stg_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged categories: the four source columns, as a view."""
    use_utc(spark)
    return publish_staging(spark, source_dir, "stg_categories")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders: fifteen columns, ``status`` renamed ``order_status``."""
    use_utc(spark)
    return publish_staging(spark, source_dir, "stg_orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order items: the seven source columns."""
    use_utc(spark)
    return publish_staging(spark, source_dir, "stg_order_items")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products: the twelve source columns."""
    use_utc(spark)
    return publish_staging(spark, source_dir, "stg_products")


def stg_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews: nine columns, ``comment`` renamed ``customer_comment``."""
    use_utc(spark)
    return publish_staging(spark, source_dir, "stg_reviews")


def stg_inventory_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged inventory logs: eight columns, ``timestamp`` renamed ``log_time``."""
    use_utc(spark)
    return publish_staging(spark, source_dir, "stg_inventory_logs")


def _details(spark: SparkSession, source_dir: str, item_key: str = "order_id") -> DataFrame:
    staged = publish_all_staging(spark, source_dir)
    return order_details(
        staged["stg_orders"], staged["stg_order_items"], staged["stg_products"], staged["stg_categories"],
        item_key=item_key,
    )


# ---------------------------------------------------------------- details and marts

def order_details_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Order details joined on the items' order id, written as a rebuilt table."""
    namespace = namespace or fresh_namespace(spark, "retail")
    return publish_table(_details(spark, source_dir), f"{namespace}.order_details")


def order_details_by_item_id_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Order details on the literal key match: order id against order item id."""
    namespace = namespace or fresh_namespace(spark, "retail")
    details = _details(spark, source_dir, item_key="order_item_id")
    return publish_table(details, f"{namespace}.order_details_by_item_id")


def daily_sales_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Daily sales mart over order details, written as a rebuilt table."""
    namespace = namespace or fresh_namespace(spark, "retail")
    staged = publish_all_staging(spark, source_dir)
    mart = marts.daily_sales_from_tables(
        staged["stg_orders"], staged["stg_order_items"], staged["stg_products"], staged["stg_categories"]
    )
    return publish_table(mart, f"{namespace}.daily_sales")


def daily_sales_by_item_id_table(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Daily sales on the literal key match, counting joined rows as orders."""
    namespace = namespace or fresh_namespace(spark, "retail")
    staged = publish_all_staging(spark, source_dir)
    mart = marts.daily_sales_from_tables(
        staged["stg_orders"], staged["stg_order_items"], staged["stg_products"], staged["stg_categories"],
        item_key="order_item_id", distinct_orders=False,
    )
    return publish_table(mart, f"{namespace}.daily_sales_by_item_id")


def category_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales split by category name."""
    return marts.category_daily_sales(_details(spark, source_dir))


def _product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    details = _details(spark, source_dir)
    names = marts.product_names(spark.table("stg_products"), spark.table("stg_categories"))
    return marts.product_sales_summary(details, names=names)


def product_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders, units and revenue per product."""
    return _product_summary(spark, source_dir)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling products by revenue in each category."""
    return marts.top_products_per_category(_product_summary(spark, source_dir), 5)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders, revenue, first and last order per customer."""
    st = publish_all_staging(spark, source_dir)
    return marts.customer_order_summary_from_tables(
        st["stg_orders"], st["stg_order_items"], st["stg_products"], st["stg_categories"]
    )


def segment_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly completed revenue per customer segment."""
    st = publish_all_staging(spark, source_dir)
    return marts.segment_monthly_revenue_from_tables(
        st["stg_orders"], st["stg_order_items"], st["stg_products"], st["stg_categories"],
        read_source(spark, source_dir, "raw_customers"),
    )


# ---------------------------------------------------------------- data tests

def orders_not_null_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders with a NULL order id or customer id, one row per failure."""
    orders = stg_orders(spark, source_dir)
    return quality.not_null_failures(
        orders, ["order_id", "customer_id"], ["order_id", "customer_id", "order_date", "order_status"]
    )


def orders_unique_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids carried by more than one staged order row."""
    return quality.unique(stg_orders(spark, source_dir), "order_id", "records")


def orders_duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-key uniqueness test of orders: counts without the ids."""
    return quality.duplicate_counts(stg_orders(spark, source_dir), "order_id")


def orders_customer_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer id matches no customer (warning severity)."""
    orders = stg_orders(spark, source_dir)
    customers = read_source(spark, source_dir, "raw_customers")
    return quality.relationships(orders, "customer_id", customers, "customer_id").select("order_id", "customer_id")


def order_checks(customers: DataFrame) -> list[quality.Check]:
    """The declared tests of staged orders."""
    return [
        quality.Check("not_null", "order_id", "error"),
        quality.Check("unique", "order_id", "error"),
        quality.Check("not_null", "customer_id", "error"),
        quality.Check("relationships", "customer_id", "warn", parent=customers, parent_column="customer_id"),
        quality.Check("no_duplicates", "order_id", "error", name="no_duplicate_order_id"),
    ]


def orders_quality_report(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Runs every declared test of staged orders and writes the report table."""
    namespace = namespace or fresh_namespace(spark, "retail")
    orders = stg_orders(spark, source_dir)
    customers = read_source(spark, source_dir, "raw_customers")
    report = quality.run_checks(orders, order_checks(customers))
    return publish_table(report, f"{namespace}.orders_quality_report")


def categories_freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Freshness of categories: newest creation time among the last 3 days;
    warn after 6 hours, error after 1 day."""
    use_utc(spark)
    categories = read_source(spark, source_dir, "raw_categories")
    return quality.freshness(
        categories, "created_at", as_of, dt.timedelta(hours=6), dt.timedelta(days=1), lookback_days=3
    )


def customer_duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mails shared by several customers, ignoring case and white space."""
    return customer_ops.duplicate_emails(read_source(spark, source_dir, "raw_customers"))


def order_line_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items whose line total disagrees with quantity, price and discount."""
    return order_ops.line_total_mismatches(stg_order_items(spark, source_dir))


# ---------------------------------------------------------------- incremental loads

def customers_incremental_append(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Two runs of the append-only customer load.

    Run 1 loads customers registered before 2024; run 2 reads all customers
    and appends those with an id above the loaded maximum.
    """
    use_utc(spark)
    namespace = namespace or fresh_namespace(spark, "retail")
    table = f"{namespace}.stg_customers"
    source = project(read_source(spark, source_dir, "raw_customers"), CUSTOMER_COLUMNS)
    first = source.filter(F.col("registration_date") < F.lit(CUSTOMERS_FIRST_LOAD_BEFORE))
    incremental.incremental_append(spark, first, table, "customer_id")
    return incremental.incremental_append(spark, source, table, "customer_id")


def customers_append_monthly_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month in which a monthly replay of the append load stores each customer."""
    use_utc(spark)
    return customer_ops.append_replay_by_month(read_source(spark, source_dir, "raw_customers"))


def categories_incremental_merge(spark: SparkSession, source_dir: str, namespace: str | None = None,
                                 now: dt.datetime | None = None) -> DataFrame:
    """Two runs of the category merge.

    The mutable category table is rebuilt from its saved versions: run 1
    loads its state as of 2025-02-15, run 2 merges its state as of ``now``
    (the time of the run by default), so versions dated later stay out.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    use_utc(spark)
    namespace = namespace or fresh_namespace(spark, "retail")
    table = f"{namespace}.stg_categories_merge"
    versions = project(read_source(spark, source_dir, "category_changes"), CATEGORY_CHANGE_COLUMNS)
    first = incremental.snapshot_as_of(versions, "category_id", "updated_at", CATEGORIES_FIRST_SNAPSHOT)
    current = incremental.snapshot_as_of(versions, "category_id", "updated_at", now)
    incremental.incremental_merge(spark, first, table, "category_id", "updated_at",
                                  CATEGORY_UPDATE_COLUMNS, floor=MERGE_FLOOR)
    return incremental.incremental_merge(spark, current, table, "category_id", "updated_at",
                                         CATEGORY_UPDATE_COLUMNS, floor=MERGE_FLOOR)


def orders_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently updated version of every order."""
    return incremental.latest_versions(read_source(spark, source_dir, "raw_orders"), "order_id", "updated_at")


def orders_upsert_by_version(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Two runs keeping a current orders table by merging newer versions."""
    use_utc(spark)
    namespace = namespace or fresh_namespace(spark, "retail")
    table = f"{namespace}.orders_current"
    raw = read_source(spark, source_dir, "raw_orders").filter(
        F.col("order_id").isNotNull() & F.col("updated_at").isNotNull()
    )
    first = incremental.latest_versions(
        raw.filter(F.col("updated_at") < F.lit(ORDERS_FIRST_LOAD_BEFORE)), "order_id", "updated_at"
    )
    incremental.incremental_merge(spark, first, table, "order_id", "updated_at")
    return upsert_latest(spark, raw, table)


def upsert_latest(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """One merge run: newer versions than the table holds, reduced to the
    latest per order, replace or extend the table."""
    target = spark.table(table)
    mark = incremental.high_water_mark(target, "updated_at", MERGE_FLOOR)
    changes = incremental.latest_versions(
        incremental.rows_after(raw, "updated_at", mark), "order_id", "updated_at"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if changes.isEmpty():
            return target
        merged = incremental.merge_rows(target, changes, "order_id")
        return replace_table_from(spark, merged, table)
    finally:
        changes.unpersist()


# ---------------------------------------------------------------- other reports

def product_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, average rating and verified share per product."""
    return products.product_review_summary(stg_reviews(spark, source_dir))


def product_stock_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements and net quantity change per product and movement type."""
    return products.product_stock_ledger(stg_inventory_logs(spark, source_dir))


def inventory_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock balance of each product after every movement."""
    return products.running_balance(stg_inventory_logs(spark, source_dir))


def inventory_negative_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose stock balance goes below zero, with the first movement
    that took it there."""
    return products.first_negative_balance(products.running_balance(stg_inventory_logs(spark, source_dir)))


def reviews_rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: how many reviews gave each rating, and how many ratings
    are out of range or missing."""
    return products.rating_distribution(stg_reviews(spark, source_dir))


def daily_distinct_customers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and approximate distinct customers per day."""
    use_utc(spark)
    return order_ops.daily_distinct_customers(read_source(spark, source_dir, "raw_orders"))


def order_value_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-total percentiles per month and currency."""
    use_utc(spark)
    orders = read_source(spark, source_dir, "raw_orders").select("order_id", "updated_at", "order_date", "total_amount", "currency")
    latest = incremental.latest_versions(orders, "order_id", "updated_at")
    return order_ops.order_value_quantiles(latest)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many completed orders hold both of two products."""
    use_utc(spark)
    return baskets.bought_together(marts.with_status(_details(spark, source_dir)))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first month order again in later months."""
    use_utc(spark)
    completed = marts.with_status(read_source(spark, source_dir, "raw_orders"), column="status")
    return customer_ops.cohort_retention(completed)


def orders_daily_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders moved between statuses on each day."""
    use_utc(spark)
    return order_ops.status_changes(read_source(spark, source_dir, "raw_orders"))


def categories_history_build(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Two runs keeping the history of the category table: first the versions
    saved before 2025-02-15, then all of them."""
    use_utc(spark)
    table = f"{namespace or fresh_namespace(spark, 'retail')}.categories_history"
    versions = project(read_source(spark, source_dir, "category_changes"), CATEGORY_CHANGE_COLUMNS)
    earlier = versions.where(F.col("updated_at") < F.lit(CATEGORIES_FIRST_SNAPSHOT))
    history.take_in_versions(spark, earlier, table, "category_id", "updated_at")
    return history.take_in_versions(spark, versions, table, "category_id", "updated_at")


# ---------------------------------------------------------------- the daily run

def retail_warehouse_build(spark: SparkSession, source_dir: str, namespace: str | None = None,
                           threads: int = 4) -> DataFrame:
    """The daily warehouse run.

    Publishes the six staging views, appends new customers, merges category
    changes, rebuilds order details and the daily sales mart, and writes
    the orders quality report.  Returns the daily sales mart.  Tables live
    in ``namespace`` (a new one when None); passing the namespace of an
    earlier run continues from its tables.

    The four independent models (customer append, category merge, details
    and mart, quality report) run as concurrent Spark jobs on up to
    ``threads`` driver threads, so small models do not wait for large ones.
    A failing error-severity check is reported in the report table (and in
    ``run_status``) without undoing the tables already written; a model that
    raises fails the run after the others finish.
    """
    use_utc(spark)
    namespace = namespace or fresh_namespace(spark, "retail")
    staged = publish_all_staging(spark, source_dir)

    def append_customers() -> None:
        customers = project(read_source(spark, source_dir, "raw_customers"), CUSTOMER_COLUMNS)
        incremental.incremental_append(spark, customers, f"{namespace}.stg_customers", "customer_id")

    def merge_categories() -> None:
        versions = project(read_source(spark, source_dir, "category_changes"), CATEGORY_CHANGE_COLUMNS)
        current = incremental.snapshot_as_of(versions, "category_id", "updated_at", dt.datetime.now(dt.timezone.utc))
        incremental.incremental_merge(spark, current, f"{namespace}.stg_categories_merge", "category_id",
                                      "updated_at", CATEGORY_UPDATE_COLUMNS, floor=MERGE_FLOOR)

    def details_and_mart() -> DataFrame:
        details = publish_table(
            order_details(staged["stg_orders"], staged["stg_order_items"], staged["stg_products"],
                          staged["stg_categories"]),
            f"{namespace}.order_details",
        )
        return publish_table(marts.daily_sales(details), f"{namespace}.daily_sales")

    def check_orders() -> DataFrame:
        customers = read_source(spark, source_dir, "raw_customers")
        return publish_table(quality.run_checks(staged["stg_orders"], order_checks(customers)),
                             f"{namespace}.orders_quality_report")

    steps = [append_customers, merge_categories, details_and_mart, check_orders]
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        wait(futures)
    results = [f.result() for f in futures]
    mart, report = results[2], results[3]
    failed = not report.filter(F.col("status") == "error").isEmpty()
    status = spark.range(1).select(F.lit("failed" if failed else "success").alias("status"))
    publish_table(status, f"{namespace}.run_status")
    return mart
