"""Sales marts computed from order details.

All of them are grouped aggregations: Spark runs a partial aggregate in
each task before the shuffle, so a hot product or a busy day costs one
partial row per task, not one row per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.functions.scalars import month_start, round_half_up_ratio, utc_date

REVENUE_TYPE = "decimal(38,2)"
COMPLETED = "Completed"


def with_status(df: DataFrame, status: str = COMPLETED, column: str = "order_status") -> DataFrame:
    """Rows whose status equals ``status`` exactly; NULL never matches."""
    return df.filter(F.col(column) == F.lit(status))


def daily_sales(details: DataFrame, status: str = COMPLETED, distinct_orders: bool = True) -> DataFrame:
    """Daily sales mart.

    Per UTC ``sales_date`` of completed lines: orders (distinct order ids,
    or joined rows with an order id when ``distinct_orders`` is false),
    items sold, revenue and the average order value rounded half up to
    cents (exact integer-cent arithmetic).
    """
    lines = with_status(details, status)
    order_count = (F.count_distinct("order_id") if distinct_orders else F.count("order_id"))
    agg = lines.groupBy(utc_date("order_date").alias("sales_date")).agg(
        order_count.alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        F.sum("item_total").cast(REVENUE_TYPE).alias("total_revenue"),
    )
    return agg.select(
        "sales_date", "order_count", "total_items_sold", "total_revenue",
        round_half_up_ratio("total_revenue", "order_count").alias("avg_order_value"),
    )


def order_line_totals(items: DataFrame, products: DataFrame, categories: DataFrame,
                      item_key: str = "order_id") -> DataFrame:
    """Order lines reduced to one row per order key: ``__key`` and the
    items, revenue and number of detail rows the key contributes.

    Each line is weighted by how many (product, category) rows its product
    matches, which is how often the inner joins of the order details would
    repeat it (0 drops it).  The sums run as a partial aggregate in every
    task, and the result comes out partitioned by the order key, so a join
    with the orders on that key shuffles only the orders side.
    """
    matches = products.select("product_id", "category_id").join(
        categories.select("category_id"), "category_id"
    ).groupBy("product_id").agg(F.count(F.lit(1)).alias("__w"))
    weighted = items.select(F.col(item_key).alias("__key"), "product_id", "quantity", "unit_price").join(
        matches, "product_id"
    )
    return weighted.groupBy("__key").agg(
        F.sum(F.col("quantity") * F.col("__w")).alias("__items"),
        F.sum(F.col("quantity") * F.col("unit_price") * F.col("__w")).alias("__revenue"),
        F.sum("__w").alias("__lines"),
    )


def _completed_with_totals(orders: DataFrame, totals: DataFrame, status: str, columns: list[str]) -> DataFrame:
    heads = with_status(orders, status).select("order_id", *columns)
    return heads.join(totals, heads["order_id"] == totals["__key"])


def daily_sales_from_tables(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame,
                            item_key: str = "order_id", status: str = COMPLETED,
                            distinct_orders: bool = True) -> DataFrame:
    """The daily sales mart straight from the staged tables, equal to
    ``daily_sales(order_details(...))`` but joining the orders with one row
    per order key (:func:`order_line_totals`) instead of one per line."""
    joined = _completed_with_totals(orders, order_line_totals(items, products, categories, item_key), status,
                                    ["order_date"])
    order_count = F.count_distinct("order_id") if distinct_orders else F.sum("__lines")
    agg = joined.groupBy(utc_date("order_date").alias("sales_date")).agg(
        order_count.cast("bigint").alias("order_count"),
        F.sum("__items").cast("bigint").alias("total_items_sold"),
        F.sum("__revenue").cast(REVENUE_TYPE).alias("total_revenue"),
    )
    return agg.select(
        "sales_date", "order_count", "total_items_sold", "total_revenue",
        round_half_up_ratio("total_revenue", "order_count").alias("avg_order_value"),
    )


def customer_order_summary_from_tables(orders: DataFrame, items: DataFrame, products: DataFrame,
                                       categories: DataFrame, status: str = COMPLETED) -> DataFrame:
    """:func:`customer_order_summary` over per-order line totals."""
    joined = _completed_with_totals(orders, order_line_totals(items, products, categories), status,
                                    ["order_date", "customer_id"])
    return joined.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("__revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def segment_monthly_revenue_from_tables(orders: DataFrame, items: DataFrame, products: DataFrame,
                                        categories: DataFrame, customers: DataFrame,
                                        status: str = COMPLETED) -> DataFrame:
    """:func:`segment_monthly_revenue` over per-order line totals."""
    joined = _completed_with_totals(orders, order_line_totals(items, products, categories), status,
                                    ["order_date", "customer_id"])
    segments = customers.select("customer_id", F.col("customer_segment").alias("segment"))
    return joined.join(segments, "customer_id", "left").groupBy(
        month_start("order_date").alias("month"), "segment"
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("__revenue").cast(REVENUE_TYPE).alias("revenue"),
    )


def category_daily_sales(details: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Daily sales split by category name (names compared as stored)."""
    return with_status(details, status).groupBy(
        utc_date("order_date").alias("sales_date"), "category_name"
    ).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        F.sum("item_total").cast(REVENUE_TYPE).alias("total_revenue"),
    )


def product_sales_summary(details: DataFrame, status: str = COMPLETED, names: DataFrame | None = None) -> DataFrame:
    """Per product: completed orders, units sold and revenue.

    With ``names`` (``product_id, product_name, category_name``, one row per
    product) the lines are aggregated on the numeric columns only and the
    names attached to the much smaller result, so the shuffle never carries
    text.  Without it, names are taken from the lines with ``max``, so a
    product id repeated in its table still gives one deterministic row.
    """
    lines = with_status(details, status)
    measures = [
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("item_total").cast(REVENUE_TYPE).alias("revenue"),
    ]
    if names is None:
        return lines.groupBy("product_id").agg(
            F.max("product_name").alias("product_name"), F.max("category_name").alias("category_name"), *measures
        )
    totals = lines.groupBy("product_id").agg(*measures)
    return totals.join(names, "product_id").select(
        "product_id", "product_name", "category_name", "orders", "units", "revenue"
    )


def product_names(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product id with its name and category name (the largest,
    should an id repeat), from the same inner joins as order details."""
    joined = products.select("product_id", "product_name", "category_id").join(
        categories.select("category_id", "category_name"), "category_id"
    )
    return joined.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"), F.max("category_name").alias("category_name")
    )


def top_products_per_category(product_summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category.

    Ranks are dense-free (1, 2, 3, ...), ties go to the lower product id.
    A ``row_number() <= k`` filter lets Spark keep only the top ``k`` rows
    of each category in every task before the shuffle (a window group
    limit), so a category with many products never gathers them all in one
    task.
    """
    ranked = product_summary.filter(F.col("revenue").isNotNull()).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category_name").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
        ),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "category_name", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "revenue"
    )


def customer_order_summary(details: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per customer: completed orders, revenue, first and last order time."""
    return with_status(details, status).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("item_total").cast(REVENUE_TYPE).alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def segment_monthly_revenue(details: DataFrame, customers: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Monthly completed revenue per customer segment.

    Lines are matched to customers by a left join on ``customer_id`` (the
    customer table holds each id once); unknown or NULL customers fall into
    the NULL segment.
    """
    segments = customers.select("customer_id", F.col("customer_segment").alias("segment"))
    lines = with_status(details, status).select("order_id", "order_date", "customer_id", "item_total")
    joined = lines.join(segments, "customer_id", "left")
    return joined.groupBy(month_start("order_date").alias("month"), "segment").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("item_total").cast(REVENUE_TYPE).alias("revenue"),
    )
