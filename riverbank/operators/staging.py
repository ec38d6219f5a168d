"""Staging models of the retail warehouse.

Each model keeps the source columns in source order and renames a few of
them; values are copied unchanged.  They are pure projections, so when they
are published as views Catalyst inlines them into every query that reads
them and prunes the columns that query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source columns of each staging model, in source order, and renames
# applied on the way (source name -> staged name).
CATEGORY_COLUMNS = ["category_id", "category_name", "parent_category", "created_at"]
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "payment_method",
    "shipping_address", "billing_address", "discount_amount", "tax_amount",
    "shipping_cost", "total_amount", "currency", "created_at", "updated_at", "subtotal",
]
ORDER_RENAMES = {"status": "order_status"}
ORDER_ITEM_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "unit_price",
    "line_total", "discount_amount",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "category_id", "brand", "price", "cost",
    "stock_quantity", "weight_kg", "dimensions", "description", "is_active", "created_at",
]
REVIEW_COLUMNS = [
    "review_id", "customer_id", "product_id", "rating", "title", "comment",
    "is_verified_purchase", "helpful_votes", "created_at",
]
REVIEW_RENAMES = {"comment": "customer_comment"}
INVENTORY_COLUMNS = [
    "log_id", "product_id", "movement_type", "quantity_change", "reason",
    "timestamp", "reference_id", "notes",
]
INVENTORY_RENAMES = {"timestamp": "log_time"}
CUSTOMER_COLUMNS = [
    "customer_id", "email", "first_name", "last_name", "phone", "date_of_birth",
    "gender", "country", "city", "postal_code", "address", "registration_date",
    "last_login", "is_active", "customer_segment", "marketing_consent",
]
CATEGORY_CHANGE_COLUMNS = CATEGORY_COLUMNS + ["updated_at"]


def project(raw: DataFrame, columns: list[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in the given order, renaming some of them.

    Columns are referenced with ``F.col`` so that a name such as ``cost``
    is always the column, never a literal.
    """
    renames = renames or {}
    return raw.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def stage_categories(raw: DataFrame) -> DataFrame:
    return project(raw, CATEGORY_COLUMNS)


def stage_orders(raw: DataFrame) -> DataFrame:
    return project(raw, ORDER_COLUMNS, ORDER_RENAMES)


def stage_order_items(raw: DataFrame) -> DataFrame:
    return project(raw, ORDER_ITEM_COLUMNS)


def stage_products(raw: DataFrame) -> DataFrame:
    return project(raw, PRODUCT_COLUMNS)


def stage_reviews(raw: DataFrame) -> DataFrame:
    return project(raw, REVIEW_COLUMNS, REVIEW_RENAMES)


def stage_inventory_logs(raw: DataFrame) -> DataFrame:
    return project(raw, INVENTORY_COLUMNS, INVENTORY_RENAMES)


def stage_customers(raw: DataFrame) -> DataFrame:
    return project(raw, CUSTOMER_COLUMNS)


# Staging model name -> (raw table it reads, staging function).
STAGING_MODELS = {
    "stg_categories": ("raw_categories", stage_categories),
    "stg_orders": ("raw_orders", stage_orders),
    "stg_order_items": ("raw_order_items", stage_order_items),
    "stg_products": ("raw_products", stage_products),
    "stg_reviews": ("raw_reviews", stage_reviews),
    "stg_inventory_logs": ("raw_inventory_logs", stage_inventory_logs),
}
