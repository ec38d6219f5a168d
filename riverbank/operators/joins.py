"""Order details: order lines enriched with order, product and category data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.functions.scalars import item_total, load_timestamp

ORDER_DETAIL_COLUMNS = [
    "order_id", "order_date", "customer_id", "order_status", "product_id",
    "product_name", "category_name", "unit_price", "quantity", "item_total", "_loaded_at",
]


def order_details(orders: DataFrame, items: DataFrame, products: DataFrame,
                  categories: DataFrame, loaded_at: Column | None = None,
                  item_key: str = "order_id") -> DataFrame:
    """Inner equi-joins of staged orders, order items, products and categories.

    ``item_key`` is the item column matched against ``orders.order_id``:
    ``order_id`` (the items' foreign key, the default) or ``order_item_id``
    (a literal match on the item's own id).  Every matching combination
    gives a row, exactly like SQL inner joins; NULL keys never match.

    Plan shape: products are joined to categories first (both small), the
    result to the items on ``product_id`` and finally to the orders on the
    order key.  The large items table is thus shuffled once, by order key,
    when the product side fits a broadcast; otherwise adaptive execution
    splits the partitions of hot products.  Only the columns a caller keeps
    are read, since the function is a lazy plan.
    """
    cats = categories.select("category_id", "category_name")
    prods = products.select("product_id", "product_name", "category_id")
    product_side = prods.join(cats, "category_id", "inner").drop("category_id")
    lines = items.select(
        F.col(item_key).alias("_order_key"), "product_id", "unit_price", "quantity"
    ).join(product_side, "product_id", "inner")
    heads = orders.select("order_id", "order_date", "customer_id", "order_status")
    joined = heads.join(lines, heads["order_id"] == lines["_order_key"], "inner")
    return joined.select(
        "order_id", "order_date", "customer_id", "order_status", "product_id",
        "product_name", "category_name", "unit_price", "quantity",
        item_total("quantity", "unit_price").alias("item_total"),
        (loaded_at if loaded_at is not None else load_timestamp()).alias("_loaded_at"),
    )
