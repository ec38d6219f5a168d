"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items that one task pairs with each other; larger orders are cut into blocks of about this size.
BLOCK_ITEMS = 500


def bought_together(lines: DataFrame, order: str = "order_id", item: str = "product_id",
                    block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For every two items that share an order: ``orders_both``, ``orders_a`` and ``orders_b``.

    ``lines`` may repeat an item within an order; NULL orders and items hold
    nothing.  Each pair comes once, the smaller item as ``<item>`` ``a``.  An
    order with very many items makes a number of pairs that grows with their
    square: it is cut into blocks, and each pair of blocks is joined on its
    own, so no task has to make all of them.
    """
    held = lines.select(F.col(order).alias("o"), F.col(item).alias("i")).where("o is not null and i is not null").distinct()
    sizes = held.groupBy("o").agg((F.count(F.lit(1)) / block_items).cast("int").alias("last"))
    blocks = (held.join(sizes, "o")
              .withColumn("own", F.pmod(F.xxhash64("i"), F.col("last") + 1).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
              .select("o", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "i"))
    a = blocks.withColumnRenamed("i", "a").withColumnRenamed("own", "own_a")
    b = blocks.withColumnRenamed("i", "b").withColumnRenamed("own", "own_b")
    # Two items of one block meet only where the block is paired with itself.
    pairs = a.join(b, ["o", "low", "high"]).where("a < b and (low = high or own_a <> own_b)")
    both = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_both"))
    orders = held.groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    return (both.join(orders.select(F.col("i").alias("a"), F.col("n").alias("orders_a")), "a")
            .join(orders.select(F.col("i").alias("b"), F.col("n").alias("orders_b")), "b")
            .select(F.col("a").alias(f"{item.removesuffix('_id')}_a"), F.col("b").alias(f"{item.removesuffix('_id')}_b"),
                    "orders_both", "orders_a", "orders_b"))
