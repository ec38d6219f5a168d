"""Order-level tests and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.functions.scalars import month_start, utc_date
from riverbank.operators.sequences import number_rows

# log2 of the number of buckets of the distinct-count sketches.  At 14 the
# error of a day's estimate stays well inside 5% of the exact count.
DISTINCT_LOG_BUCKETS = 14
# Accuracy of the quantile sketches: the rank error is at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def line_total_mismatches(items: DataFrame) -> DataFrame:
    """Order items whose stored line total differs from
    ``quantity * unit_price - discount`` (a NULL discount counts as 0)."""
    expected = F.col("quantity") * F.col("unit_price") - F.coalesce(
        F.col("discount_amount"), F.lit(0).cast("decimal(18,2)")
    )
    return (
        items.filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("line_total").isNotNull())
        .select("order_item_id", "order_id", "quantity", "unit_price", "discount_amount", "line_total",
                expected.cast("decimal(30,2)").alias("expected"))
        .filter(F.col("line_total") != F.col("expected"))
    )


def daily_distinct_customers(orders: DataFrame, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Per UTC order day: exact row count and a HyperLogLog estimate of the
    distinct customers.  The sketch merges partially per task, so a busy day
    never gathers its customer ids in one place."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(utc_date("order_date").alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets)).alias("approx_customers"),
        )
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month and currency: exact count and approximate median, 90th and
    99th percentile of order totals (mergeable quantile sketches)."""
    sketch = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = (
        orders.filter(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "currency")
        .agg(F.count(F.lit(1)).alias("orders"), sketch.alias("__q"))
    )
    return agg.select(
        "month", "currency", "orders",
        F.col("__q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("__q")[2].cast("decimal(18,2)").alias("p99"),
    )


def status_changes(versions: DataFrame) -> DataFrame:
    """Per day: how many orders moved from one status to another, from their saved versions.

    Versions follow each other by ``updated_at``, then status, NULL first.  A
    NULL status is a status like any other; moves without a time are left out.
    """
    rows = versions.where("order_id is not null").select("order_id", "updated_at", "status")
    steps = number_rows(rows, "order_id", ["updated_at", "status"], utc_date("updated_at"), ["status"])
    moved = ~F.col("status").eqNullSafe(F.col("previous.status"))
    return (steps.where((F.col("position") > 1) & F.col("updated_at").isNotNull() & moved)
            .groupBy(utc_date("updated_at").alias("day"), F.col("previous.status").alias("from_status"),
                     F.col("status").alias("to_status"))
            .agg(F.count_distinct("order_id").alias("orders")))
