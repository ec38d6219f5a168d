"""Product-level reports: reviews, stock movements and running balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.functions.scalars import trim_whitespace


def product_review_summary(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, rated reviews, average 1-5 rating, verified share
    and helpful votes.  Ratings outside 1 to 5 are ignored by the average."""
    valid_rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    return (
        reviews.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(valid_rating).alias("rated"),
            F.avg(valid_rating).cast("double").alias("avg_rating"),
            (F.count_if(F.col("is_verified_purchase")) / F.count(F.lit(1))).cast("double").alias("verified_share"),
            F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint").alias("helpful_votes"),
        )
    )


def product_stock_ledger(logs: DataFrame) -> DataFrame:
    """Per product and movement type: movements, net change, last movement.

    Movement types are compared trimmed and upper-cased, so ' OUT', 'out'
    and 'OUT' are one movement.
    """
    movement = F.upper(trim_whitespace("movement_type"))
    return (
        logs.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", movement.alias("movement"))
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.coalesce(F.sum("quantity_change"), F.lit(0)).cast("bigint").alias("net_change"),
            F.max("log_time").alias("last_log_time"),
        )
    )


def running_balance(logs: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Stock balance of each product after every movement, in time order.

    Rows are ordered within a product by ``log_time``, then ``log_id``
    (NULL last), then the remaining columns.  The balance is a prefix sum,
    computed in two levels so that no product's whole history has to sit in
    one task:

    1. movements are cut into time buckets per product, and each bucket's
       total is summed (a partial aggregate per task);
    2. a running sum over the bucket totals of a product (one row per
       bucket, so small) gives the balance before each bucket;
    3. within a bucket, a window over the bucket's own rows adds the running
       sum inside the bucket.

    A hot product is therefore spread over as many tasks as it has buckets.
    """
    rows = logs.filter(F.col("product_id").isNotNull() & F.col("log_time").isNotNull()).select(
        "log_id", "product_id", "log_time", "quantity_change",
        *[c for c in logs.columns if c not in ("log_id", "product_id", "log_time", "quantity_change")],
    )
    rows = rows.withColumn("__bucket", F.window("log_time", bucket).getField("start"))
    totals = rows.groupBy("product_id", "__bucket").agg(
        F.sum("quantity_change").cast("bigint").alias("__bucket_total")
    )
    before = totals.select(
        "product_id",
        "__bucket",
        F.sum("__bucket_total").over(
            Window.partitionBy("product_id").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("__before"),
    )
    tiebreak = [F.col(c).asc_nulls_last() for c in rows.columns if c not in ("product_id", "__bucket", "log_time", "log_id")]
    order = [F.col("log_time").asc(), F.col("log_id").asc_nulls_last(), *tiebreak]
    inside = Window.partitionBy("product_id", "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_inside = rows.withColumn("__inside", F.sum("quantity_change").over(inside).cast("bigint"))
    # Like SQL SUM, the balance is NULL until the product has a non-NULL change.
    balance = F.when(
        F.col("__before").isNotNull() | F.col("__inside").isNotNull(),
        F.coalesce(F.col("__before"), F.lit(0)) + F.coalesce(F.col("__inside"), F.lit(0)),
    )
    return with_inside.join(before, ["product_id", "__bucket"]).select(
        "log_id", "product_id", "log_time", "quantity_change", balance.cast("bigint").alias("balance"),
    )


def first_negative_balance(balances: DataFrame) -> DataFrame:
    """Per product, the first movement after which its running balance is
    below zero: ``product_id, log_id, log_time, balance``.

    ``min(struct(log_time, log_id, ...))`` over the negative rows is a
    partial aggregate per task, so a busy product is reduced before the
    shuffle.
    """
    negative = balances.filter(F.col("balance") < 0)
    first = negative.groupBy("product_id").agg(
        F.min(F.struct(F.col("log_time"), F.col("log_id"), F.col("balance"))).alias("__f")
    )
    return first.select(
        "product_id", F.col("__f.log_id").alias("log_id"), F.col("__f.log_time").alias("log_time"),
        F.col("__f.balance").alias("balance"),
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Per product: reviews with each rating 1 to 5, out-of-range ratings
    and missing ratings (one pass, a partial aggregate per task)."""
    rating = F.col("rating")
    return (
        reviews.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            *[F.count_if(rating == k).alias(f"rating_{k}") for k in range(1, 6)],
            F.count_if(rating.isNotNull() & ~rating.between(1, 5)).alias("out_of_range"),
            F.count_if(rating.isNull()).alias("missing"),
        )
    )
