"""Customer reports and the month-by-month replay of the append-only load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.functions.scalars import month_start, trim_whitespace


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """E-mail addresses shared by two or more customers.

    Addresses are compared trimmed of white space and lower-cased; empty
    results are ignored.
    """
    keyed = customers.select(
        F.lower(trim_whitespace("email")).alias("email_key"), "customer_id"
    ).filter(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return (
        keyed.groupBy("email_key")
        .agg(F.count_distinct("customer_id").alias("customers"), F.min("customer_id").alias("min_customer_id"))
        .filter(F.col("customers") > 1)
    )


def append_replay_by_month(customers: DataFrame, key: str = "customer_id",
                           registered: str = "registration_date") -> DataFrame:
    """Which monthly run of the append-only load first stores each customer.

    Replaying the append load once per month (the source of the run for
    month m being the rows registered before month m + 1) has a closed
    form: after each run the target's largest id equals the largest id
    registered so far, because every run's source contains all earlier
    sources.  A row first seen in month m is therefore appended by that run
    exactly when its id is above the largest id registered before month m;
    the first month loads everything.  Later runs never add it, since the
    mark only grows.

    This needs one grouped aggregate (largest id per month), a running max
    over the months (one row per month) and a join back, instead of one
    table write per month.
    """
    rows = customers.filter(F.col(registered).isNotNull()).select(
        key, registered, month_start(registered).alias("load_month")
    )
    monthly = rows.groupBy("load_month").agg(F.max(key).alias("__month_max"))
    marks = monthly.select(
        "load_month",
        F.max("__month_max").over(
            Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("__mark"),
    )
    joined = rows.join(F.broadcast(marks), "load_month")
    loaded = joined.filter(F.col("__mark").isNull() | (F.col(key) > F.col("__mark")))
    return loaded.select(key, registered, "load_month")


def cohort_retention(orders: DataFrame, customer: str = "customer_id", ordered_at: str = "order_date") -> DataFrame:
    """Per month of the first order and number of months since: how many of those customers ordered again.

    Rows are reduced to one per customer and month before anything else, so
    busy customers cost no more than others.
    """
    months = (orders.where(F.col(customer).isNotNull() & F.col(ordered_at).isNotNull())
              .select(customer, month_start(ordered_at).alias("month")).distinct())
    first = months.groupBy(customer).agg(F.min("month").alias("cohort_month"))
    number = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    counts = months.join(first, customer).groupBy("cohort_month", number).agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where("month_number = 0").select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_number", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))
