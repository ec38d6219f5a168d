"""Rows in order within a key: their positions, and what came before each.

A window over a busy key would gather all of its rows in one task.  Here the
rows of a key are cut into buckets along their order (an hour, a day), each
bucket is ordered on its own, and one row per bucket carries the count and the
last row over to the next bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, key: str, order: list[str], bucket: Column, carry: list[str]) -> DataFrame:
    """Add ``position`` (from 1, without gaps) and ``previous`` (a struct of ``carry``; NULL at position 1).

    Rows follow each other by the columns of ``order``, NULL first; rows
    equal in all of them come in any order.  ``bucket`` must never fall along
    that order (NULL first).  A NULL key is a key of its own.
    """
    cut = df.withColumn("__bucket", bucket)
    inside = Window.partitionBy(key, "__bucket").orderBy(*order)
    ordered = cut.withColumn("__at", F.row_number().over(inside)).withColumn("__lag", F.lag(F.struct(*carry)).over(inside))
    last = F.max(F.struct(*order, F.struct(*carry).alias("__carried")))["__carried"]
    buckets = cut.groupBy(key, "__bucket").agg(F.count(F.lit(1)).alias("__n"), last.alias("__last"))
    before = Window.partitionBy(key).orderBy("__bucket")
    earlier = buckets.select(
        F.col(key).alias("__key"), F.col("__bucket").alias("__of"), F.lag("__last").over(before).alias("__before"),
        F.coalesce(F.sum("__n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__count"))
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col("__key")), F.col("__bucket").eqNullSafe(F.col("__of"))])
    return ordered.join(earlier, same).select(
        *df.columns, (F.col("__count") + F.col("__at")).alias("position"),
        F.when(F.col("__at") == 1, F.col("__before")).otherwise(F.col("__lag")).alias("previous"))
