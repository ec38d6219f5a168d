"""The history of a mutable table: every saved version with the span in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from riverbank.operators.sequences import number_rows
from riverbank.sinks.tables import publish_table, replace_table_from

#: Versions of one key are put in order by pieces of this many microseconds (30 days).
PIECE = 30 * 86_400 * 1_000_000


def valid_spans(versions: DataFrame, key: str, version: str) -> DataFrame:
    """Versions with ``valid_from``, ``valid_to`` (the key's next later version; NULL if none) and ``is_current``."""
    backwards = versions.select(key, version).distinct().withColumn("__back", -F.unix_micros(version))
    following = number_rows(backwards, key, ["__back"], F.floor(F.col("__back") / PIECE), [version]).select(
        F.col(key).alias("__key"), F.col(version).alias("__version"), F.col(f"previous.{version}").alias("valid_to"))
    others = [c for c in versions.columns if c != version]
    return versions.join(following, F.col(key).eqNullSafe(F.col("__key")) & (F.col(version) == F.col("__version"))).select(
        *others, F.col(version).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def take_in_versions(spark: SparkSession, versions: DataFrame, table: str, key: str, version: str) -> DataFrame:
    """Add versions to the stored history ``table`` and close the spans that they end.

    Versions without a time are left out, equal ones count once, and those
    already stored change nothing.  Only keys with new versions get new spans.
    The result is the same for one run over all versions and for several runs,
    in any order.
    """
    rows = versions.where(F.col(version).isNotNull()).distinct()
    if not spark.catalog.tableExists(table):
        return publish_table(valid_spans(rows, key, version), table)
    stored = spark.table(table)
    known = stored.withColumnRenamed("valid_from", version).select(*versions.columns)
    new = rows.subtract(known).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if new.isEmpty():
            return stored
        changed = new.select(F.col(key).alias("__changed")).distinct()
        same = F.col(key).eqNullSafe(F.col("__changed"))
        respanned = valid_spans(known.join(changed, same, "left_semi").unionAll(new), key, version)
        return replace_table_from(spark, stored.join(changed, same, "left_anti").unionByName(respanned), table)
    finally:
        new.unpersist()
