"""Incremental loads: high-water marks, appends, merges and latest versions.

The state of an incremental table is the table itself: its largest cursor
value decides which source rows are new.  That mark is one aggregated value
(a partial aggregate per task, one row to the driver) and is applied to the
source as a literal filter, so it reaches the source scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from riverbank.sinks.tables import publish_table, replace_table_from, append_table


class MergeConflictError(ValueError):
    """Raised when a change set carries one key in two different rows."""


def high_water_mark(target: DataFrame, cursor: str, floor=None):
    """Largest ``cursor`` value of ``target``, or ``floor`` when it has none."""
    value = target.agg(F.max(cursor).alias("mark")).first()["mark"]
    return floor if value is None else value


def rows_after(source: DataFrame, cursor: str, mark) -> DataFrame:
    """Source rows whose cursor is strictly above ``mark``; NULL never is."""
    if mark is None:
        return source
    return source.filter(F.col(cursor) > F.lit(mark))


def is_first_run(spark: SparkSession, table: str) -> bool:
    """A missing table, or one without rows, counts as a first run."""
    return not spark.catalog.tableExists(table) or spark.table(table).isEmpty()


def incremental_append(spark: SparkSession, source: DataFrame, table: str, cursor: str) -> DataFrame:
    """Append-only load.

    First run (no table, or an empty one): the table is created from every
    source row.  Later runs append the source rows whose ``cursor`` is above
    the table's largest value; existing rows are never updated, and late
    rows with lower cursors are never loaded.
    """
    if is_first_run(spark, table):
        return publish_table(source, table) if not spark.catalog.tableExists(table) else _append(source, table)
    mark = high_water_mark(spark.table(table), cursor)
    # A filled table without any cursor value gives no point to go on from.
    new_rows = source.limit(0) if mark is None else rows_after(source, cursor, mark)
    return _append(new_rows, table)


def _append(rows: DataFrame, table: str) -> DataFrame:
    append_table(rows, table)
    return rows.sparkSession.table(table)


def check_unique_keys(changes: DataFrame, key: str, already_distinct: bool = False) -> int:
    """Raise :class:`MergeConflictError` if two different rows share a key;
    otherwise return the number of change rows.

    Identical rows are not a conflict; pass ``already_distinct`` when the
    change set has been deduplicated to skip doing it again.  One grouped
    aggregate answers both questions; the conflicting keys themselves (at
    most five) are fetched only when there are any.
    """
    rows = changes if already_distinct else changes.dropDuplicates()
    per_key = rows.groupBy(key).count()
    summary = per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("count") > 1)).alias("conflicts"),
    ).first()
    if summary["conflicts"]:
        sample = per_key.filter(F.col(key).isNotNull() & (F.col("count") > 1)).limit(5).collect()
        keys = ", ".join(str(r[key]) for r in sample)
        raise MergeConflictError(f"change set holds several different rows for {key} {keys}")
    return int(summary["rows"])


def merge_rows(target: DataFrame, changes: DataFrame, key: str, update_columns: list[str] | None = None) -> DataFrame:
    """Upsert ``changes`` into ``target`` on ``key`` and return the merged rows.

    A matched target row takes ``update_columns`` (all columns when None)
    from the change row, NULLs included, and keeps its other columns.  An
    unmatched change row is inserted whole; target rows without a change
    stay.  Keys match with ``=``, so a NULL key always inserts.  This is a
    full outer join on the key; a presence marker (not ``coalesce``) decides
    which side wins, so a NULL in the change row still overwrites.
    """
    columns = target.columns
    update_columns = list(columns) if update_columns is None else list(update_columns)
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in columns], F.lit(True).alias("t__present"))
    c = changes.select(*[F.col(col).alias(f"c__{col}") for col in columns], F.lit(True).alias("c__present"))
    joined = t.join(c, F.col(f"t__{key}") == F.col(f"c__{key}"), "full_outer")
    matched = F.col("t__present").isNotNull() & F.col("c__present").isNotNull()
    only_change = F.col("t__present").isNull()

    def pick(col: str) -> Column:
        if col in update_columns:
            return F.when(matched | only_change, F.col(f"c__{col}")).otherwise(F.col(f"t__{col}")).alias(col)
        return F.when(only_change, F.col(f"c__{col}")).otherwise(F.col(f"t__{col}")).alias(col)

    return joined.select(*[pick(col) for col in columns])


def incremental_merge(spark: SparkSession, source: DataFrame, table: str, key: str, cursor: str,
                      update_columns: list[str] | None = None, floor=None) -> DataFrame:
    """Merge load.

    First run (no table): the table is created from the whole source.  Later
    runs take source rows with ``cursor`` strictly above the table's largest
    value (``floor`` when it has none), refuse a change set with one key in
    two different rows (nothing is written), and merge the rest with
    :func:`merge_rows`.  Rerunning on an unchanged source changes nothing.
    """
    if not spark.catalog.tableExists(table):
        return publish_table(source, table)
    target = spark.table(table)
    mark = high_water_mark(target, cursor, floor)
    # The change set is used three times (conflict check, emptiness, merge);
    # keep it rather than recompute it from the source each time.
    changes = rows_after(source, cursor, mark).dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if check_unique_keys(changes, key, already_distinct=True) == 0:
            return target
        merged = merge_rows(target, changes, key, update_columns)
        return replace_table_from(spark, merged, table)
    finally:
        changes.unpersist()


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``version``.

    NULL versions rank below any value.  Among rows tied on the greatest
    version the largest row (all columns compared in order) wins, so the
    result is deterministic.  Implemented as ``max(struct(version, ...))``
    per key: Spark aggregates partially in every task before the shuffle,
    so a key repeated in a third of all rows still costs one row per task.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version).alias("__v"), *[F.col(c) for c in others])).alias("__best")
    reduced = df.filter(F.col(key).isNotNull()).groupBy(key).agg(best)
    return reduced.select(
        *[F.col(key) if c == key else (F.col("__best.__v").alias(version) if c == version else F.col(f"__best.{c}").alias(c))
          for c in df.columns]
    )


def snapshot_as_of(versions: DataFrame, key: str, version: str, as_of: dt.datetime | None) -> DataFrame:
    """State of a mutable table rebuilt from its saved versions.

    Per ``key``, the rows with the greatest non-NULL ``version`` before
    ``as_of`` (all versions when ``as_of`` is None); identical rows count
    once.  Rows with a NULL key or version never enter.  Several different
    rows can share the greatest version of a key; all of them are kept.
    """
    rows = versions.filter(F.col(key).isNotNull() & F.col(version).isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col(version) < F.lit(as_of))
    rows = rows.dropDuplicates()
    newest = rows.groupBy(key).agg(F.max(version).alias("__newest"))
    return rows.join(newest, key).filter(F.col(version) == F.col("__newest")).select(*versions.columns)
