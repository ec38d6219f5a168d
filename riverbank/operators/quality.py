"""Data tests.

Each test returns its offending rows; no rows means the test passes.  The
report runs several tests on one table and gives one row per test with its
failure count and a status of ``pass``, ``warn`` or ``error``.

Every test is a distributed filter, anti-join or grouped count; nothing is
collected to the driver except the one-row results of the report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def not_null_failures(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per failing row and tested column, labelled ``failed_column``.

    A row NULL in two tested columns fails twice.  The rows are produced by
    one scan: each row is expanded to the list of its NULL tested columns.
    """
    failed = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda name: name.isNotNull(),
    )
    return (
        df.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
        .select(F.explode(failed).alias("failed_column"), *keep)
    )


def unique(df: DataFrame, column: str, count_name: str = "records") -> DataFrame:
    """Non-NULL values of ``column`` carried by two or more rows, with counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def duplicate_counts(df: DataFrame, column: str) -> DataFrame:
    """Per-key uniqueness test: ``count(column)`` per group above 1.

    NULL forms its own group; its count of non-NULL values is 0, so it never
    fails.  The key itself is not returned.
    """
    return (
        df.groupBy(column)
        .agg(F.count(column).alias("duplicates"))
        .filter(F.col("duplicates") > 1)
        .select("duplicates")
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key.

    A left anti-join: Spark broadcasts the parent keys when they are small
    and otherwise shuffles both sides, splitting skewed child keys.
    """
    parent_column = parent_column or column
    keys = parent.select(F.col(parent_column).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def freshness(df: DataFrame, loaded_at: str, as_of: dt.datetime, warn_after: dt.timedelta,
              error_after: dt.timedelta, lookback_days: int | None = None) -> DataFrame:
    """Source freshness: age of the newest ``loaded_at`` value.

    With ``lookback_days`` only rows whose calendar date is 0 to
    ``lookback_days - 1`` days before the date of ``as_of`` count; the filter
    is a range on the raw column, so it reaches the scan.  Thresholds are
    strict.  No qualifying row gives ``error`` with NULL time and age.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    rows = df.select(loaded_at).filter(F.col(loaded_at).isNotNull())
    if lookback_days is not None:
        day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
        first = dt.datetime.combine(day - dt.timedelta(days=lookback_days - 1), dt.time(), tzinfo=dt.timezone.utc)
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        rows = rows.filter((F.col(loaded_at) >= F.lit(first)) & (F.col(loaded_at) < F.lit(end)))
    newest = rows.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = F.floor(
        (F.unix_micros(as_of_ts) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(1_000_000)
    ).cast("bigint")
    warn_s = int(warn_after.total_seconds())
    error_s = int(error_after.total_seconds())
    return newest.select(
        F.col("max_loaded_at").cast("timestamp").alias("max_loaded_at"),
        age.alias("age_seconds"),
    ).select(
        "max_loaded_at",
        "age_seconds",
        F.when(F.col("age_seconds").isNull() | (F.col("age_seconds") > error_s), F.lit("error"))
        .when(F.col("age_seconds") > warn_s, F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


@dataclass(frozen=True)
class Check:
    """One declared test of a table.

    ``kind`` is ``not_null``, ``unique``, ``relationships`` or
    ``no_duplicates`` (the per-key count test).  ``severity`` is
    ``error`` or ``warn``.  ``parent`` and ``parent_column`` are used by
    ``relationships``.
    """

    kind: str
    column: str
    severity: str = "error"
    name: str | None = None
    parent: DataFrame | None = field(default=None, compare=False)
    parent_column: str | None = None

    @property
    def label(self) -> str:
        return self.name or self.kind


def failure_count(df: DataFrame, check: Check) -> DataFrame:
    """A one-row frame with the number of failures of ``check``."""
    if check.kind == "not_null":
        return df.agg(F.count_if(F.col(check.column).isNull()).alias("failures"))
    if check.kind == "unique":
        return unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "no_duplicates":
        return duplicate_counts(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "relationships":
        if check.parent is None:
            raise ValueError("a relationships check needs a parent table")
        return relationships(df, check.column, check.parent, check.parent_column).agg(
            F.count(F.lit(1)).alias("failures")
        )
    raise ValueError(f"unknown check kind {check.kind!r}")


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per check: ``check, column, failures, status``.

    Checks that can share a pass over ``df`` do: every not-null check is one
    column of a single aggregate, and the unique and duplicate-count checks
    of a column come from one grouping by that column.  Relationship checks
    are one anti-join each.  The one-row results are combined with a union,
    so the report is a single job with at most 2 + (relationship checks)
    scans of the table.
    """
    frames: list[tuple[DataFrame, list[int]]] = []

    nn = [i for i, c in enumerate(checks) if c.kind == "not_null"]
    if nn:
        frames.append((df.agg(*[F.count_if(F.col(checks[i].column).isNull()).alias(f"c{i}") for i in nn]), nn))
    keyed_columns = sorted({c.column for c in checks if c.kind in ("unique", "no_duplicates")})
    for column in keyed_columns:
        idx = [i for i, c in enumerate(checks) if c.column == column and c.kind in ("unique", "no_duplicates")]
        per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("__rows"), F.count(column).alias("__values"))
        aggs = []
        for i in idx:
            if checks[i].kind == "unique":
                aggs.append(F.count_if(F.col(column).isNotNull() & (F.col("__rows") > 1)).alias(f"c{i}"))
            else:
                aggs.append(F.count_if(F.col("__values") > 1).alias(f"c{i}"))
        frames.append((per_key.agg(*aggs), idx))
    for i, check in enumerate(checks):
        if check.kind == "relationships":
            frames.append((failure_count(df, check).select(F.col("failures").alias(f"c{i}")), [i]))
        elif check.kind not in ("not_null", "unique", "no_duplicates"):
            raise ValueError(f"unknown check kind {check.kind!r}")

    # Each shared aggregate yields all of its checks' rows at once (one
    # branch per aggregate), then the rows are put back in declared order.
    rows = []
    for frame, idx in frames:
        entries = []
        for i in idx:
            check = checks[i]
            count = F.coalesce(F.col(f"c{i}").cast("bigint"), F.lit(0).cast("bigint"))
            entries.append(F.struct(
                F.lit(i).alias("position"),
                F.lit(check.label).alias("check"),
                F.lit(check.column).alias("column"),
                count.alias("failures"),
                F.when(count == 0, F.lit("pass")).otherwise(F.lit(check.severity)).alias("status"),
            ))
        rows.append(frame.select(F.explode(F.array(*entries)).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, rows).orderBy("position").drop("position")
