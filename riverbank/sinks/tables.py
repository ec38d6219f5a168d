"""Catalog publishing: views, fully rebuilt tables and appends."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote each part of a dotted identifier."""
    return ".".join(f"`{part}`" for part in name.split("."))


def select_sql(source: str, columns: list[str], renames: dict[str, str] | None = None) -> str:
    """A ``SELECT`` that keeps ``columns`` of ``source`` in order, renamed."""
    renames = renames or {}
    items = ", ".join(f"{quote(c)} AS {quote(renames.get(c, c))}" for c in columns)
    return f"SELECT {items} FROM {quote(source) if '.' in source else source}"


def register_files_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """A session view over files; every query re-reads the current files."""
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote(name)} USING {fmt} OPTIONS (path '{escaped}')")


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish a model as a session view that always reflects its source.

    The view stores the query text, so it is re-planned on every use and
    Catalyst inlines it into the reading query.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote(name)} AS {query}")
    return spark.table(name)


def publish_lasting_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish a model as a catalog view, which every later session can read.

    The view stores the query text and reads its source tables anew each
    time, so it shows rows added after publishing.  Sources must be catalog
    tables or views.  Publishing again replaces the view.
    """
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(name.rsplit('.', 1)[0])}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {query}")


def publish_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild a catalog table in full from ``df`` and return the stored rows.

    ``df`` must not read the table it replaces; use
    :func:`replace_table_from` for that case.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing catalog table, matching columns by name."""
    target_columns = df.sparkSession.table(name).columns
    df.select(*target_columns).write.mode("append").insertInto(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def replace_table_from(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Overwrite table ``name`` with rows computed from that same table.

    Spark cannot overwrite a table that the writing query reads, so the
    rows are written to a new table, which then takes the name; the old table
    is dropped last.  A failed write leaves the old table as it was.  The
    table is missing for the moment between the two renames; if the second
    one fails, the first is undone.

    Renaming loses track of partitions in some catalogs.  A partitioned table
    is therefore rebuilt from the new one, which costs a second write;
    :func:`replace_month` avoids both for a single month.
    """
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    run = uuid.uuid4().hex[:8]
    fresh, old = f"{name}__new_{run}", f"{name}__old_{run}"
    publish_table(df, fresh)
    if partitions:
        publish_table(spark.table(fresh), name, partitions)
        spark.sql(f"DROP TABLE {quote(fresh)}")
        return spark.table(name)
    spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(old)}")
    try:
        spark.sql(f"ALTER TABLE {quote(fresh)} RENAME TO {quote(name)}")
    except Exception:
        spark.sql(f"ALTER TABLE {quote(old)} RENAME TO {quote(name)}")
        raise
    spark.sql(f"DROP TABLE {quote(old)}")
    return spark.table(name)


def month_column(date_col: str) -> str:
    """Name of the hidden month partition column of a date column."""
    return f"{date_col}_month"


def create_monthly_table(spark: SparkSession, name: str, columns: list[tuple[str, str]], date_col: str,
                         replace: bool = False) -> None:
    """Ensure the namespace, then create a table partitioned by the month of
    ``date_col`` if it does not exist (``replace`` drops it first).

    ``columns`` are ``(name, SQL type)`` pairs; ``VARCHAR(n)`` types make
    Spark reject overlong text on write.  The month is an extra
    ``<date_col>_month`` partition column (first day of the month), which a
    filter can prune on; catalogs with hidden partitioning would use
    ``PARTITIONED BY (months(date_col))`` instead.
    """
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(name.rsplit('.', 1)[0])}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    ddl = ", ".join(f"{quote(c)} {kind}" for c, kind in columns)
    month = month_column(date_col)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(name)} ({ddl}, {quote(month)} DATE) USING parquet PARTITIONED BY ({quote(month)})"
    )


def append_by_month(df: DataFrame, table: str, date_col: str, files_per_month: int | None = None) -> None:
    """Append rows to a month-partitioned table, each into its month's
    partition (rows without a date into the NULL partition).

    By default rows are gathered by month, and adaptive execution splits busy
    months, so files are few and of even size.  ``files_per_month`` instead
    fixes the number of groups that a month's rows are hashed into.
    """
    month = month_column(date_col)
    target_columns = [c for c in df.sparkSession.table(table).columns if c != month]
    with_month = df.select(*target_columns, F.trunc(F.col(date_col), "MM").alias(month))
    if files_per_month:
        spread = F.pmod(F.xxhash64(*target_columns), F.lit(files_per_month))
        with_month = with_month.repartition(F.col(month), spread)
    else:
        with_month = with_month.hint("rebalance", month)
    with_month.write.mode("append").insertInto(table)


class MonthMismatchError(ValueError):
    """Rows meant for one month of a table lie outside it; nothing was written."""


def replace_month(df: DataFrame, table: str, date_col: str, month: dt.date) -> None:
    """Replace one month of a month-partitioned table by ``df``; other months keep their files.

    The rows are checked in one pass before anything is written: a row
    without a date or from another month, or a text longer than the table
    allows, raises :class:`MonthMismatchError` or :class:`ValueError`.  The
    month's old files go when the new ones are complete.  No rows empty the
    month.  ``df`` must not read the table itself.
    """
    spark, hidden = df.sparkSession, month_column(date_col)
    first = month.replace(day=1)
    columns = [c for c in spark.table(table).columns if c != hidden]
    limits = {row.col_name: int(found[1]) for row in spark.sql(f"DESCRIBE TABLE {quote(table)}").collect()
              if (found := re.fullmatch(r"varchar\((\d+)\)", row.data_type or ""))}
    inside = F.coalesce(F.trunc(F.col(date_col), "MM") == F.lit(first), F.lit(False))
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~inside).alias("outside"),
                   *[F.max(F.length(c)).alias(f"length_{c}") for c in limits]).first()
    if found["outside"]:
        raise MonthMismatchError(f"{found['outside']} of {found['rows']} rows lie outside {first:%Y-%m}")
    long = [c for c, limit in limits.items() if (found[f"length_{c}"] or 0) > limit]
    if long:
        raise ValueError(f"texts in {', '.join(long)} are longer than the table allows")
    df.select(*columns).createOrReplaceTempView(view := f"month_{uuid.uuid4().hex}")
    try:
        with overwrite_mode(spark, "dynamic" if found["rows"] else "static"):
            spark.sql(f"INSERT OVERWRITE {quote(table)} PARTITION ({quote(hidden)}"
                      + (f") SELECT *, DATE'{first}' FROM {view}" if found["rows"] else f" = DATE'{first}') SELECT * FROM {view}"))
    finally:
        spark.catalog.dropTempView(view)


def month_files(spark: SparkSession, table: str, date_col: str) -> DataFrame:
    """``month``, ``files`` and ``bytes`` of a month-partitioned table; only file footers are read."""
    files = spark.table(table).select(F.col(month_column(date_col)).alias("month"), "_metadata.file_path", "_metadata.file_size")
    return (files.groupBy("month", "file_path").agg(F.first("file_size").alias("size"))
            .groupBy("month").agg(F.count("*").alias("files"), F.sum("size").alias("bytes")))


def compact_months(spark: SparkSession, table: str, date_col: str, file_bytes: int = 128 << 20) -> list[dt.date | None]:
    """Merge the small files of a month-partitioned table; returns the months rewritten.

    A month that fits into ``file_bytes`` ends with one file.  A larger one is
    rewritten, into files of about that size, if it has more than twice as
    many as it needs.  All other months keep their files, so a second run finds
    nothing to do.  Rows are written beside the old files, which go once the
    new ones are complete.  Nothing else may write to these months meanwhile.
    """
    hidden = month_column(date_col)
    needed = F.ceil(F.col("bytes") / file_bytes)
    wanted = {row["month"]: row["needed"] for row in month_files(spark, table, date_col)  # one row a month
              .where((F.col("files") > 1) & ((needed <= 1) | (F.col("files") > 2 * needed)))
              .select("month", needed.alias("needed")).collect()}
    if not wanted:
        return []
    dated = [month for month in wanted if month is not None]
    chosen = F.col(hidden).isin(dated) if dated else F.lit(False)
    if None in wanted:
        chosen = chosen | F.col(hidden).isNull()
    parts = F.lit(1)
    for month, files in wanted.items():
        if files > 1:
            parts = F.when(F.col(hidden).eqNullSafe(F.lit(month)), files).otherwise(parts)
    # A row's place in its file deals even equal rows evenly, and alike if a task runs again.
    part = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), parts)
    rows = spark.table(table)
    moved = rows.where(chosen).select(*rows.columns, part.alias("_part")).repartition(hidden, "_part").drop("_part")
    with overwrite_mode(spark, "dynamic"):
        moved.write.mode("overwrite").insertInto(table)
    return list(wanted)


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Overwrite only partitions with new rows (``dynamic``) or all named ones (``static``) inside the block."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)
