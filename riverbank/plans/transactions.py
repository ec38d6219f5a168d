"""Card transactions: comma-separated export to a month-partitioned table.

The export is read under a declared schema, landed unchanged as Parquet,
read back, typed (strict dates, exact money) and appended to a table
partitioned by month.  The month partition is an extra ``dt_month`` column
(the first day of the month of ``dt``), so a filter on it prunes partitions
at planning time; :func:`read_month` adds it for the caller.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riverbank.functions.scalars import month_start, parse_date, to_money
from riverbank.session import use_utc
from riverbank.sinks.tables import append_by_month, compact_months, create_monthly_table, month_column, month_files
from riverbank.sources.files import read_csv, read_parquet

CSV_SCHEMA = StructType([
    StructField("customer_id", StringType(), True),
    StructField("transaction_date", StringType(), True),
    StructField("product_purchased", StringType(), True),
    StructField("transaction_amount", DoubleType(), True),
    StructField("payment_method", StringType(), True),
    StructField("transaction_status", StringType(), True),
    StructField("transaction_type", StringType(), True),
])
TEXT_LIMIT = 128
TABLE_COLUMNS = [
    ("customer_id", f"VARCHAR({TEXT_LIMIT})"),
    ("product_purchased", f"VARCHAR({TEXT_LIMIT})"),
    ("amount", "DECIMAL(18,2)"),
    ("payment_method", f"VARCHAR({TEXT_LIMIT})"),
    ("transaction_status", f"VARCHAR({TEXT_LIMIT})"),
    ("transaction_type", f"VARCHAR({TEXT_LIMIT})"),
    ("dt", "DATE"),
]
TEXT_COLUMNS = [name for name, kind in TABLE_COLUMNS if kind.startswith("VARCHAR")]
MONTH_COLUMN = month_column("dt")
LOG = logging.getLogger(__name__)


class LoadRejected(ValueError):
    """The typed rows break a table constraint; nothing was appended."""


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The export under the declared seven-column schema, bound by position.

    Empty and NULL text both read as NULL; an amount that is not a number
    reads as NULL.  Quoted cells may hold line breaks, so a file is read by a
    single task: exports should come in many files.
    """
    raw = read_csv(spark, path, CSV_SCHEMA, header=True, multiline=True)
    return raw.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in CSV_SCHEMA.fields
    ])


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace a Parquet dataset with ``df`` (column names kept as they are)."""
    df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Typed transactions: strict ``yyyy-MM-dd`` dates, money to the cent."""
    return raw.select(
        "customer_id",
        "product_purchased",
        to_money("transaction_amount").alias("amount"),
        "payment_method",
        "transaction_status",
        "transaction_type",
        parse_date("transaction_date").alias("dt"),
    )


def load_report(typed: DataFrame) -> dict:
    """Row count, dated and undated rows, date range and longest text, in one pass."""
    longest = reduce(F.greatest, [F.max(F.length(c)) for c in TEXT_COLUMNS]) if len(TEXT_COLUMNS) > 1 else F.max(F.length(TEXT_COLUMNS[0]))
    row = typed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("dt").alias("with_date"),
        F.count_if(F.col("dt").isNull()).alias("without_date"),
        F.min("dt").alias("min_dt"),
        F.max("dt").alias("max_dt"),
        longest.alias("longest_text"),
    ).first()
    return row.asDict()


def null_profile(typed: DataFrame) -> DataFrame:
    """All rows, rows with a date and rows without, as one aggregate."""
    return typed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("dt").alias("with_date"),
        F.count_if(F.col("dt").isNull()).alias("without_date"),
    )


def date_range(typed: DataFrame) -> DataFrame:
    """Earliest and latest transaction date."""
    return typed.agg(F.min("dt").alias("min_dt"), F.max("dt").alias("max_dt"))


def monthly_summary(typed: DataFrame) -> DataFrame:
    """Per month and transaction type: count, summed amount, missing amounts."""
    return typed.groupBy(month_start("dt").alias("month"), "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def read_month(spark: SparkSession, table: str, month: dt.date) -> DataFrame:
    """Rows of one month.  The predicate on the month column prunes every
    other partition before any file is opened."""
    first = month.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return (
        spark.table(table)
        .filter((F.col(MONTH_COLUMN) == F.lit(first)) & (F.col("dt") >= F.lit(first)) & (F.col("dt") < F.lit(nxt)))
        .drop(MONTH_COLUMN)
    )


def load_transactions(spark: SparkSession, csv_path: str, raw_path: str, table: str,
                      files_per_month: int | None = None) -> tuple[DataFrame, dict]:
    """The whole load: CSV, raw Parquet landing, typing, checks, append.

    Returns the typed rows (read back from the landed Parquet) and the load
    report.  A text longer than 128 characters rejects the load before
    anything is appended.
    """
    use_utc(spark)
    landed = write_parquet(read_transactions_csv(spark, csv_path), raw_path)
    typed = clean_transactions(landed)
    report = load_report(typed)
    LOG.info(
        "transactions: %s rows, %s with a date, %s without; dates %s to %s",
        report["total_rows"], report["with_date"], report["without_date"], report["min_dt"], report["max_dt"],
    )
    if report["longest_text"] is not None and report["longest_text"] > TEXT_LIMIT:
        raise LoadRejected(f"a text value has {report['longest_text']} characters, above {TEXT_LIMIT}")
    create_monthly_table(spark, table, TABLE_COLUMNS, "dt")
    append_by_month(typed, table, "dt", files_per_month)
    return typed, report


def compact_transactions(spark: SparkSession, table: str) -> DataFrame:
    """Merge the small files that repeated loads left in the table.

    Returns one row per month: its rows and amount as stored afterwards, and
    its number of files before and after.
    """
    files = "month date, files long"
    before = spark.createDataFrame(month_files(spark, table, "dt").select("month", "files").collect(), files)
    compact_months(spark, table, "dt")
    spark.catalog.refreshTable(table)
    after = month_files(spark, table, "dt")
    months = spark.table(table).groupBy(F.col(MONTH_COLUMN).alias("month")).agg(
        F.count("*").alias("row_count"), F.sum("amount").cast("decimal(38,2)").alias("total_amount"))
    same = lambda other: months["month"].eqNullSafe(other["month"])
    return months.join(before, same(before)).join(after, same(after)).select(
        months["month"], "row_count", "total_amount", before["files"].alias("files_before"), after["files"].alias("files_after"))
