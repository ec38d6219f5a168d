"""Catalog and storage inventories, file listings and table previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.sinks.tables import quote
from riverbank.sources.files import read_source

INVENTORY_SCHEMA = (
    "namespace string, table_name string, column_name string, data_type string, "
    "is_partition boolean, location string"
)


def _location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def table_inventory(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """One row per table and column of the catalog (or of one namespace):
    type, partition flag, storage location and the table's row count.

    Metadata comes from the catalog; the row counts of all tables are
    computed by one distributed job (a union of per-table counts).
    """
    namespaces = [namespace] if namespace else [r[0] for r in spark.sql("SHOW NAMESPACES").collect()]
    columns, counts = [], []
    for ns in namespaces:
        for t in spark.catalog.listTables(ns):
            if t.isTemporary or (t.tableType or "").upper() == "VIEW":
                continue
            full = f"{ns}.{t.name}"
            location = _location(spark, full)
            for c in spark.catalog.listColumns(full):
                columns.append((ns, t.name, c.name, c.dataType, bool(c.isPartition), location))
            counts.append(spark.table(full).select(
                F.lit(ns).alias("namespace"), F.lit(t.name).alias("table_name")
            ).groupBy("namespace", "table_name").count())
    described = spark.createDataFrame(columns, INVENTORY_SCHEMA)
    if not counts:
        return described.withColumn("row_count", F.lit(None).cast("bigint"))
    row_counts = reduce(DataFrame.unionByName, counts).withColumnRenamed("count", "row_count")
    joined = described.join(row_counts, ["namespace", "table_name"], "left")
    return joined.select(
        "namespace", "table_name", "column_name", "data_type", "is_partition", "location",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def table_files(df: DataFrame) -> DataFrame:
    """The data files behind a file-based table or frame: path, bytes and
    rows per file, from the scan's hidden ``_metadata`` column."""
    return df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("row_count"))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects under a storage root: path, length and modification time.

    Uses the binary-file source with the content column pruned, so only
    the listing is read.  Hidden files (names starting with ``_`` or ``.``)
    are skipped, as Spark does for data files.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length", "modificationTime")
    )


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in no defined order unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


# ---------------------------------------------------------------- jobs

def table_files_of_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files behind the raw orders table."""
    return table_files(read_source(spark, source_dir, "raw_orders"))


def object_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects of the landing folder."""
    return list_objects(spark, source_dir)


def table_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """First rows of the raw orders table."""
    return preview(read_source(spark, source_dir, "raw_orders"), n)
