"""Catalog inventory, file listings and previews."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from riverbank.plans import catalog, transactions as tx
from riverbank.session import fresh_namespace


def test_inventory_lists_partition_columns_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up export rows for the test.
    rows = [("C1", f"2024-0{m}-15", "lamp", 10.0, "Cash", "Completed", "Purchase") for m in (2, 3)]
    spark.createDataFrame(rows, tx.CSV_SCHEMA).write.option("header", True).csv(f"{root}/csv")
    namespace = fresh_namespace(spark, "t")
    tx.load_transactions(spark, f"{root}/csv", f"{root}/raw", f"{namespace}.transactions")
    inventory = catalog.table_inventory(spark, namespace).collect()
    columns = [(r.column_name, r.is_partition) for r in inventory]
    assert columns.count(("dt_month", True)) == 1
    assert {r.row_count for r in inventory} == {2}
    assert {r.data_type for r in inventory if r.column_name == "amount"} == {"decimal(18,2)"}
    assert all(r.location for r in inventory)


def test_files_listing_and_preview(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/raw_orders.parquet")
    files = catalog.table_files(orders).collect()
    assert sum(r.row_count for r in files) == orders.count()
    assert all(r.file_size > 0 for r in files)
    listing = catalog.list_objects(spark, sf0001)
    assert listing.filter(F.col("path").endswith("raw_orders.parquet")).count() == 1
    preview = catalog.preview(orders, 20)
    assert preview.count() == min(20, orders.count())
    assert preview.exceptAll(orders).isEmpty()
