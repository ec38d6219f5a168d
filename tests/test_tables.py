"""Lasting views, single months and rebuilt tables in the catalog."""

from __future__ import annotations

import datetime as dt

import pytest

from riverbank.plans import retail
from riverbank.session import fresh_namespace
from riverbank.sinks import tables

MARCH = dt.date(2024, 3, 1)


def contents(spark, table):
    return sorted(map(tuple, spark.table(table).select("a", "d").collect()), key=str)


@pytest.fixture
def monthly(spark):
    table = f"{fresh_namespace(spark, 'months')}.t"
    tables.create_monthly_table(spark, table, [("a", "VARCHAR(5)"), ("d", "DATE")], "d")
    rows = [("x", dt.date(2024, 3, 1)), ("x", dt.date(2024, 3, 1)), ("y", dt.date(2024, 3, 31)), ("z", dt.date(2024, 4, 1)),
            ("n", None), ("o", dt.date(2023, 3, 5))]
    tables.append_by_month(spark.createDataFrame(rows, "a string, d date"), table, "d")
    return table


def export(spark, *rows):
    return spark.createDataFrame(list(rows), "a string, d date")


def other_files(spark, table):
    return set(spark.table(table).where("d_month is null or d_month <> date'2024-03-01'").inputFiles())


def test_one_month_is_replaced_and_other_files_stay(spark, monthly):
    before, files = contents(spark, monthly), other_files(spark, monthly)
    rest = [row for row in before if row[1] is None or (row[1].year, row[1].month) != (2024, 3)]
    for _ in range(2):
        tables.replace_month(export(spark, ("q", MARCH), ("q", MARCH)), monthly, "d", MARCH)
        assert contents(spark, monthly) == sorted([*rest, ("q", MARCH), ("q", MARCH)], key=str)
        assert other_files(spark, monthly) == files
    tables.replace_month(export(spark), monthly, "d", dt.date(2024, 3, 9))
    assert contents(spark, monthly) == rest


@pytest.mark.parametrize("row,error", [
    (("q", None), tables.MonthMismatchError), (("q", dt.date(2024, 4, 1)), tables.MonthMismatchError),
    (("too long", MARCH), ValueError)])
def test_a_bad_export_changes_nothing(spark, monthly, row, error):
    before, files = contents(spark, monthly), set(spark.table(monthly).inputFiles())
    with pytest.raises(error):
        tables.replace_month(export(spark, ("q", MARCH), row), monthly, "d", MARCH)
    assert contents(spark, monthly) == before and set(spark.table(monthly).inputFiles()) == files


def test_staging_views_outlast_their_session(spark, sf0001):
    raw, staging = fresh_namespace(spark, "raw"), fresh_namespace(spark, "staging")
    sources = {table: spark.read.parquet(f"{sf0001}/{table}.parquet") for table, _, _ in retail.STAGING_SQL.values()}
    for table, rows in sources.items():
        tables.publish_table(rows.limit(0), f"{raw}.{table}")
    for _ in range(2):
        views = retail.publish_lasting_staging(spark.newSession(), raw, staging)
    later = spark.newSession()
    assert {later.table(view).count() for view in views} == {0}
    tables.append_table(sources["raw_orders"], f"{raw}.raw_orders")
    orders = spark.newSession().table(f"{staging}.stg_orders")
    assert orders.count() == sources["raw_orders"].count() and "order_status" in orders.columns


def test_a_table_rebuilt_from_itself_is_written_once(spark):
    table = f"{fresh_namespace(spark, 'rebuilt')}.t"
    tables.publish_table(spark.range(3), table)
    tables.replace_table_from(spark, spark.table(table).selectExpr("id + 1 as id"), table)
    assert sorted(row.id for row in spark.table(table).collect()) == [1, 2, 3]
    assert [row.tableName for row in spark.sql(f"SHOW TABLES IN {table.split('.')[0]}").where("not isTemporary").collect()] == ["t"]


def test_a_failed_rebuild_leaves_the_table(spark):
    table = f"{fresh_namespace(spark, 'rebuilt')}.t"
    tables.publish_table(spark.range(3), table)
    with pytest.raises(Exception, match="made to fail"):
        tables.replace_table_from(spark, spark.table(table).selectExpr("raise_error('made to fail') as id"), table)
    assert spark.table(table).count() == 3
