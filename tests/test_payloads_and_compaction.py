"""Field profiles of JSON replies, and merging the files of a monthly table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverbank.operators.payloads import fields_of, payload_fields
from riverbank.plans import transactions as tx
from riverbank.session import fresh_namespace
from riverbank.sinks.tables import append_by_month, compact_months, create_monthly_table, month_files


@pytest.mark.parametrize("text", [None, "", " ", "{", "[1] ]", "{} x", "{'a': 1}", "NaN", "[Infinity]", "[1,]", "<html>"])
def test_broken_documents_have_no_fields(text):
    assert fields_of(text) is None


def test_fields_of_any_depth():
    text = ' {"a": {"b": [1, "1", null, [true]]}, "é.x": -1.5e3, "\\ud800": ' + "9" * 5000 + "} "
    assert sorted(fields_of(text)) == [
        ("", "object", 1), ("?", "number", 1), ("a", "object", 1), ("a.b", "array", 1), ("a.b[]", "array", 1),
        ("a.b[]", "null", 1), ("a.b[]", "number", 1), ("a.b[]", "string", 1), ("a.b[][]", "boolean", 1), ("é.x", "number", 1)]


def test_replies_are_counted_by_endpoint(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    replies = spark.createDataFrame([
        ("t", 200, '[{"p": 1}, {"p": 2}]', day(1)), ("t", 200, '[{"p": "3"}, {"p": 4}]', day(3)), ("t", 200, "[", day(4)),
        ("t", 500, "[]", day(5)), (None, 200, "null", None), ("t", None, "{}", day(6)), ("t", 200, None, day(7)),
    ], "endpoint string, status int, body string, fetched_at timestamp")
    assert {tuple(row) for row in payload_fields(replies).collect()} == {
        ("t", "", "array", 2, 2, day(1), day(3)), ("t", "[]", "object", 2, 4, day(1), day(3)),
        ("t", "[].p", "number", 2, 3, day(1), day(3)), ("t", "[].p", "string", 1, 1, day(3), day(3)),
        (None, "", "null", 1, 1, None, None)}
    assert payload_fields(replies.limit(0)).count() == 0


@pytest.fixture()
def table(spark):
    name = f"{fresh_namespace(spark, 'compaction')}.sales"
    create_monthly_table(spark, name, tx.TABLE_COLUMNS, "dt")
    return name


def load(spark, table, times):
    rows = spark.range(40).select(
        *[F.lit("x").alias(c) for c, kind in tx.TABLE_COLUMNS if kind.startswith("VARCHAR")], F.lit(1.25).cast("decimal(18,2)").alias("amount"),
        F.when(F.col("id") % 4 > 0, F.make_date(F.lit(2024), (F.col("id") % 4).cast("int"), F.lit(5))).alias("dt"))
    for _ in range(times):
        append_by_month(rows, table, "dt")


def test_small_files_are_merged_and_rows_stay(spark, table):
    load(spark, table, 3)
    before = spark.table(table).groupBy(*spark.table(table).columns).count().collect()
    report = {row["month"]: row for row in tx.compact_transactions(spark, table).collect()}
    assert set(report) == {None, *(dt.date(2024, m, 1) for m in (1, 2, 3))}
    assert all((r.row_count, float(r.total_amount), r.files_before, r.files_after) == (30, 37.5, 3, 1) for r in report.values())
    after = spark.table(table).groupBy(*spark.table(table).columns).count().collect()
    assert sorted(map(str, before)) == sorted(map(str, after))
    assert compact_months(spark, table, "dt") == []


def test_large_months_get_several_files_and_an_empty_table_none(spark, table):
    assert compact_months(spark, table, "dt") == []
    load(spark, table, 12)
    size = month_files(spark, table, "dt").agg(F.max("bytes")).first()[0]
    assert len(compact_months(spark, table, "dt", size // 2 + 1)) == 4
    assert spark.table(table).count() == 480
    assert {row.files for row in month_files(spark, table, "dt").collect()} <= {1, 2}
