"""Edge cases of the retail operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from riverbank.operators import incremental, marts, quality
from riverbank.operators.joins import order_details
from riverbank.session import fresh_namespace

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, 10, 0, tzinfo=UTC)


def frames(spark, orders, items):
    o = spark.createDataFrame(orders, "order_id bigint, order_date timestamp, customer_id bigint, order_status string")
    i = spark.createDataFrame(
        items, "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(18,2)"
    )
    p = spark.createDataFrame([(7, "lamp", 1)], "product_id bigint, product_name string, category_id bigint")
    c = spark.createDataFrame([(1, "home")], "category_id bigint, category_name string")
    return o, i, p, c


def test_one_order_two_items(spark):
    o, i, p, c = frames(spark, [(1, T0, 10, "Completed")],
                        [(100, 1, 7, 2, Decimal("10.00")), (101, 1, 7, 1, Decimal("5.00"))])
    details = order_details(o, i, p, c)
    row = marts.daily_sales(details).collect()[0]
    assert (row.order_count, row.total_items_sold, row.total_revenue, row.avg_order_value) == (
        1, 3, Decimal("25.00"), Decimal("25.00"))
    plain = marts.daily_sales(details, distinct_orders=False).collect()[0]
    assert (plain.order_count, plain.avg_order_value) == (2, Decimal("12.50"))


def test_literal_join_pairs_order_with_item_id(spark):
    o, i, p, c = frames(spark, [(1, T0, 10, "Completed")], [(1, 9, 7, 1, Decimal("3.00"))])
    rows = order_details(o, i, p, c, item_key="order_item_id").collect()
    assert [(r.order_id, r.quantity) for r in rows] == [(1, 1)]
    assert order_details(o, i, p, c).count() == 0


def test_status_must_match_exactly(spark):
    o, i, p, c = frames(spark, [(1, T0, 10, "completed"), (2, T0, 10, None), (3, T0, 10, "Completed ")],
                        [(100, 1, 7, 1, Decimal("1.00")), (101, 2, 7, 1, Decimal("1.00")),
                         (102, 3, 7, 1, Decimal("1.00"))])
    assert marts.daily_sales(order_details(o, i, p, c)).count() == 0


def test_average_rounds_half_up_on_exact_cents(spark):
    o, i, p, c = frames(spark, [(1, T0, 10, "Completed"), (2, T0, 11, "Completed"), (3, T0, 12, "Completed"),
                                (4, T0, 13, "Completed")],
                        [(100, 1, 7, 1, Decimal("0.01")), (101, 2, 7, 1, Decimal("0.01")),
                         (102, 3, 7, 1, Decimal("0.00")), (103, 4, 7, 1, Decimal("0.00"))])
    # 0.02 / 4 = 0.005 -> 0.01
    assert marts.daily_sales(order_details(o, i, p, c)).collect()[0].avg_order_value == Decimal("0.01")


CUSTOMER = "customer_id bigint, name string"


def test_append_adds_only_ids_above_the_mark(spark):
    table = f"{fresh_namespace(spark, 't')}.customers"
    incremental.incremental_append(spark, spark.createDataFrame([(1, "a"), (5, "e")], CUSTOMER), table, "customer_id")
    source = spark.createDataFrame([(1, "a"), (3, "c"), (5, "e"), (6, "f")], CUSTOMER)
    result = incremental.incremental_append(spark, source, table, "customer_id")
    assert sorted(r.customer_id for r in result.collect()) == [1, 5, 6]
    again = incremental.incremental_append(spark, source, table, "customer_id")
    assert again.count() == 3


def test_append_into_empty_table_loads_everything(spark):
    table = f"{fresh_namespace(spark, 't')}.customers"
    spark.createDataFrame([], CUSTOMER).write.saveAsTable(table)
    source = spark.createDataFrame([(1, "a"), (3, "c")], CUSTOMER)
    assert incremental.incremental_append(spark, source, table, "customer_id").count() == 2


CATEGORY = "category_id bigint, category_name string, parent_category string, created_at timestamp, updated_at timestamp"
JAN, FEB, MAR = (dt.datetime(2025, m, 1, tzinfo=UTC) for m in (1, 2, 3))


def test_merge_updates_listed_columns_and_keeps_created_at(spark):
    table = f"{fresh_namespace(spark, 't')}.categories"
    cols = ["category_name", "parent_category", "updated_at"]
    first = spark.createDataFrame([(1, "a", "p", JAN, JAN), (2, "b", "p", JAN, JAN)], CATEGORY)
    incremental.incremental_merge(spark, first, table, "category_id", "updated_at", cols)
    changes = spark.createDataFrame(
        [(1, "a2", None, FEB, MAR), (2, "b2", "q", FEB, JAN), (3, "c", "r", FEB, None), (4, "d", "s", FEB, FEB)],
        CATEGORY)
    merged = {r.category_id: r for r in
              incremental.incremental_merge(spark, changes, table, "category_id", "updated_at", cols).collect()}
    assert merged[1].category_name == "a2" and merged[1].parent_category is None
    assert merged[1].created_at.replace(tzinfo=None) == JAN.replace(tzinfo=None)
    assert merged[2].category_name == "b"          # updated_at equal to the mark: skipped
    assert 3 not in merged                        # NULL cursor: skipped
    assert merged[4].category_name == "d"          # new key: inserted
    rerun = incremental.incremental_merge(spark, changes, table, "category_id", "updated_at", cols)
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, merged.values()))


def test_merge_refuses_two_rows_for_one_key(spark):
    table = f"{fresh_namespace(spark, 't')}.categories"
    incremental.incremental_merge(spark, spark.createDataFrame([(1, "a", "p", JAN, JAN)], CATEGORY), table,
                                  "category_id", "updated_at")
    changes = spark.createDataFrame([(1, "x", "p", JAN, FEB), (1, "y", "p", JAN, FEB)], CATEGORY)
    with pytest.raises(incremental.MergeConflictError):
        incremental.incremental_merge(spark, changes, table, "category_id", "updated_at")
    assert [r.category_name for r in spark.table(table).collect()] == ["a"]


KEYS = "order_id bigint, customer_id bigint"


def test_not_null_unique_and_duplicate_counts(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (None, 1), (None, 1)], KEYS)
    assert quality.not_null(df, "order_id").count() == 2
    assert [tuple(r) for r in quality.unique(df, "order_id").collect()] == [(1, 2)]
    assert [r.duplicates for r in quality.duplicate_counts(df, "order_id").collect()] == [2]


def test_relationship_reports_only_unknown_keys(spark):
    child = spark.createDataFrame([(1, None), (2, 99), (3, 1)], KEYS)
    parent = spark.createDataFrame([(1,)], "customer_id bigint")
    assert [r.order_id for r in quality.relationships(child, "customer_id", parent).collect()] == [2]
    report = quality.run_checks(child, [quality.Check("relationships", "customer_id", "warn", parent=parent)])
    assert [(r.failures, r.status) for r in report.collect()] == [(1, "warn")]


@pytest.mark.parametrize("hours,status", [(6, "pass"), (7, "warn"), (25, "error"), (24 * 4, "error")])
def test_freshness_thresholds(spark, hours, status):
    as_of = dt.datetime(2025, 4, 1, 12, 0, tzinfo=UTC)
    df = spark.createDataFrame([(as_of - dt.timedelta(hours=hours),)], "created_at timestamp")
    row = quality.freshness(df, "created_at", as_of, dt.timedelta(hours=6), dt.timedelta(days=1), 3).collect()[0]
    assert row.status == status
    if hours > 72:
        assert row.max_loaded_at is None and row.age_seconds is None
    else:
        assert row.age_seconds == hours * 3600


def test_warehouse_rerun_changes_nothing(spark, sf0001):
    from riverbank.plans import retail

    namespace = fresh_namespace(spark, "t")
    first = retail.retail_warehouse_build(spark, sf0001, namespace=namespace)
    tables = ["stg_customers", "stg_categories_merge", "daily_sales", "orders_quality_report"]
    before = {t: sorted(map(tuple, spark.table(f"{namespace}.{t}").collect()), key=str) for t in tables}
    details_before = spark.table(f"{namespace}.order_details").drop("_loaded_at").collect()
    retail.retail_warehouse_build(spark, sf0001, namespace=namespace)
    after = {t: sorted(map(tuple, spark.table(f"{namespace}.{t}").collect()), key=str) for t in tables}
    assert before == after
    details_after = spark.table(f"{namespace}.order_details").drop("_loaded_at").collect()
    assert sorted(map(tuple, details_before), key=str) == sorted(map(tuple, details_after), key=str)
    assert len(first.columns) == 5
    loaded = spark.table(f"{namespace}.order_details").select("_loaded_at").distinct().count()
    assert loaded == 1


def test_per_order_marts_equal_the_detail_marts(spark, odd_dir):
    from riverbank.plans import retail

    st = retail.publish_all_staging(spark, odd_dir)
    tables = (st["stg_orders"], st["stg_order_items"], st["stg_products"], st["stg_categories"])
    details = order_details(*tables)
    customers = spark.read.parquet(f"{odd_dir}/raw_customers.parquet")
    pairs = [
        (marts.daily_sales_from_tables(*tables), marts.daily_sales(details)),
        (marts.daily_sales_from_tables(*tables, item_key="order_item_id", distinct_orders=False),
         marts.daily_sales(order_details(*tables, item_key="order_item_id"), distinct_orders=False)),
        (marts.customer_order_summary_from_tables(*tables), marts.customer_order_summary(details)),
        (marts.segment_monthly_revenue_from_tables(*tables, customers),
         marts.segment_monthly_revenue(details, customers)),
    ]
    for fast, plain in pairs:
        assert fast.exceptAll(plain).isEmpty() and plain.exceptAll(fast).isEmpty()
