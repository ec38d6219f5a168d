"""Physical plans: filters reach the scans, only needed columns are read,
hot keys are reduced before shuffles."""

from __future__ import annotations

import contextlib
import io

from riverbank.operators import marts
from riverbank.plans import retail, sensors


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_status_filter_and_pruning_reach_the_orders_scan(spark, sf001):
    staged = retail.publish_all_staging(spark, sf001)
    mart = marts.daily_sales_from_tables(
        staged["stg_orders"], staged["stg_order_items"], staged["stg_products"], staged["stg_categories"]
    )
    plan = plan_of(mart)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed)" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp,status:string>" in plan
    assert "shipping_address" not in plan


def test_latest_versions_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(retail.orders_latest_version(spark, sf001))
    final, partial = plan.split("Exchange", 1)
    assert "Aggregate" in final and "Aggregate" in partial


def test_top_products_limit_runs_before_the_shuffle(spark, sf001):
    plan = plan_of(retail.top_products_per_category(spark, sf001))
    after_shuffle, before_shuffle = plan.split("Exchange", 1)
    assert "WindowGroupLimit" in after_shuffle and "WindowGroupLimit" in before_shuffle


def test_sensor_reports_read_only_the_payload(spark, sf001):
    plan = plan_of(sensors.sensor_validated_readings(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan
