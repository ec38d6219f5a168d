"""Jobs without a plain SQL statement, checked against brute-force Python
versions, exact round trips or their stated error bounds."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import math
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riverbank.operators import customers as customer_ops
from riverbank.operators import incremental, products
from riverbank.plans import clients, retail, sensors, transactions as tx, weather
from riverbank.session import fresh_namespace


def test_running_balance_matches_a_loop(spark, odd_dir):
    logs = retail.stg_inventory_logs(spark, odd_dir)
    got = sorted((r.log_id, r.balance) for r in products.running_balance(logs, bucket="1 hour").collect())
    rows = [r for r in logs.collect() if r.product_id is not None and r.log_time is not None]
    rows.sort(key=lambda r: (r.product_id, r.log_time, r.log_id is None, r.log_id or 0))
    balance, expected = {}, []
    for r in rows:
        if r.quantity_change is not None:
            balance[r.product_id] = balance.get(r.product_id, 0) + r.quantity_change
        expected.append((r.log_id, balance.get(r.product_id)))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_monthly_replay_matches_repeated_runs(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_customers.parquet").filter(F.col("registration_date").isNotNull())
    closed_form = {(r.customer_id, r.load_month) for r in customer_ops.append_replay_by_month(raw).collect()}
    months = sorted({r.m for r in raw.select(F.trunc(F.to_date("registration_date"), "MM").alias("m")).collect()})
    table = f"{fresh_namespace(spark, 't')}.customers_replay"
    loaded = {}
    for month in months:
        nxt = (month + dt.timedelta(days=32)).replace(day=1)
        source = raw.filter(F.to_date("registration_date") < F.lit(nxt)).select("customer_id")
        incremental.incremental_append(spark, source, table, "customer_id")
        for r in spark.table(table).collect():
            loaded.setdefault(r.customer_id, month)
    assert closed_form == set(loaded.items())


def test_ticker_rows_match_python_parsing(spark, odd_dir):
    got = {(r.request_id, r.pos): r.element for r in weather.ticker_price_rows(spark, odd_dir).collect()}
    expected = {}
    for r in spark.read.parquet(f"{odd_dir}/api_responses.parquet").collect():
        if r.endpoint != "ticker" or r.status != 200 or r.body is None:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for pos, element in enumerate(doc):
            if isinstance(element, dict):
                expected[(r.request_id, pos)] = {
                    k: (None if v is None else v if isinstance(v, str) else json.dumps(v)) for k, v in element.items()
                }
    assert set(got) == set(expected)
    for key, element in expected.items():
        assert {k: (float(v) if v and v.replace(".", "", 1).replace("-", "", 1).isdigit() else v)
                for k, v in got[key].items()} == {
            k: (float(v) if v and v.replace(".", "", 1).replace("-", "", 1).isdigit() else v)
            for k, v in element.items()}


def rank_ok(values, q, picked):
    n = len(values)
    ordered = sorted(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == picked]
    return any(abs(rk - target) <= slack for rk in ranks)


def test_hourly_percentiles_within_rank_bounds(spark, sf001):
    readings = sensors.sensor_validated_readings(spark, sf001).filter(F.col("event_time").isNotNull())
    groups = defaultdict(list)
    for r in readings.select("sensor_id", F.date_trunc("hour", F.to_timestamp("event_time")).alias("h"),
                             "temperature").collect():
        groups[(r.sensor_id, r.h)].append(r.temperature)
    for r in sensors.sensor_hourly_percentiles_approx(spark, sf001).collect():
        values = groups[(r.sensor_id, r.hour)]
        assert r.readings == len(values)
        assert rank_ok(values, 0.5, r.p50_temperature) and rank_ok(values, 0.95, r.p95_temperature)


def test_distinct_estimates_within_five_percent(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/raw_orders.parquet").filter(F.col("order_date").isNotNull())
    exact = {r.d: r.n for r in orders.groupBy(F.to_date("order_date").alias("d"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in retail.daily_distinct_customers_approx(spark, sf001).collect():
        assert abs(r.approx_customers - exact[r.order_day]) <= 0.05 * exact[r.order_day]


def test_order_value_quantiles_within_rank_bounds(spark, sf001):
    latest = retail.orders_latest_version(spark, sf001).filter(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    groups = defaultdict(list)
    for r in latest.select(F.trunc(F.to_date("order_date"), "MM").alias("m"), "currency", "total_amount").collect():
        groups[(r.m, r.currency)].append(r.total_amount)
    for r in retail.order_value_quantiles_approx(spark, sf001).collect():
        values = groups[(r.month, r.currency)]
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, q, v)


def test_client_landing_replaces_only_its_batches(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    flat = spark.read.parquet(f"{sf0001}/client_profiles.parquet")
    first = clients.land_clients(flat, root).count()
    again = clients.land_clients(flat, root)
    assert first == again.count() == flat.count()
    one_batch = flat.filter(F.col("batch_time") == flat.agg(F.min("batch_time")).first()[0])
    after = clients.land_clients(one_batch.limit(1), root)
    assert after.count() == flat.count() - one_batch.count() + 1


def test_overlong_text_rejects_the_load(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up export rows; the second has a 129-character product name.
    rows = [("C1", "2024-03-01", "lamp", 10.0, "Cash", "Completed", "Purchase"),
            ("C2", "2024-03-02", "x" * 129, 11.0, "Cash", "Completed", "Purchase")]
    spark.createDataFrame(rows, tx.CSV_SCHEMA).write.option("header", True).csv(f"{root}/csv")
    table = f"{fresh_namespace(spark, 't')}.transactions"
    with pytest.raises(tx.LoadRejected):
        tx.load_transactions(spark, f"{root}/csv", f"{root}/raw", table)
    assert not spark.catalog.tableExists(table) or spark.table(table).count() == 0


def test_month_read_prunes_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rows = [("C1", f"2024-0{m}-15", "lamp", 10.0, "Cash", "Completed", "Purchase") for m in (2, 3, 4)]
    spark.createDataFrame(rows, tx.CSV_SCHEMA).write.option("header", True).csv(f"{root}/csv")
    table = f"{fresh_namespace(spark, 't')}.transactions"
    tx.load_transactions(spark, f"{root}/csv", f"{root}/raw", table)
    month = tx.read_month(spark, table, dt.date(2024, 3, 1))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        month.explain()
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(dt_month" in plan and "2024-03-01" in plan
    assert [r.dt for r in month.collect()] == [dt.date(2024, 3, 15)]


def test_spread_monthly_append_keeps_every_row(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(f"{sf0001}/card_transactions.parquet").write.option("header", True).csv(f"{root}/csv")
    table = f"{fresh_namespace(spark, 't')}.transactions"
    typed, report = tx.load_transactions(spark, f"{root}/csv", f"{root}/raw", table, files_per_month=3)
    stored = spark.table(table).drop(tx.MONTH_COLUMN)
    assert stored.exceptAll(typed).isEmpty() and typed.exceptAll(stored).isEmpty()
    assert report["total_rows"] == report["with_date"] + report["without_date"] == stored.count()
    files = spark.table(table).select(F.input_file_name().alias("f"), tx.MONTH_COLUMN).distinct()
    assert files.groupBy(tx.MONTH_COLUMN).count().agg(F.max("count")).first()[0] <= 3
