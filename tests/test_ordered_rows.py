"""Ordered rows, histories, baskets and cohorts against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riverbank.operators import baskets, customers, history, orders
from riverbank.operators.sequences import number_rows
from riverbank.session import fresh_namespace


def test_positions_have_no_gaps_and_follow_the_previous_row(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["busy"] * 5 + ["a", None]), rng.choice([None, *range(100)]), i) for i in range(600)]
    found = number_rows(spark.createDataFrame(rows, "k string, t int, i int").repartition(5), "k", ["t", "i"],
                        F.floor(F.col("t") / 7), ["i"]).collect()
    expected = {}
    for key in ("busy", "a", None):
        before = None
        for at, (_, _, i) in enumerate(sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2])), 1):
            expected[i] = (at, before)
            before = i
    assert {row.i: (row.position, row.previous and row.previous.i) for row in found} == expected


def test_status_changes_match_a_loop(spark):
    rng = random.Random(8)
    start = dt.datetime(2024, 1, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None] + [start + dt.timedelta(hours=rng.randrange(200)) for _ in range(9)]),
             rng.choice(["Pending", "pending", "Shipped", None])) for _ in range(500)]
    expected = defaultdict(set)
    for order in (1, 2, 3):
        versions = sorted(((t is not None, t or start, s is not None, s or "") for o, t, s in rows if o == order))
        for before, after in zip(versions, versions[1:]):
            if after[0] and before[2:] != after[2:]:
                expected[after[1].date(), before[3] or None, after[3] or None].add(order)
    found = orders.status_changes(spark.createDataFrame(rows, "order_id long, updated_at timestamp, status string"))
    assert {(r.day, r.from_status, r.to_status): r.orders for r in found.collect()} == {k: len(v) for k, v in expected.items()}


VERSIONS = "id long, name string, at timestamp"


@pytest.mark.parametrize("runs", [1, 3])
def test_history_is_the_same_for_one_run_and_for_several(spark, runs):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    rows = [(rng.choice([1, 1, 2, 3]), rng.choice(["a", "b", None]), rng.choice([None, start + dt.timedelta(days=rng.randrange(90))]))
            for _ in range(120)]
    table = f"{fresh_namespace(spark, 'history')}.h"
    times = sorted({row[2] for row in rows if row[2]})
    for run in range(1, runs + 1):
        until = times[len(times) * run // runs - 1]
        part = spark.createDataFrame([row for row in rows if row[2] is None or row[2] <= until], VERSIONS)
        for _ in range(2):  # a repeated run changes nothing
            history.take_in_versions(spark, part, table, "id", "at")
    expected = set()
    for key, name, at in rows:
        if at:
            end = min((t for k, _, t in rows if k == key and t and t > at), default=None)
            expected.add((key, name, at, end, end is None))
    found = [tuple(row) for row in spark.table(table).collect()]
    assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("block_items", [3, 500])
def test_pairs_match_all_combinations(spark, block_items):
    rng = random.Random(6)
    lines = [(order, rng.randrange(40)) for order in range(30) for _ in range(rng.randrange(6))]
    lines += [(99, item) for item in range(40)] + [(None, 1), (1, None)]
    held = defaultdict(set)
    for order, item in lines:
        if order is not None and item is not None:
            held[order].add(item)
    single = Counter(item for items in held.values() for item in items)
    both = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    found = baskets.bought_together(spark.createDataFrame(lines, "order_id long, product_id long"), block_items=block_items)
    assert found.columns == ["product_a", "product_b", "orders_both", "orders_a", "orders_b"]
    assert Counter(map(tuple, found.collect())) == Counter((a, b, n, single[a], single[b]) for (a, b), n in both.items())


def test_cohorts_start_complete(spark):
    day = dt.datetime
    rows = [(1, day(2023, 12, 31)), (1, day(2024, 2, 1)), (1, day(2024, 2, 2)), (2, day(2023, 12, 1)), (3, day(2024, 2, 9)),
            (None, day(2023, 1, 1)), (4, None)]
    found = customers.cohort_retention(spark.createDataFrame(rows, "customer_id long, order_date timestamp")).collect()
    assert {(str(r.cohort_month), r.month_number): (r.customers, r.cohort_size, r.retention) for r in found} == {
        ("2023-12-01", 0): (2, 2, 1.0), ("2023-12-01", 2): (1, 2, 0.5), ("2024-02-01", 0): (1, 1, 1.0)}
