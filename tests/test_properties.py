"""Property tests of the exact-arithmetic helpers and the merge."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riverbank.functions.scalars import round_half_up_ratio, to_money
from riverbank.operators.incremental import merge_rows

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))


def expected_money(x: float):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    exact = Decimal(repr(x))
    if abs(exact) >= Decimal(10) ** 17:
        return None
    value = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(value) >= Decimal(10) ** 16 else value


@SETTINGS
@given(st.lists(st.one_of(
    st.integers(-10**9, 10**9).map(lambda k: k / 1000),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
), min_size=1, max_size=200))
def test_to_money_matches_decimal_rounding_of_the_shortest_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.m for r in df.select(to_money("x").alias("m")).collect()]
    assert got == [expected_money(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**6)), min_size=1, max_size=200))
def test_ratio_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame([(Decimal(c) / 100, n) for c, n in pairs], "total decimal(38,2), n bigint")
    got = [r.q for r in df.select(round_half_up_ratio("total", "n").alias("q")).collect()]
    want = [None if n == 0 else (Decimal(c) / 100 / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            for c, n in pairs]
    assert got == want


ROW = st.tuples(st.integers(0, 8), st.sampled_from(["a", "b", None]), st.integers(0, 3))


@SETTINGS
@given(st.lists(ROW, max_size=8, unique_by=lambda r: r[0]), st.lists(ROW, max_size=8, unique_by=lambda r: r[0]))
def test_merge_matches_a_dictionary_model(spark, target_rows, change_rows):
    schema = "k int, name string, kept int"
    target = spark.createDataFrame(target_rows, schema)
    changes = spark.createDataFrame(change_rows, schema)
    merged = sorted(map(tuple, merge_rows(target, changes, "k", ["name"]).collect()), key=str)
    model = {k: (k, name, kept) for k, name, kept in target_rows}
    for k, name, kept in change_rows:
        model[k] = (k, name, model[k][2]) if k in model else (k, name, kept)
    assert merged == sorted(model.values(), key=str)
    again = sorted(map(tuple, merge_rows(merge_rows(target, changes, "k", ["name"]), changes, "k",
                                         ["name"]).collect()), key=str)
    assert again == merged
