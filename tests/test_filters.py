"""Row filters, profiles and JSON array expansion."""

from __future__ import annotations

from riverbank.operators.filters import json_array_rows, missing_values, null_profile, require_values, value_range


def test_filters_and_profiles(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "k int, v string")
    assert [r.k for r in require_values(df, ["k", "v"]).collect()] == [1]
    assert missing_values(df, ["k", "v"]).count() == 2
    assert tuple(null_profile(df, "k").first()) == (3, 2, 1)
    assert tuple(value_range(df, "k").first()) == (1, 3)


def test_json_array_rows(spark):
    # Made-up ticker bodies for the test.
    df = spark.createDataFrame(
        [(1, '[{"s": "A", "p": 1.5}, {"s": "B", "p": {"x": 1}}]'), (2, '{"s": "A"}'), (3, '[{"s": "A"'),
         (4, ""), (5, "[]")],
        "id int, body string",
    )
    rows = json_array_rows(df, "body", keep=["id"]).orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.element) for r in rows] == [
        (1, 0, {"s": "A", "p": "1.5"}), (1, 1, {"s": "B", "p": '{"x":1}'})]
