"""Scalar functions and sensor decoding on hand-built rows."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from riverbank.functions.scalars import parse_date, to_money
from riverbank.operators import sensors


def test_strict_dates(spark):
    df = spark.createDataFrame([("2024-02-30",), ("2024-1-5",), ("n/a",), ("2024-01-05 10:00:00",), ("",),
                                (None,), ("2024-03-09",)], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == [None] * 6 + ["2024-03-09"]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-0.125,), (1e17,), (float("nan"),), (None,), (float("inf"),),
                                (12.34,)], "x double")
    got = [r.m for r in df.select(to_money("x").alias("m")).collect()]
    assert got == [Decimal("1.01"), Decimal("-0.13"), None, None, None, None, Decimal("12.34")]


# Made-up sensor messages for the test.
GOOD = {"id": "1", "timestamp": "2025-03-01T10:00:01.999999",
        "value": {"sensor_id": "sensor_1", "temperature": 21.5, "humidity": 40, "pressure": 1000}}


def message(**changes):
    doc = json.loads(json.dumps(GOOD))
    for key, value in changes.items():
        if key in doc["value"]:
            doc["value"][key] = value
        elif value is None:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc)


def test_publish_round_trip(spark, sf001):
    readings = sensors.validated_readings(spark.read.parquet(f"{sf001}/sensor_messages.parquet"))
    encoded = sensors.encode(readings)
    republished = encoded.select(F.col("value").cast("binary").alias("value"))
    back = sensors.validated_readings(republished)
    assert back.exceptAll(readings).isEmpty() and readings.exceptAll(back).isEmpty()


def test_every_message_is_validated_or_rejected(spark, odd_dir):
    messages = spark.read.parquet(f"{odd_dir}/sensor_messages.parquet")
    assert (sensors.validated_readings(messages).count() + sensors.rejected_messages(messages).count()
            == messages.count())


def test_malformed_messages_are_refused(spark):
    # Messages made up for the test: each is broken in one way.
    good = '{"id": "1", "timestamp": "2025-03-01T10:00:00", "value": {"sensor_id": "s", "temperature": 1.5}}'
    texts = [good, good + " more", good.replace("1.5", "NaN"), good.replace("2025-03-01T10:00:00", "12:30"),
             good.replace("2025-03-01T10:00:00", "2025")]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "offset long, value binary")
    found = {r.offset: r for r in sensors.decode(rows, ["offset"]).collect()}
    assert (found[0].sensor_id, found[0].event_time) == ("s", "2025-03-01 10:00:00")
    assert found[1].sensor_id is None and found[2].temperature is None
    assert found[3].event_time is None and found[4].event_time is None
