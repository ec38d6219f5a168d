"""Strict reading of JSON text; all documents and messages are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverbank.functions.documents import is_json_array, is_json_object, is_valid_json, json_document, json_field
from riverbank.operators import sensors
from riverbank.operators.filters import json_array_rows
from riverbank.plans import weather

BROKEN = ['{"a": 1}]', '{"a": 1}] more', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", '{"a": NaN}', '{"a": 1',
          "", " ", "a", '{"a": 01}', "[1, 2]]", '[{"a": 1}', "{a: 1}"]


def one(spark, column, text):
    return spark.createDataFrame([(text,)], "t string").select(column).first()[0]


def test_broken_text_is_no_document(spark):
    rows = spark.createDataFrame([(text,) for text in [*BROKEN, None]], "t string")
    for check in (is_valid_json, is_json_object, is_json_array):
        assert {row[0] for row in rows.select(check("t")).collect()} == {False}


@pytest.mark.parametrize("text,kinds", [
    ('{"a": 1}', (True, True, False)), (' \n [1, {"b": "]"}]\t', (True, False, True)), ("12.5", (True, False, False)),
    ('"{}"', (True, False, False)), ("null", (True, False, False)), ("{}", (True, True, False)), ("[]", (True, False, True))])
def test_whole_documents(spark, text, kinds):
    assert one(spark, F.array(is_valid_json("t"), is_json_object("t"), is_json_array("t")), text) == list(kinds)


@pytest.mark.parametrize("value,expected", [
    ("1", (None, 1.0, 1, None)), ("1.5", (None, 1.5, None, None)), ('"1"', ("1", None, None, None)),
    ("true", (None, None, None, True)), ("null", (None,) * 4), ("[1]", (None,) * 4), ('{"b": 1}', (None,) * 4),
    ("99999999999", (None, 99999999999.0, None, None)), ("-2e3", (None, -2000.0, None, None))])
def test_fields_have_the_declared_type(spark, value, expected):
    document = json_document("t")
    fields = F.struct(*[json_field(document, "$.a", kind).alias(kind) for kind in ("string", "double", "int", "boolean")])
    assert tuple(one(spark, fields, '{"a": %s}' % value)) == expected


def messages(spark, *values):
    return spark.createDataFrame([(0, i, value.encode()) for i, value in enumerate(values)], "partition int, offset long, value binary")


GOOD = '{"id": "7", "timestamp": "2025-03-01T10:00:00", "value": {"sensor_id": "s", "temperature": 20, "humidity": 4}}'


def test_messages_with_wrong_types_or_text_behind_them(spark):
    stream = messages(spark, GOOD, GOOD.replace('"s"', "12"), GOOD.replace('"7"', "7"), GOOD + "]", GOOD + " x",
                      GOOD.replace(': 20,', ': "20",'))
    rows = {tuple(row) for row in sensors.decode(stream).select("message_id", "sensor_id", "temperature").collect()}
    assert rows == {("7", "s", 20.0), ("7", None, 20.0), (None, "s", 20.0), (None, None, None), ("7", "s", None)}
    reasons = [row.reason for row in sensors.rejected_messages(stream).orderBy("offset").collect()]
    assert reasons == ["missing_sensor", "unparseable", "unparseable", "missing_temperature"]


def test_delivery_lag_reads_no_broken_message(spark):
    stream = messages(spark, GOOD, GOOD + "]").withColumn("timestamp", F.to_timestamp(F.lit("2025-03-01 10:00:05")))
    row = sensors.delivery_lag(stream).first()
    assert (row.messages, row.timed, row.max_lag_seconds) == (2, 1, 5.0)


def test_forecasts_and_array_rows(spark):
    forecast = '{"latitude": 1, "timezone": 7, "current_weather": {"time": "t", "temperature": "n/a", "windspeed": 2.5}}'
    rows = spark.createDataFrame([(1, forecast), (2, forecast + "]"), (3, forecast.replace('"', "'"))], "request_id long, body string")
    assert [tuple(row) for row in weather.flatten_forecasts(rows).collect()] == [(1, 1.0, None, None, None, "t", None, 2.5)]
    arrays = spark.createDataFrame([(1, '[{"a": "x"}, {"a": 2}]'), (2, '[{"a": "x"}]]'), (3, "{}"), (4, None)], "id long, body string")
    assert [(row.id, row.pos, row.element) for row in json_array_rows(arrays, "body", keep=["id"]).collect()] == [
        (1, 0, {"a": "x"}), (1, 1, {"a": "2"})]


def test_bad_json_is_counted(spark):
    bodies = ['{"a": 1}', *BROKEN[:3], None]
    rows = spark.createDataFrame([(i, "ticker", None, 200, body) for i, body in enumerate(bodies)],
                                 "request_id long, endpoint string, params string, status int, body string")
    row = weather.fetch_outcomes(rows.withColumn("fetched_at", F.to_timestamp(F.lit("2025-03-01")))).first()
    assert (row.requests, row.ok, row.bad_json) == (5, 5, 4)
