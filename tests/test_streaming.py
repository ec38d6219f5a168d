"""Streaming jobs on a small topic folder built from the odd rows."""

from __future__ import annotations

import json
import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])
CAP = 200


def land(df, path, cap=CAP):
    df.repartitionByRange(4, "partition", "offset").write.option("maxRecordsPerFile", cap).mode("append").parquet(path)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")


class FolderTransport:
    """A stand-in HTTP endpoint made up for the test: each insert request is
    stored as one file; a status other than 200 raises like a failed reply."""

    def __init__(self, folder: str, status: int = 200):
        self.folder, self.status = folder, status

    def insert(self, table: str, body: str) -> None:
        if self.status != 200:
            raise RuntimeError(f"insert into {table} answered {self.status}")
        handle, path = tempfile.mkstemp(dir=self.folder, suffix=".jsonl")
        with os.fdopen(handle, "w", encoding="utf-8") as out:
            out.write(body)


def requests_in(folder):
    return [open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder))]


class RecordedWeather:
    """Made-up forecast endpoint for the test: answers from a fixed table of
    bodies keyed by the request's params."""

    def __init__(self, bodies: dict):
        self.bodies = bodies

    def get(self, request: dict):
        body = self.bodies.get(request["params"])
        return (200, body, None) if body is not None else (404, None, "HTTP 404")


def test_weather_flow_fetches_once_and_loads(spark, scratch):
    from riverbank.plans import weather
    from riverbank.session import fresh_namespace

    doc = {"latitude": 1.5, "longitude": 2.5, "timezone": "UTC", "elevation": 10,
           "current_weather_units": {"time": "iso8601"},
           "current_weather": {"time": "2025-03-01T10:00", "temperature": 3.5, "windspeed": 7.0, "weathercode": 1}}
    transport = RecordedWeather({"latitude=1.5&longitude=2.5&current_weather=true": json.dumps(doc, indent=2)})
    requests = spark.createDataFrame(
        [(1, "forecast", "https://api.example/v1/forecast", "latitude=1.5&longitude=2.5&current_weather=true"),
         (2, "forecast", "https://api.example/v1/forecast", "latitude=9&longitude=9&current_weather=true")],
        "request_id bigint, endpoint string, url string, params string",
    )
    table = f"{fresh_namespace(spark, 't')}.weather"
    rows = weather.fetch_and_load_weather(spark, requests, transport, f"{scratch}/responses", f"{scratch}/landing",
                                          table).collect()
    assert [(r.request_id, r.latitude, r.format_time, r.time, r.temperature) for r in rows] == [
        (1, 1.5, "iso8601", "2025-03-01T10:00", 3.5)]
    statuses = sorted((r.request_id, r.status) for r in spark.read.parquet(f"{scratch}/responses").collect())
    assert statuses == [(1, 200), (2, 404)]
    # A second good run adds its own rows once; a failed one adds none and keeps what is stored.
    again = requests.withColumn("request_id", F.col("request_id") + 10)
    for answers in (transport, RecordedWeather({})):
        weather.fetch_and_load_weather(spark, again, answers, f"{scratch}/responses", f"{scratch}/landing", table)
    assert sorted(r.request_id for r in spark.table(table).collect()) == [1, 11]
    assert [r.request_id for r in weather.read_snapshot(spark, f"{scratch}/landing").collect()] == [11]
