"""Files with line breaks, whole documents and arrays, and HTTP replies; all contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark import cloudpickle

from riverbank.plans import clients, retail, transactions, weather
from riverbank.sources.http import fetch_json

cloudpickle.register_pickle_by_value(sys.modules[__name__])
NOON = dt.datetime(2025, 1, 1, 12)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-")


def test_cells_with_line_breaks_stay_whole(spark, folder):
    row = ("c", "2024-03-01", 'two\nlines, "quoted"\r\nthree', 1.5, " card ", "ok", "sale")
    rows = spark.createDataFrame([row], transactions.CSV_SCHEMA)
    rows.write.options(header=True, escapeQuotes=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{folder}/csv")
    assert [tuple(r) for r in transactions.read_transactions_csv(spark, f"{folder}/csv").collect()] == [row]


def payloads(spark, *rows):
    return spark.createDataFrame([(i, "forecast", params, NOON, 200, body) for i, (params, body) in enumerate(rows)],
                                 "request_id long, endpoint string, params string, fetched_at timestamp, status int, body string")


def test_locations_of_any_length_keep_their_snapshot(spark, folder):
    places = ["x" * 1000, "x" * 999, "", None, "a/b=c%"]
    weather.land_snapshot(weather.latest_snapshots(payloads(spark, *[(place, f"old {place}") for place in places])), folder)
    weather.land_snapshot(weather.latest_snapshots(payloads(spark, ("", "new"))), folder)
    stored = {row.params: row.body for row in weather.read_snapshot(spark, folder).collect()}
    assert stored == {place: f"old {place}" for place in places} | {"": "new"}


def test_only_whole_documents_give_current_conditions(spark, folder):
    good = '{\n  "latitude": 1.5,\n  "extra": [1],\n  "current_weather": {\n    "time": "t",\n    "temperature": "n/a"\n  }\n}\n'
    bodies = [good, good[:-4], "", "[" + good + "]", good + "x", good.replace("\n", "\r\n")]
    weather.store_documents(payloads(spark, *[(None, body) for body in bodies]), f"{folder}/documents")
    found = weather.current_conditions(spark, f"{folder}/documents").collect()
    assert sorted(map(tuple, found)) == [(i, 1.5, None, None, "t", None, None) for i in (0, 5)]


def test_latest_record_wins_with_its_nulls(spark, folder):
    files = {
        "20250101_000000": '[\n {"record_id": 9, "personal_info": {"username": "u", "email": "old"}},\n'
                           ' {"record_id": 1,\n  "personal_info": {"username": "U"}}\n]',
        "20250101_001000": '[{"record_id": 3, "personal_info": {"username": "u", "email": null}, "company": {"type": "x"}},'
                           ' {"record_id": 2, "personal_info": {"username": "u", "email": "tie"}}]',
    }
    for time, text in files.items():
        Path(folder, f"clients_data_{time}.json").write_text(text)
    found = clients.client_directory(clients.read_batch_files(spark, folder)).collect()
    assert {row.username: (row.record_id, row.batch, row.email, row.company_type, row.records) for row in found} == {
        "u": (3, "20250101_001000", None, "x", 3), "U": (1, "20250101_000000", None, None, 1)}


class Answers:
    """Replies as a service would, by the request's id."""

    def get(self, request):
        return {1: (200, "fine", None), 2: (404, "no such place", "HTTP 404"), 3: (404, None, "HTTP 404"),
                4: (None, None, "timeout")}[request["id"]]


def test_bodies_of_failed_replies_are_kept_on_request(spark):
    requests = spark.createDataFrame([(1, None), (2, 2 ** 53 + 1), (3, None), (4, 0)], "id long, large long")
    read = lambda **options: {r.id: (r.large, r.status, r.body, r.error) for r in fetch_json(requests, Answers(), **options).collect()}
    assert read() == {1: (None, 200, "fine", None), 2: (2 ** 53 + 1, 404, None, "HTTP 404"), 3: (None, 404, None, "HTTP 404"),
                      4: (0, None, None, "timeout")}
    assert read(keep_non_200_body=True)[2] == (2 ** 53 + 1, 404, "no such place", "HTTP 404")


def test_versions_dated_in_the_future_stay_out(spark, folder):
    rows = [(1, "now", None, NOON, NOON), (1, "later", None, NOON, dt.datetime(2099, 1, 1)), (2, "new", None, NOON, dt.datetime(2099, 1, 1))]
    spark.createDataFrame(rows, "category_id long, category_name string, parent_category string, created_at timestamp, "
                                "updated_at timestamp").write.parquet(f"{folder}/category_changes.parquet")
    assert [row.category_name for row in retail.categories_incremental_merge(spark, folder).collect()] == ["now"]
