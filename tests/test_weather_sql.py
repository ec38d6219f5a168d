"""Weather, ticker and client jobs against plain SQL statements."""

from __future__ import annotations

import pytest

from riverbank.plans import clients, clients_sql, weather, weather_sql
from tests.helpers import assert_same, duck

CASES = [
    ("weather_serving_load", weather.weather_serving_load, weather_sql.WEATHER_SERVING_LOAD_SQL),
    ("weather_location_load", weather.weather_location_load, weather_sql.WEATHER_LOCATION_LOAD_SQL),
    ("weather_latest_snapshot", weather.weather_latest_snapshot, weather_sql.WEATHER_LATEST_SNAPSHOT_SQL),
    ("weather_hourly_by_location", weather.weather_hourly_by_location, weather_sql.WEATHER_HOURLY_BY_LOCATION_SQL),
    ("api_fetch_outcomes", weather.api_fetch_outcomes, weather_sql.API_FETCH_OUTCOMES_SQL),
    ("clients_batch_landing", clients.clients_batch_landing, clients_sql.CLIENTS_BATCH_LANDING_SQL),
    ("ticker_price_rows", weather.ticker_price_rows, weather_sql.TICKER_PRICE_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
