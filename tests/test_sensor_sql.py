"""Sensor jobs over the retained topic against plain SQL statements."""

from __future__ import annotations

import pytest

from riverbank.plans import sensors, sensors_sql
from tests.helpers import assert_same, duck

CASES = [
    ("sensor_validated_readings", sensors.sensor_validated_readings, sensors_sql.SENSOR_VALIDATED_READINGS_SQL),
    ("sensor_rejected_messages", sensors.sensor_rejected_messages, sensors_sql.SENSOR_REJECTED_MESSAGES_SQL),
    ("sensor_delivery_lag", sensors.sensor_delivery_lag, sensors_sql.SENSOR_DELIVERY_LAG_SQL),
    ("sensor_temperature_anomalies", sensors.sensor_temperature_anomalies,
     sensors_sql.SENSOR_TEMPERATURE_ANOMALIES_SQL),
    ("sensor_latest_reading", sensors.sensor_latest_reading, sensors_sql.SENSOR_LATEST_READING_SQL),
    ("sensor_message_dedup", sensors.sensor_message_dedup, sensors_sql.SENSOR_MESSAGE_DEDUP_SQL),
    ("sensor_minute_stats", sensors.sensor_minute_stats, sensors_sql.SENSOR_MINUTE_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sensor_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sensor_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
