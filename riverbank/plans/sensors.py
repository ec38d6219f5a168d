"""Sensor jobs over the topic read as a batch.

The same operators run inside the streaming jobs of
:mod:`riverbank.streaming.sensors`; here the topic's retained messages
(one Parquet dataset with the topic record columns) are read as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbank.operators import sensors
from riverbank.session import run_dir, use_utc
from riverbank.sinks.topics import publish_messages
from riverbank.sources.files import read_source

TOPIC_TABLE = "sensor_messages"
ENVELOPE_KEEP = ["partition", "offset", "timestamp"]


def messages(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, source_dir, TOPIC_TABLE)


def sensor_validated_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded readings that have a sensor and a temperature."""
    return sensors.validated_readings(messages(spark, source_dir))


def sensor_raw_tap_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw debug view over the retained messages."""
    return sensors.raw_messages(messages(spark, source_dir))


def sensor_rejected_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages dropped by validation, with the reason."""
    return sensors.rejected_messages(messages(spark, source_dir))


def sensor_delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and event-time lag per broker hour."""
    return sensors.delivery_lag(messages(spark, source_dir))


def sensor_hourly_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate temperature percentiles per sensor and event hour."""
    return sensors.hourly_percentiles(sensor_validated_readings(spark, source_dir))


def sensor_distinct_ids_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct message ids per sensor and day."""
    return sensors.distinct_ids_per_day(sensor_validated_readings(spark, source_dir))


def sensor_temperature_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their sensor's mean."""
    readings = sensors.validated_readings(messages(spark, source_dir), ENVELOPE_KEEP)
    return sensors.temperature_anomalies(readings)


def sensor_latest_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent valid reading of each sensor."""
    readings = sensors.validated_readings(messages(spark, source_dir), ENVELOPE_KEEP)
    return sensors.latest_reading(readings)


def sensor_message_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated readings with redelivered copies removed."""
    readings = sensors.validated_readings(messages(spark, source_dir), ENVELOPE_KEEP)
    return sensors.drop_redeliveries(readings)


def sensor_minute_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sensor and event minute: count and statistics."""
    return sensors.minute_stats(sensor_validated_readings(spark, source_dir))


def sensor_publish(spark: SparkSession, source_dir: str, destination: str | None = None) -> DataFrame:
    """Encode validated readings as messages and publish them to a folder.

    Returns the published records read back from the folder.
    """
    encoded = sensors.encode(sensor_validated_readings(spark, source_dir))
    destination = destination or run_dir(spark, "sensor_publish")
    return publish_messages(encoded, destination)
