"""Sensor messages: decoding, validation, quarantine and reports.

A message is a topic record whose ``value`` holds UTF-8 JSON::

    {"id": "<unsigned 64-bit number as text>", "timestamp": "<naive ISO time>",
     "value": {"sensor_id": "sensor_N", "temperature": 21.7, "humidity": 57, "pressure": 1004}}

Every function here is a plain DataFrame transformation, so it works the
same on the topic read as a batch or as a stream.  Decoding is strict:
broken JSON gives NULL fields, a field of the wrong type is NULL while its
siblings keep their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.functions.documents import is_json_object, json_document, json_field
from riverbank.functions.scalars import conditional_label, format_timestamp, hour_start, parse_timestamp, utc_date

READING_COLUMNS = ["message_id", "event_time", "sensor_id", "temperature", "humidity", "pressure"]
VALID, INVALID = "valid_format", "invalid_format"
# Accuracy of the percentile sketches (rank error at most n / 10,000) and
# log2 of the number of buckets of the distinct-count sketches.
QUANTILE_ACCURACY = 10_000
DISTINCT_LOG_BUCKETS = 14


def payload_text(envelope: DataFrame | None = None) -> Column:
    """The message value as UTF-8 text."""
    return F.col("value").cast("string")


def decode(envelope: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every message into the six reading columns (no row dropped).

    ``event_time`` is the message time parsed as ISO 8601 in the session
    zone and rewritten as ``yyyy-MM-dd HH:mm:ss`` with the fraction cut off;
    unreadable or impossible times are NULL.  ``keep`` lists envelope
    columns (such as partition, offset or the broker timestamp) to carry
    along, placed first.
    """
    keep = keep or []
    staged = envelope.select(*[F.col(c).alias(f"__{c}") for c in keep], json_document(payload_text()).alias("__m"))
    return staged.select(
        *[F.col(f"__{c}").alias(c) for c in keep],
        json_field("__m", "$.id", "string").alias("message_id"),
        format_timestamp(parse_timestamp(json_field("__m", "$.timestamp", "string"))).alias("event_time"),
        json_field("__m", "$.value.sensor_id", "string").alias("sensor_id"),
        json_field("__m", "$.value.temperature", "double").alias("temperature"),
        json_field("__m", "$.value.humidity", "int").alias("humidity"),
        json_field("__m", "$.value.pressure", "int").alias("pressure"),
    )


def validate(decoded: DataFrame) -> DataFrame:
    """Keep readings with a sensor and a temperature; label the message id.

    ``debug_info`` is ``valid_format`` when the message id is present and
    ``invalid_format`` otherwise.
    """
    return decoded.filter(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull()).withColumn(
        "debug_info", conditional_label(F.col("message_id").isNotNull(), VALID, INVALID)
    )


def validated_readings(envelope: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode and validate in one pass."""
    return validate(decode(envelope, keep))


def raw_messages(envelope: DataFrame) -> DataFrame:
    """Debug view: partition, offset as text, broker time and payload text."""
    return envelope.select(
        "partition",
        F.col("offset").cast("string").alias("offset"),
        "timestamp",
        payload_text().alias("raw_data"),
    )


def rejected_messages(envelope: DataFrame) -> DataFrame:
    """Messages that validation drops, with the reason for each.

    ``unparseable`` when the value is not one JSON object; otherwise
    ``missing_sensor`` or ``missing_temperature``.
    """
    decoded = decode(envelope, ["partition", "offset", "value"])
    dropped = decoded.filter(F.col("sensor_id").isNull() | F.col("temperature").isNull())
    reason = (
        F.when(~is_json_object(payload_text()), F.lit("unparseable"))
        .when(F.col("sensor_id").isNull(), F.lit("missing_sensor"))
        .otherwise(F.lit("missing_temperature"))
    )
    return dropped.select("partition", "offset", reason.alias("reason"), payload_text().alias("raw_data"))


def delivery_lag(envelope: DataFrame) -> DataFrame:
    """Per broker hour: messages, timed messages and how far event times trail.

    The lag is broker time minus event time (fraction kept) in seconds.
    """
    message = json_document(payload_text())
    timed = envelope.select(
        hour_start("timestamp").alias("hour"),
        F.col("timestamp").alias("broker_time"),
        parse_timestamp(json_field(message, "$.timestamp", "string")).alias("event_ts"),
    )
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    with_lag = timed.withColumn("lag", lag)
    return with_lag.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_ts").alias("timed"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("avg_lag_seconds"),
        F.count_if(F.col("lag") > 60).alias("late"),
        F.count_if(F.col("lag") < 0).alias("ahead"),
    )


def hourly_percentiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per sensor and event hour: readings and approximate p50 and p95 temperature."""
    timed = readings.filter(F.col("event_time").isNotNull())
    agg = timed.groupBy("sensor_id", hour_start(F.to_timestamp("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature", [0.5, 0.95], accuracy).alias("__q"),
    )
    return agg.select(
        "sensor_id", "hour", "readings",
        F.col("__q")[0].alias("p50_temperature"), F.col("__q")[1].alias("p95_temperature"),
    )


def distinct_ids_per_day(readings: DataFrame, log_buckets: int = DISTINCT_LOG_BUCKETS) -> DataFrame:
    """Per sensor and event day: readings and approximate distinct message ids."""
    timed = readings.filter(F.col("event_time").isNotNull())
    return timed.groupBy("sensor_id", utc_date(F.to_timestamp("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("message_id", log_buckets)).alias("approx_distinct_ids"),
    )


def temperature_anomalies(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` sample standard deviations from their
    sensor's mean.

    The per-sensor statistics are a grouped aggregate (partial per task, so
    a sensor with a third of all readings is summed in every task) joined
    back to the readings on the sensor id; the statistics side has one row
    per sensor, so Spark can broadcast it.
    """
    stats = readings.groupBy("sensor_id").agg(
        F.avg("temperature").alias("sensor_mean"),
        F.stddev_samp("temperature").alias("sensor_stddev"),
        F.count("temperature").alias("__n"),
    ).filter((F.col("__n") >= 2) & (F.col("sensor_stddev") > 0))
    scored = readings.join(stats, "sensor_id").withColumn(
        "z_score", (F.col("temperature") - F.col("sensor_mean")) / F.col("sensor_stddev")
    )
    return scored.filter(F.abs(F.col("z_score")) > threshold).select(
        "partition", "offset", "sensor_id", "event_time", "temperature", "sensor_mean", "sensor_stddev", "z_score"
    )


def latest_reading(readings: DataFrame) -> DataFrame:
    """Per sensor: its most recent reading by event time, and its reading count.

    Ties go to the later broker time, then the higher partition and offset.
    ``max(struct(...))`` is aggregated partially in every task, so a busy
    sensor never gathers its readings in one place.
    """
    timed = readings.filter(F.col("event_time").isNotNull())
    best = F.max(F.struct(
        F.col("event_time"), F.col("timestamp"), F.col("partition"), F.col("offset"),
        F.col("temperature"), F.col("humidity"), F.col("pressure"),
    )).alias("__best")
    agg = timed.groupBy("sensor_id").agg(best, F.count(F.lit(1)).alias("readings"))
    return agg.select(
        "sensor_id", F.col("__best.event_time").alias("event_time"),
        F.col("__best.temperature").alias("temperature"), F.col("__best.humidity").alias("humidity"),
        F.col("__best.pressure").alias("pressure"), "readings",
    )


def drop_redeliveries(readings: DataFrame) -> DataFrame:
    """Keep one row per message id: the earliest delivery (broker time, then
    lower partition, then lower offset).  Rows without an id are all kept.

    ``min(struct(...))`` per id aggregates partially in every task.
    """
    columns = ["partition", "offset"] + READING_COLUMNS + ["debug_info"]
    with_id = readings.filter(F.col("message_id").isNotNull())
    first = with_id.groupBy("message_id").agg(
        F.min(F.struct("timestamp", "partition", "offset", *[c for c in columns if c not in ("partition", "offset", "message_id")])).alias("__first")
    ).select(
        F.col("__first.partition").alias("partition"), F.col("__first.offset").alias("offset"), "message_id",
        *[F.col(f"__first.{c}").alias(c) for c in columns if c not in ("partition", "offset", "message_id")],
    )
    without_id = readings.filter(F.col("message_id").isNull()).select(*columns)
    return first.select(*columns).unionByName(without_id)


def minute_stats(readings: DataFrame) -> DataFrame:
    """Per sensor and one-minute event-time window: count and statistics.

    Works on a stream too (complete or update output); every reading counts
    in its window however late it arrives.
    """
    timed = readings.filter(F.col("event_time").isNotNull()).withColumn("__ts", F.to_timestamp("event_time"))
    agg = timed.groupBy("sensor_id", F.window("__ts", "1 minute").alias("__w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )
    return agg.select(
        "sensor_id", F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"),
        "readings", "avg_temperature", "min_temperature", "max_temperature", "avg_humidity",
    )


def encode(readings: DataFrame) -> DataFrame:
    """Readings back to the message format, as JSON text in ``value``.

    ``timestamp`` is ``event_time`` with the space replaced by ``T``; NULLs
    are written as JSON null, never omitted.
    """
    body = F.struct(
        F.col("message_id").alias("id"),
        F.regexp_replace(F.col("event_time"), " ", "T").alias("timestamp"),
        F.struct("sensor_id", "temperature", "humidity", "pressure").alias("value"),
    )
    return readings.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))

