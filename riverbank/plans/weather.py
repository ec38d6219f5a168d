"""Weather and ticker API responses: landing, flattening and serving loads.

The input is a table of fetched HTTP responses (``request_id, endpoint,
url, params, fetched_at, status, body, error``), as produced by
:func:`riverbank.sources.http.fetch_json` plus the request's metadata.
Forecast bodies are JSON documents of which only a few fields are
declared; ticker bodies are JSON arrays of flat objects.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.functions.documents import is_json_object, is_valid_json, json_document, json_field
from riverbank.functions.scalars import default_value, hour_start, utc_date
from riverbank.operators.filters import json_array_rows
from riverbank.operators.sequences import number_rows
from riverbank.operators.payloads import payload_fields
from riverbank.session import fresh_namespace, run_dir, use_utc
from riverbank.sinks.tables import append_table, publish_table
from riverbank.sources.files import read_json_documents, read_source
from riverbank.sources.http import fetch_json

RESPONSES_TABLE = "api_responses"
#: The declared fields of a forecast document: column -> (place, type); others are ignored.
FORECAST_FIELDS = {
    "latitude": ("$.latitude", "double"),
    "longitude": ("$.longitude", "double"),
    "timezone": ("$.timezone", "string"),
    "format_time": ("$.current_weather_units.time", "string"),
    "time": ("$.current_weather.time", "string"),
    "temperature": ("$.current_weather.temperature", "double"),
    "windspeed": ("$.current_weather.windspeed", "double"),
}
LANDING_SCHEMA = "params string, fetched_at timestamp, request_id bigint, body string"
SNAPSHOT_COLUMNS = ["params", "fetched_at", "request_id", "body"]
OBSERVATION_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
REPEAT_WINDOW_SECONDS = 60
# Landed JSON keeps timestamps to the microsecond (Spark's default drops
# them to milliseconds).
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def successful(responses: DataFrame, endpoint: str) -> DataFrame:
    """Responses of ``endpoint`` with status 200 and a body."""
    return responses.filter(
        (F.col("endpoint") == endpoint) & (F.col("status") == 200) & F.col("body").isNotNull()
    )


def land_snapshot(rows: DataFrame, path: str) -> None:
    """Store ``rows`` (JSON Lines) under ``path``, one folder per location.

    Only the locations in ``rows`` are replaced; the payload of a location
    whose fetch failed stays.  A location of any length is named by its hash.
    """
    location = F.sha2(default_value(F.concat(F.lit("="), "params"), ""), 256)
    (rows.withColumn("location", location).hint("rebalance", "location")
     .write.mode("overwrite").partitionBy("location")
     .option("partitionOverwriteMode", "dynamic").option("timestampFormat", TIMESTAMP_TEXT).json(path))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The stored payload of every location; no rows if nothing was ever fetched."""
    return read_json_documents(spark, path, LANDING_SCHEMA, multiline=False,
                               options={"timestampFormat": TIMESTAMP_TEXT}).select(*SNAPSHOT_COLUMNS)


def flatten_forecasts(landed: DataFrame) -> DataFrame:
    """One row per landed body that is a JSON object: coordinates, time zone
    and current readings; a missing or mistyped field is NULL."""
    documents = landed.filter(is_json_object("body")).select("request_id", json_document("body").alias("__d"))
    return documents.select("request_id", *[
        json_field("__d", path, kind).alias(name) for name, (path, kind) in FORECAST_FIELDS.items()])


def weather_location(observations: DataFrame) -> DataFrame:
    """Coordinates and time zone only."""
    return observations.select("request_id", "latitude", "longitude", "timezone")


def append_or_create(df: DataFrame, table: str) -> DataFrame:
    """Append to a serving table, creating it on first use; failures raise."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        append_table(df, table)
        return spark.table(table)
    return publish_table(df, table)


def load_weather(spark: SparkSession, responses: DataFrame, landing_path: str, table: str,
                 locations_only: bool = False) -> DataFrame:
    """Fetched responses to the weather serving table.

    ``responses`` are those of one run.  Their successful forecasts are
    landed first, beside ``landing_path``, and all that follows reads the
    landed copy: the latest payload of each location replaces the one stored
    under ``landing_path``, and every document is flattened and appended once.
    """
    landed = f"{landing_path.rstrip('/')}_payloads/run={uuid.uuid4().hex}"
    successful(responses, "forecast").write.parquet(landed)
    payloads = spark.read.schema(responses.schema).parquet(landed)
    land_snapshot(latest_snapshots(payloads), landing_path)
    rows = flatten_forecasts(payloads)
    return append_or_create(weather_location(rows) if locations_only else rows, table)


def fetch_and_load_weather(spark: SparkSession, requests: DataFrame, transport, responses_path: str,
                           landing_path: str, table: str, locations_only: bool = False) -> DataFrame:
    """The whole weather flow: fetch every request once, land the responses,
    then load the serving table from the landed copy.

    ``requests`` holds ``request_id, endpoint, url, params``; the fetch runs
    on the executors (one transport session per partition) and its result
    is written to a folder of this run under ``responses_path`` before
    anything reads it, so no later action fetches again and no later run
    loads it again.
    """
    path = f"{responses_path.rstrip('/')}/run={uuid.uuid4().hex}"
    fetched = fetch_json(requests, transport).withColumn("fetched_at", F.current_timestamp())
    fetched.write.parquet(path)
    return load_weather(spark, spark.read.parquet(path), landing_path, table, locations_only)


def latest_snapshots(responses: DataFrame) -> DataFrame:
    """Per location (``params``): its latest successful forecast payload.

    Latest means greatest ``fetched_at``, ties to the greater request id;
    ``max(struct(...))`` aggregates partially in every task, so a location
    polled far more often than others is reduced before the shuffle.
    """
    best = F.max(F.struct("fetched_at", "request_id", "body")).alias("__b")
    return successful(responses, "forecast").groupBy("params").agg(best).select(
        "params", F.col("__b.fetched_at").alias("fetched_at"),
        F.col("__b.request_id").alias("request_id"), F.col("__b.body").alias("body"),
    )


def hourly_by_location(observations: DataFrame) -> DataFrame:
    """Per coordinates and observation hour: count, mean temperature, max wind."""
    timed = observations.withColumn(
        "__obs", F.try_to_timestamp(F.col("time"), F.lit(OBSERVATION_TIME_FORMAT))
    ).filter(F.col("__obs").isNotNull() & (F.col("temperature").isNotNull() | F.col("windspeed").isNotNull()))
    return timed.groupBy("latitude", "longitude", hour_start("__obs").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("windspeed").alias("max_windspeed"),
    )


def with_repeat_flags(responses: DataFrame, window_seconds: int = REPEAT_WINDOW_SECONDS) -> DataFrame:
    """Add ``repeat_fetch``: a forecast fetched at most ``window_seconds``
    after an earlier fetch of the same location (the same time with a
    smaller request id counts as earlier).  Other endpoints get false.

    Only the immediately preceding fetch of the location needs checking.
    To keep a heavily polled location from landing in one task, fetches are
    split by location and hour: the predecessor is the previous row within
    the hour, or for the hour's first row the last fetch of the previous
    hour (one row per location and hour, joined back).
    """
    is_forecast = F.col("endpoint") == "forecast"
    forecasts = responses.filter(is_forecast).withColumn("__hour", hour_start("fetched_at"))
    inside = Window.partitionBy("params", "__hour").orderBy("fetched_at", "request_id")
    with_prev = forecasts.withColumn("__prev", F.lag("fetched_at").over(inside))
    last_of_hour = forecasts.groupBy("params", "__hour").agg(F.max("fetched_at").alias("__last")).select(
        "params", (F.col("__hour") + F.expr("INTERVAL 1 HOUR")).alias("__hour"), "__last"
    )
    joined = with_prev.join(last_of_hour, ["params", "__hour"], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__last"))
    gap = F.unix_micros("fetched_at") - F.unix_micros(prev)
    flagged = joined.withColumn(
        "repeat_fetch", F.col("params").isNotNull() & prev.isNotNull() & (gap <= window_seconds * 1_000_000)
    ).drop("__hour", "__prev", "__last")
    others = responses.filter(~is_forecast | F.col("endpoint").isNull()).withColumn("repeat_fetch", F.lit(False))
    return flagged.unionByName(others)


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: requests, successes, failures by kind,
    status-200 bodies that are not valid JSON, and repeated forecast fetches."""
    # Bodies can be large; only their validity is carried through the shuffles.
    status = F.col("status")
    bad = (status == 200) & ~is_valid_json("body")
    rows = with_repeat_flags(responses.select("request_id", "endpoint", "params", "fetched_at", "status", bad.alias("bad_json")))
    return rows.groupBy("endpoint", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_if(status.isNull()).alias("no_response"),
        F.count_if("bad_json").alias("bad_json"),
        F.count_if(F.col("repeat_fetch")).alias("repeat_fetches"),
    )


def ticker_rows(responses: DataFrame) -> DataFrame:
    """One row per element of each successful ticker body (a JSON array).

    Elements become text-to-text maps: numbers as written, nested values as
    their JSON text.  Bodies that are not arrays give no rows.
    """
    return json_array_rows(successful(responses, "ticker"), "body", keep=["request_id"])


def snapshot_history(responses: DataFrame) -> DataFrame:
    """Every successful forecast of each location (``params``) in fetch order.

    ``position`` counts from 1; ``seconds_since_previous`` is the time since
    the fetch before it, NULL for the first.  ``request_id`` must be unique:
    the order is found on narrow rows, and each body is shuffled only once.
    """
    payloads = successful(responses, "forecast")
    steps = number_rows(payloads.select("request_id", "params", "fetched_at"), "params", ["fetched_at", "request_id"],
                        hour_start("fetched_at"), ["fetched_at"])
    gap = (F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")) / F.lit(1_000_000.0)
    return steps.join(payloads.select("request_id", "body"), "request_id").select(
        "request_id", "params", "fetched_at", F.col("position").cast("long").alias("position"),
        gap.alias("seconds_since_previous"), "body")


def store_documents(payloads: DataFrame, path: str) -> None:
    """Store each body as a text file of its own, in a folder named by its ``request_id``."""
    (payloads.select("request_id", F.col("body").alias("value")).hint("rebalance", "request_id")
     .write.mode("overwrite").partitionBy("request_id").text(path))


def current_conditions(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored file that is one JSON object, however many lines it takes.

    Files that are cut off, empty or hold anything else give no row.
    """
    files = spark.read.schema("value string, request_id long").text(path, wholetext=True)
    return flatten_forecasts(files.withColumnRenamed("value", "body")).drop("format_time").select(
        "request_id", "latitude", "longitude", "timezone", "time", "temperature", "windspeed")


def failed_replies(fetched: DataFrame) -> DataFrame:
    """Per endpoint, status other than 200 and reply text: how often it came, first and last."""
    return fetched.where("status <> 200").groupBy("endpoint", "status", "body").agg(
        F.count(F.lit(1)).alias("replies"), F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))


# ---------------------------------------------------------------- jobs

def responses(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, source_dir, RESPONSES_TABLE)


def weather_serving_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast responses to flat observation rows in the serving table."""
    namespace = fresh_namespace(spark, "serving")
    return load_weather(spark, responses(spark, source_dir), run_dir(spark, "weather_landing"),
                        f"{namespace}.weather")


def weather_location_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch script's load: coordinates and time zone only."""
    namespace = fresh_namespace(spark, "serving")
    return load_weather(spark, responses(spark, source_dir), run_dir(spark, "weather_landing"),
                        f"{namespace}.weather_location", locations_only=True)


def weather_latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest successful payload per location, landed and read back."""
    path = run_dir(spark, "weather_snapshot")
    land_snapshot(latest_snapshots(responses(spark, source_dir)), path)
    return read_snapshot(spark, path)


def weather_hourly_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly observations per location."""
    return hourly_by_location(weather_serving_load(spark, source_dir))


def api_fetch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request outcomes per endpoint and day."""
    return fetch_outcomes(responses(spark, source_dir))


def ticker_price_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticker responses expanded to one row per element."""
    return ticker_rows(responses(spark, source_dir))


def weather_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every successful payload per location, with the time since the one before."""
    return snapshot_history(responses(spark, source_dir))


def weather_current_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest payload of each location, stored as a file and read back."""
    path = run_dir(spark, "weather_documents")
    store_documents(latest_snapshots(responses(spark, source_dir)), path)
    return current_conditions(spark, path)


def api_payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and types of all documents that the API returned, to notice when it changes them."""
    use_utc(spark)
    return payload_fields(read_source(spark, source_dir, "api_responses"))
