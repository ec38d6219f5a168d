"""Plain SQL statements of what the sensor jobs return.

Written for DuckDB over ``sensor_messages`` registered as a view.  The
decoding mirrors the declared message schema: a field of the wrong JSON
type is NULL, broken JSON gives all NULLs, and times are ISO 8601 text
rewritten without their fraction.
"""

DECODED_SQL = """
WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS txt FROM sensor_messages
),
j AS (
  SELECT *, CASE WHEN json_valid(txt) THEN
                   CASE WHEN json_type(CAST(CASE WHEN json_valid(txt) THEN txt END AS JSON)) = 'OBJECT'
                        THEN CAST(CASE WHEN json_valid(txt) THEN txt END AS JSON) END
                 END AS doc
  FROM m
),
f AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.value') = 'OBJECT' THEN json_extract(doc, '$.value') END AS v
  FROM j
)
SELECT "partition", "offset", "timestamp", txt, doc IS NOT NULL AS is_object,
  CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN json_extract_string(doc, '$.id') END AS message_id,
  CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR'
       THEN strftime(TRY_CAST(json_extract_string(doc, '$.timestamp') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') END AS event_time,
  CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR'
       THEN TRY_CAST(json_extract_string(doc, '$.timestamp') AS TIMESTAMP) END AS event_ts,
  CASE WHEN json_type(v, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(v, '$.sensor_id') END AS sensor_id,
  CASE WHEN json_type(v, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.temperature') AS DOUBLE) END AS temperature,
  CASE WHEN json_type(v, '$.humidity') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(v, '$.humidity') AS INTEGER) END AS humidity,
  CASE WHEN json_type(v, '$.pressure') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(v, '$.pressure') AS INTEGER) END AS pressure
FROM f
"""

VALIDATED_SQL = f"""
SELECT *, CASE WHEN message_id IS NOT NULL THEN 'valid_format' ELSE 'invalid_format' END AS debug_info
FROM ({DECODED_SQL}) d
WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
"""

SENSOR_VALIDATED_READINGS_SQL = f"""
SELECT message_id, event_time, sensor_id, temperature, humidity, pressure, debug_info FROM ({VALIDATED_SQL})
"""

SENSOR_REJECTED_MESSAGES_SQL = f"""
SELECT "partition", "offset",
  CASE WHEN NOT is_object THEN 'unparseable'
       WHEN sensor_id IS NULL THEN 'missing_sensor' ELSE 'missing_temperature' END AS reason,
  txt AS raw_data
FROM ({DECODED_SQL}) d
WHERE sensor_id IS NULL OR temperature IS NULL
"""

SENSOR_DELIVERY_LAG_SQL = f"""
WITH d AS (
  SELECT date_trunc('hour', "timestamp") AS hour, event_ts,
         (epoch_us("timestamp") - epoch_us(event_ts)) / 1000000.0 AS lag
  FROM ({DECODED_SQL})
)
SELECT hour, CAST(count(*) AS BIGINT) AS messages, CAST(count(event_ts) AS BIGINT) AS timed,
       max(lag) AS max_lag_seconds, avg(lag) AS avg_lag_seconds,
       CAST(count(*) FILTER (WHERE lag > 60) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS ahead
FROM d GROUP BY hour
"""

SENSOR_TEMPERATURE_ANOMALIES_SQL = f"""
WITH r AS ({VALIDATED_SQL}),
s AS (
  SELECT sensor_id, avg(temperature) AS sensor_mean, stddev_samp(temperature) AS sensor_stddev,
         count(temperature) AS n
  FROM r GROUP BY sensor_id
),
z AS (
  SELECT r."partition", r."offset", r.sensor_id, r.event_time, r.temperature, s.sensor_mean, s.sensor_stddev,
         (r.temperature - s.sensor_mean) / s.sensor_stddev AS z_score
  FROM r JOIN s ON r.sensor_id = s.sensor_id
  WHERE s.n >= 2 AND s.sensor_stddev > 0
)
SELECT * FROM z WHERE abs(z_score) > 3
"""

SENSOR_LATEST_READING_SQL = f"""
WITH r AS (SELECT * FROM ({VALIDATED_SQL}) WHERE event_time IS NOT NULL)
SELECT sensor_id, event_time, temperature, humidity, pressure, readings FROM (
  SELECT *, count(*) OVER (PARTITION BY sensor_id) AS readings,
         row_number() OVER (PARTITION BY sensor_id
                            ORDER BY event_time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM r
) WHERE rn = 1
"""

SENSOR_MESSAGE_DEDUP_SQL = f"""
WITH r AS ({VALIDATED_SQL}),
firsts AS (
  SELECT * FROM r WHERE message_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT "partition", "offset", message_id, event_time, sensor_id, temperature, humidity, pressure, debug_info
FROM firsts
UNION ALL
SELECT "partition", "offset", message_id, event_time, sensor_id, temperature, humidity, pressure, debug_info
FROM r WHERE message_id IS NULL
"""

SENSOR_MINUTE_STATS_SQL = f"""
WITH r AS (
  SELECT *, CAST(event_time AS TIMESTAMP) AS ts FROM ({VALIDATED_SQL}) WHERE event_time IS NOT NULL
)
SELECT sensor_id, timezone('UTC', date_trunc('minute', ts)) AS window_start,
       timezone('UTC', date_trunc('minute', ts) + INTERVAL 1 MINUTE) AS window_end,
       CAST(count(*) AS BIGINT) AS readings, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(humidity) AS avg_humidity
FROM r GROUP BY sensor_id, date_trunc('minute', ts)
"""

