"""Plain SQL statements of what the weather and ticker jobs return.

Written for DuckDB over ``api_responses`` registered as a view.  Only the
declared forecast fields are read; a field of the wrong JSON type is NULL.
"""

_FORECASTS = """
WITH ok AS (
  SELECT request_id, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS doc
  FROM api_responses
  WHERE endpoint = 'forecast' AND status = 200 AND body IS NOT NULL AND json_valid(body)
),
o AS (
  SELECT request_id, doc,
         CASE WHEN json_type(doc, '$.current_weather') = 'OBJECT' THEN json_extract(doc, '$.current_weather') END AS cw,
         CASE WHEN json_type(doc, '$.current_weather_units') = 'OBJECT'
              THEN json_extract(doc, '$.current_weather_units') END AS cu
  FROM ok WHERE json_type(doc) = 'OBJECT'
)
SELECT request_id,
  CASE WHEN json_type(doc, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(doc, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(doc, '$.timezone') = 'VARCHAR' THEN json_extract_string(doc, '$.timezone') END AS timezone,
  CASE WHEN json_type(cu, '$.time') = 'VARCHAR' THEN json_extract_string(cu, '$.time') END AS format_time,
  CASE WHEN json_type(cw, '$.time') = 'VARCHAR' THEN json_extract_string(cw, '$.time') END AS "time",
  CASE WHEN json_type(cw, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(cw, '$.temperature') AS DOUBLE) END AS temperature,
  CASE WHEN json_type(cw, '$.windspeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(cw, '$.windspeed') AS DOUBLE) END AS windspeed
FROM o
"""

WEATHER_SERVING_LOAD_SQL = _FORECASTS

WEATHER_LOCATION_LOAD_SQL = f"""
SELECT request_id, latitude, longitude, timezone FROM ({_FORECASTS})
"""

WEATHER_LATEST_SNAPSHOT_SQL = """
SELECT params, fetched_at, request_id, body FROM api_responses
WHERE endpoint = 'forecast' AND status = 200 AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY params ORDER BY fetched_at DESC, request_id DESC) = 1
"""

WEATHER_HOURLY_BY_LOCATION_SQL = f"""
WITH t AS (
  SELECT *, TRY_CAST(strptime("time", '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS obs FROM ({_FORECASTS})
)
SELECT latitude, longitude, timezone('UTC', date_trunc('hour', obs)) AS hour,
       CAST(count(*) AS BIGINT) AS observations, avg(temperature) AS avg_temperature, max(windspeed) AS max_windspeed
FROM t WHERE obs IS NOT NULL AND (temperature IS NOT NULL OR windspeed IS NOT NULL)
GROUP BY latitude, longitude, date_trunc('hour', obs)
"""

API_FETCH_OUTCOMES_SQL = """
WITH f AS (
  SELECT r.*, EXISTS (
    SELECT 1 FROM api_responses p
    WHERE r.endpoint = 'forecast' AND p.endpoint = 'forecast' AND p.params = r.params
      AND (p.fetched_at < r.fetched_at OR (p.fetched_at = r.fetched_at AND p.request_id < r.request_id))
      AND epoch_us(r.fetched_at) - epoch_us(p.fetched_at) <= 60000000
  ) AS repeat_fetch
  FROM api_responses r
)
SELECT endpoint, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS no_response,
       CAST(count(*) FILTER (WHERE status = 200 AND (body IS NULL OR NOT json_valid(body))) AS BIGINT) AS bad_json,
       CAST(count(*) FILTER (WHERE repeat_fetch) AS BIGINT) AS repeat_fetches
FROM f GROUP BY 1, 2
"""

TICKER_PRICE_ROWS_SQL = """
WITH ok AS (
  SELECT request_id, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS doc FROM api_responses
  WHERE endpoint = 'ticker' AND status = 200 AND body IS NOT NULL AND json_valid(body)
),
arr AS (SELECT * FROM ok WHERE json_type(doc) = 'ARRAY'),
e AS (SELECT request_id, unnest(range(CAST(json_array_length(doc) AS BIGINT))) AS pos, doc FROM arr),
el AS (SELECT request_id, pos, json_extract(doc, '$[' || pos || ']') AS obj FROM e)
SELECT request_id, CAST(pos AS INTEGER) AS pos,
  map_from_entries(list_transform(json_keys(obj), lambda k: struct_pack(
     key := k,
     value := CASE WHEN json_type(obj, '$."' || k || '"') = 'VARCHAR' THEN json_extract_string(obj, '$."' || k || '"')
                   WHEN json_type(obj, '$."' || k || '"') = 'NULL' THEN NULL
                   ELSE CAST(json_extract(obj, '$."' || k || '"') AS VARCHAR) END))) AS element
FROM el WHERE json_type(obj) = 'OBJECT'
"""

WEATHER_SNAPSHOT_HISTORY_SQL = """
SELECT request_id, params, fetched_at, row_number() OVER w AS position,
       (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 1000000.0 AS seconds_since_previous, body
FROM api_responses WHERE endpoint = 'forecast' AND status = 200 AND body IS NOT NULL
WINDOW w AS (PARTITION BY params ORDER BY fetched_at, request_id)
"""

WEATHER_CURRENT_CONDITIONS_SQL = f"""
SELECT request_id, latitude, longitude, timezone, "time", temperature, windspeed
FROM ({_FORECASTS}) WHERE request_id IN (SELECT request_id FROM ({WEATHER_LATEST_SNAPSHOT_SQL}))
"""

API_FAILED_REPLIES_SQL = """
SELECT endpoint, status, body, count(*) AS replies, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM api_responses WHERE status <> 200 GROUP BY 1, 2, 3
"""
