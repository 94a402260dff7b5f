-- Messages and distinct reporting locations per day (exact at these sizes).
WITH msgs AS (
    SELECT topic, "partition", "offset", "timestamp", decode(value) AS text, value FROM weather_messages
),
valid AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE FALSE END AS is_obj FROM msgs
),
objs AS (
    SELECT topic, "partition", "offset", "timestamp", value, is_obj, CASE WHEN is_obj THEN text END AS text FROM valid
),
obs AS (
    SELECT "partition", "offset", "timestamp",
           CAST(TRY_CAST(json_extract_string(text, '$.id') AS DOUBLE) AS BIGINT) AS location_id,
           json_extract_string(text, '$.name') AS name,
           TRY_CAST(json_extract_string(text, '$.coord.lat') AS DOUBLE) AS lat,
           TRY_CAST(json_extract_string(text, '$.coord.lon') AS DOUBLE) AS lon,
           TRY_CAST(json_extract_string(text, '$.main.temp') AS DOUBLE) AS temp_k,
           CAST(TRY_CAST(json_extract_string(text, '$.main.humidity') AS DOUBLE) AS INTEGER) AS humidity,
           CAST(TRY_CAST(json_extract_string(text, '$.main.pressure') AS DOUBLE) AS INTEGER) AS pressure,
           TRY_CAST(json_extract_string(text, '$.wind.speed') AS DOUBLE) AS wind_speed,
           CASE WHEN json_type(text, '$.weather') = 'ARRAY'
                THEN array_to_string(json_extract_string(text, '$.weather[*].main'), ',') END AS conditions,
           CASE WHEN regexp_full_match(json_extract_string(text, '$.measured_time'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?') THEN TRY_CAST(json_extract_string(text, '$.measured_time') AS TIMESTAMP) END AS measured_time,
           CASE WHEN regexp_full_match(json_extract_string(text, '$.created_time'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?') THEN TRY_CAST(json_extract_string(text, '$.created_time') AS TIMESTAMP) END AS created_time
    FROM objs
    WHERE topic = 'weather_observations' AND is_obj AND json_extract_string(text, '$.cod') = '200'
)
SELECT CAST(measured_time AS DATE) AS day, COUNT(*) AS messages, COUNT(DISTINCT location_id) AS locations
FROM obs WHERE location_id IS NOT NULL GROUP BY CAST(measured_time AS DATE)
