-- Weather-topic messages that are not JSON, report an error or miss fields.
WITH msgs AS (
    SELECT topic, "partition", "offset", "timestamp", decode(value) AS text, value FROM weather_messages
),
valid AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE FALSE END AS is_obj FROM msgs
),
objs AS (
    SELECT topic, "partition", "offset", "timestamp", value, is_obj, CASE WHEN is_obj THEN text END AS text FROM valid
)
SELECT "partition", "offset", reason FROM (
    SELECT "partition", "offset",
           CASE WHEN NOT is_obj THEN 'not_json'
                WHEN json_extract_string(text, '$.cod') IS NOT NULL AND json_extract_string(text, '$.cod') <> '200'
                    THEN 'service_error'
                WHEN json_extract_string(text, '$.id') IS NULL OR json_extract_string(text, '$.main.temp') IS NULL
                     OR json_extract_string(text, '$.measured_time') IS NULL THEN 'missing_field'
                WHEN CASE WHEN regexp_full_match(json_extract_string(text, '$.measured_time'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?') THEN TRY_CAST(json_extract_string(text, '$.measured_time') AS TIMESTAMP) END IS NULL THEN 'bad_time'
           END AS reason
    FROM objs WHERE topic = 'weather_observations'
) WHERE reason IS NOT NULL
