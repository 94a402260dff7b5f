-- First copy of each distinct weather payload and its number of copies.
WITH ranked AS (
    SELECT "partition", "offset", "timestamp", value,
           ROW_NUMBER() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
           COUNT(*) OVER (PARTITION BY value) AS copies
    FROM weather_messages WHERE topic = 'weather_observations'
)
SELECT "partition", "offset", "timestamp", decode(value) AS value, copies FROM ranked WHERE rn = 1
