-- Latest body of each well-keyed object name with its key parts.
WITH latest AS (
    SELECT object_name, arg_max(landed_at, (landed_at, body)) AS landed_at, arg_max(body, (landed_at, body)) AS body
    FROM landed_bodies GROUP BY object_name
),
parts AS (
    SELECT latest.*, string_split(CASE WHEN contains(object_name, '.')
                                       THEN regexp_extract(object_name, '^(.*)\.[^.]*$', 1) ELSE object_name END, '__') AS p,
           CASE WHEN contains(object_name, '.') THEN regexp_extract(object_name, '\.([^.]*)$', 1) END AS ext
    FROM latest
)
SELECT object_name, p[1] AS metric, p[2] AS area, p[3] AS window_start, p[4] AS window_end,
       CASE ext WHEN 'xml' THEN 'xml' WHEN 'json' THEN 'json' END AS format, landed_at, body
FROM parts WHERE len(p) = 4
