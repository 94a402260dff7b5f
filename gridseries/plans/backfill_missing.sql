-- Requested (area, hour) windows of March 2024 with no landed generation document.
-- A document covers the hours of its header window in the area of its landing key, whether it has points or not.
WITH landed AS (
    SELECT DISTINCT split_part(object_name, '__', 2) AS area,
           COALESCE(TRY_STRPTIME(w['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(w['start'], '%Y-%m-%dT%H:%M:%SZ')) AS header_start,
           COALESCE(TRY_STRPTIME(w['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(w['end'], '%Y-%m-%dT%H:%M:%SZ')) AS header_end
    FROM (SELECT object_name, GL_MarketDocument['time_Period.timeInterval'] AS w FROM market_documents
          WHERE starts_with(object_name, 'total_generation__'))
),
wanted AS (
    SELECT area, UNNEST(generate_series(TIMESTAMP '2024-03-01 00:00', TIMESTAMP '2024-03-31 23:00', INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT area FROM request_log WHERE metric = 'total_generation')
)
SELECT area, hour FROM wanted
WHERE NOT EXISTS (
    SELECT 1 FROM landed
    WHERE landed.area = wanted.area AND header_start < header_end
      AND header_start < wanted.hour + INTERVAL 1 HOUR AND wanted.hour < header_end)
