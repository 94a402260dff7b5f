-- Hourly generation windows of requested areas with no landed document.
WITH areas AS (
    SELECT DISTINCT area FROM request_log WHERE metric = 'total_generation'
),
hours AS (SELECT UNNEST(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-06-30 23:00:00', INTERVAL 1 HOUR)) AS hour),
docs AS (
    SELECT DISTINCT split_part(object_name, '__', 2) AS area,
           COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%M:%SZ')) AS hs,
           COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%M:%SZ')) AS he
    FROM market_documents WHERE GL_MarketDocument IS NOT NULL AND GL_MarketDocument.type = 'A75'
),
uncovered AS (
    SELECT a.area, h.hour FROM areas a CROSS JOIN hours h
    WHERE NOT EXISTS (SELECT 1 FROM docs d WHERE d.area = a.area AND d.hs <= h.hour AND d.he >= h.hour + INTERVAL 1 HOUR)
),
attempts AS (
    SELECT area, period_start, COUNT(DISTINCT request_id) FILTER (WHERE object_name IS NULL) AS failed
    FROM request_log WHERE metric = 'total_generation' GROUP BY area, period_start
)
SELECT u.area, u.hour, a.area IS NOT NULL AS requested, COALESCE(a.failed, 0) AS failed_attempts
FROM uncovered u LEFT JOIN attempts a ON a.area = u.area AND a.period_start = strftime(u.hour, '%Y%m%d%H%M')
