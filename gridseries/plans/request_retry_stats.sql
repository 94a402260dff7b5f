-- Extract reliability per metric, area and month of the window start.
WITH log AS (
    SELECT DISTINCT * FROM request_log
),
windows AS (
    SELECT metric, area, CAST(date_trunc('month', strptime(period_start, '%Y%m%d%H%M')) AS DATE) AS month,
           period_start, period_end,
           COUNT(*) AS attempts,
           COUNT(*) FILTER (WHERE object_name IS NULL) AS failed,
           COUNT(*) FILTER (WHERE http_status IS NULL) AS timeouts,
           BOOL_OR(object_name IS NOT NULL) AS succeeded,
           MAX(attempt) AS max_attempt
    FROM log GROUP BY ALL
)
SELECT metric, area, month, COUNT(*) AS windows, SUM(attempts) AS attempts, SUM(failed) AS failed_attempts,
       SUM(timeouts) AS timeouts, COUNT(*) FILTER (WHERE NOT succeeded) AS windows_never_succeeded,
       MAX(max_attempt) AS max_attempt
FROM windows GROUP BY metric, area, month
