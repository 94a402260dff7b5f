-- Request window labels read as wall-clock times in the request zone.
WITH req AS (
    SELECT DISTINCT * FROM request_log
)
SELECT request_id, tz, period_start, CASE WHEN regexp_full_match(period_start, '[0-9]{12}') THEN timezone(tz, TRY_STRPTIME(period_start, '%Y%m%d%H%M')) END AS start_utc,
       period_end, CASE WHEN regexp_full_match(period_end, '[0-9]{12}') THEN timezone(tz, TRY_STRPTIME(period_end, '%Y%m%d%H%M')) END AS end_utc
FROM req
