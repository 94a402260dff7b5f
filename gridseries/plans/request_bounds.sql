-- Request bounds: labels read in the request zone, then moved by one hour.
WITH req AS (
    SELECT DISTINCT * FROM request_log
)
SELECT request_id, CASE WHEN regexp_full_match(period_start, '[0-9]{12}') THEN timezone(tz, TRY_STRPTIME(period_start, '%Y%m%d%H%M')) END + INTERVAL 1 HOUR AS bound_start,
       CASE WHEN regexp_full_match(period_end, '[0-9]{12}') THEN timezone(tz, TRY_STRPTIME(period_end, '%Y%m%d%H%M')) END + INTERVAL 1 HOUR AS bound_end
FROM req
