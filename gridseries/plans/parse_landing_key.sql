-- Landing keys split into metric, area and window bounds, with a validity flag.
WITH names AS (
    SELECT object_name FROM market_documents
    UNION SELECT object_name FROM landed_bodies
    UNION SELECT object_name FROM price_documents
),
split AS (
    SELECT object_name,
           CASE WHEN contains(object_name, '.') THEN regexp_extract(object_name, '^(.*)\.[^.]*$', 1)
                ELSE object_name END AS base,
           CASE WHEN contains(object_name, '.') THEN regexp_extract(object_name, '\.([^.]*)$', 1) END AS ext
    FROM names
),
parts AS (
    SELECT object_name, ext, string_split(base, '__') AS p FROM split
),
parsed AS (
    SELECT object_name, ext, p,
           CASE WHEN regexp_full_match(p[3], '[0-9]{12}') THEN TRY_STRPTIME(p[3], '%Y%m%d%H%M') END AS s,
           CASE WHEN regexp_full_match(p[4], '[0-9]{12}') THEN TRY_STRPTIME(p[4], '%Y%m%d%H%M') END AS e
    FROM parts
),
checked AS (
    SELECT *, COALESCE(len(p) = 4 AND strftime(s, '%Y%m%d%H%M') = p[3] AND strftime(e, '%Y%m%d%H%M') = p[4]
                       AND s < e, FALSE) AS valid
    FROM parsed
)
SELECT object_name, valid,
       CASE WHEN valid THEN p[1] END AS metric, CASE WHEN valid THEN p[2] END AS area,
       CASE WHEN valid THEN s END AS window_start, CASE WHEN valid THEN e END AS window_end,
       CASE WHEN valid THEN ext END AS extension
FROM checked
