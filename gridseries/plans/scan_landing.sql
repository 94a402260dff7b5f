-- Landed generation documents of one area with window starts in February 2024.
WITH keys AS (
    SELECT object_name, landed_at, GL_MarketDocument.mRID AS document_id, string_split(object_name, '__') AS p
    FROM market_documents
)
SELECT object_name,
       TRY_STRPTIME(p[3], '%Y%m%d%H%M') AS window_start,
       TRY_STRPTIME(regexp_replace(p[4], '\.json$', ''), '%Y%m%d%H%M') AS window_end,
       landed_at, document_id
FROM keys
WHERE len(p) = 4 AND p[1] = 'total_generation' AND p[2] = '10YX000A-------D' AND p[4] LIKE '%.json'
  AND regexp_full_match(p[3], '[0-9]{12}')
  AND TRY_STRPTIME(p[3], '%Y%m%d%H%M') >= TIMESTAMP '2024-02-01 00:00:00'
  AND TRY_STRPTIME(p[3], '%Y%m%d%H%M') < TIMESTAMP '2024-03-01 00:00:00'
