-- Delay from window end to creation and to landing, per metric, area and day.
WITH docs AS (
    SELECT DISTINCT * FROM market_documents WHERE GL_MarketDocument IS NOT NULL
),
rows AS (
    SELECT split_part(object_name, '__', 1) AS metric, split_part(object_name, '__', 2) AS area, landed_at,
           COALESCE(TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%M:%SZ')) AS created_at,
           COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%M:%SZ')) AS he
    FROM docs
)
SELECT metric, area, CAST(he AS DATE) AS day, COUNT(*) AS documents,
       AVG(epoch(created_at) - epoch(he)) AS mean_created_delay, MAX(epoch(created_at) - epoch(he)) AS max_created_delay,
       AVG(epoch(landed_at) - epoch(he)) AS mean_landed_delay, MAX(epoch(landed_at) - epoch(he)) AS max_landed_delay,
       COUNT(*) FILTER (WHERE epoch(landed_at) - epoch(he) > 86400) AS late_documents
FROM rows WHERE created_at IS NOT NULL AND he IS NOT NULL
GROUP BY metric, area, CAST(he AS DATE)
