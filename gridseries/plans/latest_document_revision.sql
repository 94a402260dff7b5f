-- The current document of each landing key and the number of distinct document ids under it.
WITH rows AS (
    SELECT object_name, landed_at, GL_MarketDocument.mRID AS document_id,
           CASE WHEN regexp_full_match(GL_MarketDocument.revisionNumber, '[0-9]+')
                THEN TRY_CAST(GL_MarketDocument.revisionNumber AS INTEGER) END AS revision,
           COALESCE(TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%MZ'),
                    TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%M:%SZ')) AS created_at
    FROM market_documents
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY object_name
               ORDER BY revision DESC NULLS LAST, created_at DESC NULLS LAST, landed_at DESC NULLS LAST,
                        document_id DESC NULLS LAST) AS rn,
           COUNT(DISTINCT COALESCE(document_id, chr(0))) OVER (PARTITION BY object_name) AS versions
    FROM rows
)
SELECT object_name, document_id, revision, created_at, landed_at, versions FROM ranked WHERE rn = 1
