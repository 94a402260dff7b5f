-- One row per series with the resource component expanded beside it.
WITH ser AS (
    SELECT GL_MarketDocument.mRID AS document_id, UNNEST(GL_MarketDocument.TimeSeries) AS s, generate_subscripts(GL_MarketDocument.TimeSeries, 1) AS series_pos
    FROM market_documents
)
SELECT document_id, CAST(series_pos AS INTEGER) AS series_pos, s.mRID AS mRID, s.MktPSRType.psrType AS MktPSRType_psrType,
       CASE WHEN s.MktPSRType.PowerSystemResources IS NOT NULL THEN {'mRID': CASE WHEN s.MktPSRType.PowerSystemResources.mRID IS NOT NULL
            THEN {'text': s.MktPSRType.PowerSystemResources.mRID['#text'],
                  'codingScheme': s.MktPSRType.PowerSystemResources.mRID['@codingScheme']} END,
            'name': s.MktPSRType.PowerSystemResources.name} END AS MktPSRType_PowerSystemResources
FROM ser
