-- One flat row per series of every distinct document, points as a typed list.
WITH docs AS (
    SELECT DISTINCT * FROM market_documents WHERE GL_MarketDocument IS NOT NULL
),
ser AS (
    SELECT GL_MarketDocument.mRID AS document_id, UNNEST(GL_MarketDocument.TimeSeries) AS s, generate_subscripts(GL_MarketDocument.TimeSeries, 1) AS series_pos
    FROM docs
)
SELECT document_id, CAST(series_pos AS INTEGER) AS series_pos, s.mRID AS mRID, s.businessType AS businessType,
       s.objectAggregation AS objectAggregation,
       s['inBiddingZone_Domain.mRID']['#text'] AS inBiddingZone_Domain_mRID_text,
       s['outBiddingZone_Domain.mRID']['#text'] AS outBiddingZone_Domain_mRID_text,
       s['quantity_Measure_Unit.name'] AS quantity_Measure_Unit_name, s.curveType AS curveType,
       s.MktPSRType.psrType AS MktPSRType_psrType, s.Period.resolution AS Period_resolution,
       COALESCE(TRY_STRPTIME(s.Period.timeInterval['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(s.Period.timeInterval['start'], '%Y-%m-%dT%H:%M:%SZ')) AS Period_timeInterval_start,
       COALESCE(TRY_STRPTIME(s.Period.timeInterval['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(s.Period.timeInterval['end'], '%Y-%m-%dT%H:%M:%SZ')) AS Period_timeInterval_end,
       list_transform(s.Period.Point, lambda p: {'position': TRY_CAST(p.position AS INTEGER),
           'quantity': CASE WHEN regexp_full_match(p.quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            THEN TRY_CAST(p.quantity AS DOUBLE) END}) AS Period_Point
FROM ser
