-- Energy, mean power and points per area, UTC hour, resource and direction (current revisions).
WITH codes(code, name) AS (
    VALUES ('A03', 'Mixed'), ('A04', 'Generation'), ('A05', 'Load'), ('B01', 'Biomass'),
           ('B02', 'Fossil Brown coal/Lignite'), ('B03', 'Fossil Coal-derived gas'), ('B04', 'Fossil Gas'),
           ('B05', 'Fossil Hard coal'), ('B06', 'Fossil Oil'), ('B07', 'Fossil Oil shale'), ('B08', 'Fossil Peat'),
           ('B09', 'Geothermal'), ('B10', 'Hydro Pumped Storage'), ('B11', 'Hydro Run-of-river and poundage'),
           ('B12', 'Hydro Water Reservoir'), ('B13', 'Marine'), ('B14', 'Nuclear'), ('B15', 'Other renewable'),
           ('B16', 'Solar'), ('B17', 'Waste'), ('B18', 'Wind Offshore'), ('B19', 'Wind Onshore'), ('B20', 'Other'),
           ('B21', 'AC Link'), ('B22', 'DC Link'), ('B23', 'Substation'), ('B24', 'Transformer')
),
docs AS (
    SELECT DISTINCT * FROM market_documents WHERE GL_MarketDocument IS NOT NULL
),
hdr AS (
    SELECT object_name,
           GL_MarketDocument.TimeSeries AS ts,
           GL_MarketDocument.mRID AS document_id,
           TRY_CAST(GL_MarketDocument.revisionNumber AS INTEGER) AS revision,
           GL_MarketDocument.type AS doc_type,
           COALESCE(TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%MZ'),
                    TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%M:%SZ')) AS created_at,
           TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%MZ') AS header_start,
           TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%MZ') AS header_end
    FROM docs
),
ser AS (
    SELECT h.* EXCLUDE (ts), UNNEST(ts) AS s, generate_subscripts(ts, 1) AS series_pos FROM hdr h
),
pts AS (
    SELECT ser.*, UNNEST(s.Period.Point) AS p FROM ser
),
typed AS (
    SELECT object_name, document_id, revision, doc_type,
           COALESCE(s['inBiddingZone_Domain.mRID']['#text'], s['outBiddingZone_Domain.mRID']['#text']) AS area,
           created_at, series_pos,
           s.MktPSRType.psrType AS resource_code,
           s.MktPSRType.PowerSystemResources.mRID['#text'] AS plant_id,
           CASE WHEN s['inBiddingZone_Domain.mRID']['#text'] IS NOT NULL THEN 'Actual Aggregated'
                ELSE 'Actual Consumption' END AS direction,
           s.Period.resolution AS resolution,
           TRY_STRPTIME(s.Period.timeInterval['start'], '%Y-%m-%dT%H:%MZ') AS period_start,
           CASE WHEN regexp_full_match(p.position, '[0-9]+') THEN TRY_CAST(p.position AS INTEGER) END AS position,
           CASE WHEN regexp_full_match(p.quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(p.quantity AS DOUBLE) END AS quantity,
           header_start, header_end
    FROM pts
),
timed AS (
    SELECT t.*,
           CASE t.resolution
               WHEN 'PT15M' THEN period_start + (position - 1) * INTERVAL 15 MINUTE
               WHEN 'PT30M' THEN period_start + (position - 1) * INTERVAL 30 MINUTE
               WHEN 'PT60M' THEN period_start + (position - 1) * INTERVAL 60 MINUTE
               WHEN 'P1D' THEN period_start + (position - 1) * INTERVAL 1 DAY
               WHEN 'P7D' THEN period_start + (position - 1) * INTERVAL 7 DAY
               WHEN 'P1M' THEN period_start + to_months(position - 1)
               WHEN 'P1Y' THEN period_start + to_months(12 * (position - 1))
           END AS measured_at
    FROM typed t
),
long AS (
    SELECT timed.*, c.name
    FROM timed LEFT JOIN codes c ON c.code = timed.resource_code
    WHERE resolution IN ('PT15M', 'PT30M', 'PT60M', 'P1D', 'P7D', 'P1M', 'P1Y')
      AND (doc_type = 'A65' OR c.code IS NOT NULL)
      AND position >= 1 AND quantity IS NOT NULL
      AND measured_at >= header_start AND measured_at < header_end
      AND doc_type = 'A75'
),
best AS (
    SELECT area, header_start, header_end,
           arg_max(document_id, (COALESCE(revision, -2147483648), COALESCE(created_at, TIMESTAMP '0001-01-01'),
                                 document_id)) AS document_id
    FROM long GROUP BY area, header_start, header_end
),
current_rows AS (
    SELECT l.* FROM long l JOIN best b
      ON l.area = b.area AND l.header_start = b.header_start AND l.header_end = b.header_end
     AND l.document_id = b.document_id
),
sized AS (
    SELECT *, epoch(CASE resolution
                 WHEN 'PT15M' THEN measured_at + INTERVAL 15 MINUTE
                 WHEN 'PT30M' THEN measured_at + INTERVAL 30 MINUTE
                 WHEN 'PT60M' THEN measured_at + INTERVAL 60 MINUTE
                 WHEN 'P1D' THEN measured_at + INTERVAL 1 DAY
                 WHEN 'P7D' THEN measured_at + INTERVAL 7 DAY
                 WHEN 'P1M' THEN measured_at + INTERVAL 1 MONTH
                 WHEN 'P1Y' THEN measured_at + INTERVAL 1 YEAR END - measured_at) / 3600.0 AS hours
    FROM current_rows
)
SELECT area, date_trunc('hour', measured_at) AS hour, resource_code, direction,
       SUM(quantity * hours) AS energy_mwh, AVG(quantity) AS mean_mw, COUNT(*) AS points
FROM sized GROUP BY ALL
