-- Every point (or point-less series) that cannot be staged, with the first failing reason.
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
    SELECT *, ROW_NUMBER() OVER () AS doc_row
    FROM (SELECT DISTINCT * FROM market_documents WHERE GL_MarketDocument IS NOT NULL)
),
hdr AS (
    SELECT object_name, doc_row,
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
    SELECT ser.*, UNNEST(CASE WHEN len(s.Period.Point) > 0 THEN s.Period.Point ELSE [NULL] END) AS p FROM ser
),
typed AS (
    SELECT object_name, doc_row, p, p.position AS position_text, p.quantity AS quantity_text,
           TRY_STRPTIME(s.Period.timeInterval['end'], '%Y-%m-%dT%H:%MZ') AS period_end,
           document_id, revision, doc_type,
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
counted AS (
    SELECT t.*, COUNT(*) FILTER (WHERE position IS NOT NULL)
                   OVER (PARTITION BY doc_row, series_pos, position) AS repeats
    FROM timed t
),
reasons AS (
    SELECT object_name, document_id, series_pos, position_text AS position, quantity_text AS quantity,
           CASE
               WHEN resolution IS NULL OR resolution NOT IN ('PT15M', 'PT30M', 'PT60M', 'P1D', 'P7D', 'P1M', 'P1Y')
                   THEN 'unknown_resolution'
               WHEN doc_type IS DISTINCT FROM 'A65' AND resource_code IS NULL THEN 'null_code'
               WHEN doc_type IS DISTINCT FROM 'A65' AND resource_code NOT IN (SELECT code FROM codes) THEN 'unknown_code'
               WHEN p IS NULL THEN 'no_points'
               WHEN position IS NULL OR position < 1 OR measured_at IS NULL OR measured_at >= period_end
                   THEN 'bad_position'
               WHEN quantity_text IS NULL THEN 'null_quantity'
               WHEN quantity IS NULL THEN 'bad_quantity'
               WHEN position IS NOT NULL AND repeats > 1 THEN 'repeated_position'
           END AS reason
    FROM counted
)
SELECT * FROM reasons WHERE reason IS NOT NULL
