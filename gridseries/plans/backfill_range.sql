-- Staging rows of current documents whose header window lies in March 2024.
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
    SELECT object_name, landed_at,
           GL_MarketDocument.TimeSeries AS ts,
           GL_MarketDocument.mRID AS document_id,
           TRY_CAST(GL_MarketDocument.revisionNumber AS INTEGER) AS revision,
           GL_MarketDocument.type AS doc_type,
           COALESCE(TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%M:%SZ')) AS created_at,
           COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%M:%SZ')) AS header_start,
           COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%M:%SZ')) AS header_end
    FROM docs
),
ser AS (
    SELECT h.* EXCLUDE (ts), UNNEST(ts) AS s, generate_subscripts(ts, 1) AS series_pos FROM hdr h
),
pts AS (
    SELECT ser.*, UNNEST(s.Period.Point) AS p FROM ser
),
typed AS (
    SELECT object_name, landed_at, document_id, revision, doc_type,
           COALESCE(s['inBiddingZone_Domain.mRID']['#text'], s['outBiddingZone_Domain.mRID']['#text']) AS area,
           created_at, series_pos,
           s.MktPSRType.psrType AS resource_code,
           s.MktPSRType.PowerSystemResources.mRID['#text'] AS plant_id,
           s.MktPSRType.PowerSystemResources.name AS plant_name,
           CASE WHEN s['inBiddingZone_Domain.mRID']['#text'] IS NOT NULL THEN 'Actual Aggregated'
                ELSE 'Actual Consumption' END AS direction,
           s.Period.resolution AS resolution,
           COALESCE(TRY_STRPTIME(s.Period.timeInterval['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(s.Period.timeInterval['start'], '%Y-%m-%dT%H:%M:%SZ')) AS period_start,
           CASE WHEN regexp_full_match(p.position, '[0-9]+') THEN TRY_CAST(p.position AS INTEGER) END AS position,
           CASE WHEN regexp_full_match(p.quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(p.quantity AS DOUBLE) END AS quantity,
           header_start, header_end
    FROM pts
),
timed AS (
    SELECT t.*, CASE resolution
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
    SELECT timed.*,
           CASE WHEN doc_type IS DISTINCT FROM 'A65' THEN c.name || ' - ' || direction END AS label,
           epoch(CASE resolution
               WHEN 'PT15M' THEN measured_at + (1) * INTERVAL 15 MINUTE
               WHEN 'PT30M' THEN measured_at + (1) * INTERVAL 30 MINUTE
               WHEN 'PT60M' THEN measured_at + (1) * INTERVAL 60 MINUTE
               WHEN 'P1D' THEN measured_at + (1) * INTERVAL 1 DAY
               WHEN 'P7D' THEN measured_at + (1) * INTERVAL 7 DAY
               WHEN 'P1M' THEN measured_at + to_months(1)
               WHEN 'P1Y' THEN measured_at + to_months(12 * (1))
           END - measured_at) / 3600.0 AS hours
    FROM timed LEFT JOIN codes c ON c.code = timed.resource_code
    WHERE resolution IN ('PT15M', 'PT30M', 'PT60M', 'P1D', 'P7D', 'P1M', 'P1Y')
      AND (doc_type = 'A65' OR c.code IS NOT NULL)
      AND position >= 1 AND quantity IS NOT NULL
      AND measured_at >= header_start AND measured_at < header_end
      AND header_start >= TIMESTAMP '2024-03-01 00:00:00' AND header_end <= TIMESTAMP '2024-04-01 00:00:00'
),
series_labels AS (
    SELECT DISTINCT document_id, c.name || ' - ' || CASE WHEN s['inBiddingZone_Domain.mRID']['#text'] IS NOT NULL
                THEN 'Actual Aggregated' ELSE 'Actual Consumption' END AS label
    FROM ser LEFT JOIN codes c ON c.code = s.MktPSRType.psrType
    WHERE doc_type = 'A75' AND s.Period.resolution IN ('PT15M', 'PT30M', 'PT60M', 'P1D', 'P7D', 'P1M', 'P1Y') AND c.code IS NOT NULL
),
expected AS (
    SELECT document_id, COUNT(DISTINCT label) AS n_labels FROM series_labels
    WHERE label IN ('Biomass - Actual Aggregated', 'Fossil Brown coal/Lignite - Actual Aggregated', 'Fossil Gas - Actual Aggregated', 'Fossil Hard coal - Actual Aggregated', 'Fossil Oil - Actual Aggregated', 'Geothermal - Actual Aggregated', 'Hydro Pumped Storage - Actual Aggregated', 'Hydro Pumped Storage - Actual Consumption', 'Hydro Run-of-river and poundage - Actual Aggregated', 'Hydro Water Reservoir - Actual Aggregated', 'Nuclear - Actual Aggregated', 'Other - Actual Aggregated', 'Other renewable - Actual Aggregated', 'Solar - Actual Aggregated', 'Waste - Actual Aggregated', 'Wind Offshore - Actual Aggregated', 'Wind Onshore - Actual Aggregated') GROUP BY document_id
),
cells AS (
    SELECT area, document_id, measured_at, label, COUNT(*) AS n, MAX(quantity) AS q, MAX(created_at) AS created_at,
           MAX(revision) AS revision, MAX(header_start) AS header_start, MAX(header_end) AS header_end
    FROM long WHERE doc_type = 'A75' AND label IN ('Biomass - Actual Aggregated', 'Fossil Brown coal/Lignite - Actual Aggregated', 'Fossil Gas - Actual Aggregated', 'Fossil Hard coal - Actual Aggregated', 'Fossil Oil - Actual Aggregated', 'Geothermal - Actual Aggregated', 'Hydro Pumped Storage - Actual Aggregated', 'Hydro Pumped Storage - Actual Consumption', 'Hydro Run-of-river and poundage - Actual Aggregated', 'Hydro Water Reservoir - Actual Aggregated', 'Nuclear - Actual Aggregated', 'Other - Actual Aggregated', 'Other renewable - Actual Aggregated', 'Solar - Actual Aggregated', 'Waste - Actual Aggregated', 'Wind Offshore - Actual Aggregated', 'Wind Onshore - Actual Aggregated')
    GROUP BY area, document_id, measured_at, label
),
wide AS (
    SELECT area, document_id, measured_at, MAX(created_at) AS created_at, MAX(revision) AS revision,
           MAX(header_start) AS header_start, MAX(header_end) AS header_end,
           COUNT(*) FILTER (WHERE n = 1) AS present,
           MAX(CASE WHEN label = 'Biomass - Actual Aggregated' AND n = 1 THEN q END) AS Biomass___Actual_Aggregated,
           MAX(CASE WHEN label = 'Fossil Brown coal/Lignite - Actual Aggregated' AND n = 1 THEN q END) AS Fossil_Brown_coal_Lignite___Actual_Aggregated,
           MAX(CASE WHEN label = 'Fossil Gas - Actual Aggregated' AND n = 1 THEN q END) AS Fossil_Gas___Actual_Aggregated,
           MAX(CASE WHEN label = 'Fossil Hard coal - Actual Aggregated' AND n = 1 THEN q END) AS Fossil_Hard_coal___Actual_Aggregated,
           MAX(CASE WHEN label = 'Fossil Oil - Actual Aggregated' AND n = 1 THEN q END) AS Fossil_Oil___Actual_Aggregated,
           MAX(CASE WHEN label = 'Geothermal - Actual Aggregated' AND n = 1 THEN q END) AS Geothermal___Actual_Aggregated,
           MAX(CASE WHEN label = 'Hydro Pumped Storage - Actual Aggregated' AND n = 1 THEN q END) AS Hydro_Pumped_Storage___Actual_Aggregated,
           MAX(CASE WHEN label = 'Hydro Pumped Storage - Actual Consumption' AND n = 1 THEN q END) AS Hydro_Pumped_Storage___Actual_Consumption,
           MAX(CASE WHEN label = 'Hydro Run-of-river and poundage - Actual Aggregated' AND n = 1 THEN q END) AS Hydro_Run_of_river_and_poundage___Actual_Aggregated,
           MAX(CASE WHEN label = 'Hydro Water Reservoir - Actual Aggregated' AND n = 1 THEN q END) AS Hydro_Water_Reservoir___Actual_Aggregated,
           MAX(CASE WHEN label = 'Nuclear - Actual Aggregated' AND n = 1 THEN q END) AS Nuclear___Actual_Aggregated,
           MAX(CASE WHEN label = 'Other - Actual Aggregated' AND n = 1 THEN q END) AS Other___Actual_Aggregated,
           MAX(CASE WHEN label = 'Other renewable - Actual Aggregated' AND n = 1 THEN q END) AS Other_renewable___Actual_Aggregated,
           MAX(CASE WHEN label = 'Solar - Actual Aggregated' AND n = 1 THEN q END) AS Solar___Actual_Aggregated,
           MAX(CASE WHEN label = 'Waste - Actual Aggregated' AND n = 1 THEN q END) AS Waste___Actual_Aggregated,
           MAX(CASE WHEN label = 'Wind Offshore - Actual Aggregated' AND n = 1 THEN q END) AS Wind_Offshore___Actual_Aggregated,
           MAX(CASE WHEN label = 'Wind Onshore - Actual Aggregated' AND n = 1 THEN q END) AS Wind_Onshore___Actual_Aggregated
    FROM cells GROUP BY area, document_id, measured_at
),
stage AS (
    SELECT w.* FROM wide w JOIN expected e ON e.document_id = w.document_id
    WHERE w.present = e.n_labels AND e.n_labels > 0
),
new_rows AS (
    SELECT * FROM (
        SELECT stage.*, DENSE_RANK() OVER (
            PARTITION BY area, header_start, header_end
            ORDER BY revision DESC NULLS LAST, created_at DESC NULLS LAST, document_id DESC NULLS LAST) AS rk
        FROM stage
    ) WHERE rk = 1
)
SELECT area, document_id, measured_at, created_at, Biomass___Actual_Aggregated, Fossil_Brown_coal_Lignite___Actual_Aggregated, Fossil_Gas___Actual_Aggregated, Fossil_Hard_coal___Actual_Aggregated, Fossil_Oil___Actual_Aggregated, Geothermal___Actual_Aggregated, Hydro_Pumped_Storage___Actual_Aggregated, Hydro_Pumped_Storage___Actual_Consumption, Hydro_Run_of_river_and_poundage___Actual_Aggregated, Hydro_Water_Reservoir___Actual_Aggregated, Nuclear___Actual_Aggregated, Other___Actual_Aggregated, Other_renewable___Actual_Aggregated, Solar___Actual_Aggregated, Waste___Actual_Aggregated, Wind_Offshore___Actual_Aggregated, Wind_Onshore___Actual_Aggregated FROM new_rows
