-- Header interval, creation time and the first series' resolution per document.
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
grid AS (
    SELECT object_name, GL_MarketDocument.mRID AS document_id,
           COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%M:%SZ')) AS start_ts,
           COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%M:%SZ')) AS end_ts,
           COALESCE(TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%M:%SZ')) AS created_at,
           GL_MarketDocument.TimeSeries[1].Period.resolution AS resolution
    FROM docs WHERE len(GL_MarketDocument.TimeSeries) > 0
)
SELECT object_name, document_id, start_ts AS start, end_ts AS "end", created_at, resolution,
       CAST(CASE
           WHEN resolution NOT IN ('PT15M', 'PT30M', 'PT60M', 'P1D', 'P7D', 'P1M', 'P1Y') OR resolution IS NULL
                OR start_ts IS NULL OR end_ts IS NULL THEN NULL
           WHEN start_ts > end_ts THEN 0
           WHEN resolution = 'P1M' THEN date_diff('month', start_ts, end_ts)
                + CASE WHEN start_ts + to_months(date_diff('month', start_ts, end_ts)) <= end_ts THEN 1 ELSE 0 END
           WHEN resolution = 'P1Y' THEN date_diff('year', start_ts, end_ts)
                + CASE WHEN start_ts + to_months(12 * date_diff('year', start_ts, end_ts)) <= end_ts THEN 1 ELSE 0 END
           ELSE floor(epoch(end_ts - start_ts) / (CASE resolution WHEN 'PT15M' THEN 900 WHEN 'PT30M' THEN 1800
                WHEN 'PT60M' THEN 3600 WHEN 'P1D' THEN 86400 ELSE 604800 END)) + 1
       END AS INTEGER) AS slots
FROM grid
