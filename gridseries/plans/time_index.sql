-- Every instant of each series period at its resolution, end included.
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
periods AS (
    SELECT DISTINCT document_id, resolution, period_start, period_end FROM (
        SELECT GL_MarketDocument.mRID AS document_id, s.Period.resolution AS resolution,
               COALESCE(TRY_STRPTIME(s.Period.timeInterval['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(s.Period.timeInterval['start'], '%Y-%m-%dT%H:%M:%SZ')) AS period_start,
               COALESCE(TRY_STRPTIME(s.Period.timeInterval['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(s.Period.timeInterval['end'], '%Y-%m-%dT%H:%M:%SZ')) AS period_end
        FROM (SELECT GL_MarketDocument, UNNEST(GL_MarketDocument.TimeSeries) AS s FROM docs)
    ) WHERE resolution IN ('PT15M', 'PT30M', 'PT60M', 'P1D', 'P7D', 'P1M', 'P1Y') AND period_start <= period_end
),
steps AS (
    SELECT periods.*, UNNEST(range(0, CAST(CASE resolution
        WHEN 'P1M' THEN date_diff('month', period_start, period_end) + 1
        WHEN 'P1Y' THEN date_diff('year', period_start, period_end) + 1
        ELSE floor(epoch(period_end - period_start) / (CASE resolution WHEN 'PT15M' THEN 900 WHEN 'PT30M' THEN 1800
             WHEN 'PT60M' THEN 3600 WHEN 'P1D' THEN 86400 ELSE 604800 END)) + 1 END AS BIGINT))) AS k
    FROM periods
),
instants AS (
    SELECT document_id, resolution, period_start, period_end, k, CASE resolution
               WHEN 'PT15M' THEN period_start + (k) * INTERVAL 15 MINUTE
               WHEN 'PT30M' THEN period_start + (k) * INTERVAL 30 MINUTE
               WHEN 'PT60M' THEN period_start + (k) * INTERVAL 60 MINUTE
               WHEN 'P1D' THEN period_start + (k) * INTERVAL 1 DAY
               WHEN 'P7D' THEN period_start + (k) * INTERVAL 7 DAY
               WHEN 'P1M' THEN period_start + to_months(k)
               WHEN 'P1Y' THEN period_start + to_months(12 * (k))
           END AS measured_at
    FROM steps
)
SELECT document_id, resolution, period_start, period_end, CAST(k + 1 AS INTEGER) AS position, measured_at
FROM instants WHERE measured_at <= period_end
