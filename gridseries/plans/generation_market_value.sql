-- Generation energy priced at the day-ahead price of its slot, per area and day.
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
),
current_gen AS (
    SELECT * FROM (
        SELECT long.*, DENSE_RANK() OVER (
            PARTITION BY area, header_start, header_end
            ORDER BY revision DESC NULLS LAST, created_at DESC NULLS LAST, document_id DESC NULLS LAST) AS rk
        FROM long WHERE doc_type = 'A75'
    ) WHERE rk = 1
),
pdocs AS (
    SELECT ROW_NUMBER() OVER () AS doc_row, *
    FROM (SELECT DISTINCT * FROM price_documents WHERE Publication_MarketDocument IS NOT NULL)
),
phdr AS (
    SELECT doc_row, Publication_MarketDocument.mRID AS document_id,
           TRY_CAST(Publication_MarketDocument.revisionNumber AS INTEGER) AS revision,
           COALESCE(TRY_STRPTIME(Publication_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(Publication_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%M:%SZ')) AS created_at,
           Publication_MarketDocument.TimeSeries AS ts
    FROM pdocs
),
pser AS (
    SELECT phdr.* EXCLUDE (ts), UNNEST(ts) AS s, generate_subscripts(ts, 1) AS series_pos FROM phdr
),
sinfo AS (
    SELECT doc_row, series_pos, document_id, revision, created_at,
           s['in_Domain.mRID']['#text'] AS area, s['currency_Unit.name'] AS currency,
           s['price_Measure_Unit.name'] AS unit, s.curveType AS curve, s.Period.resolution AS resolution,
           COALESCE(TRY_STRPTIME(s.Period.timeInterval['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(s.Period.timeInterval['start'], '%Y-%m-%dT%H:%M:%SZ')) AS ps, COALESCE(TRY_STRPTIME(s.Period.timeInterval['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(s.Period.timeInterval['end'], '%Y-%m-%dT%H:%M:%SZ')) AS pe,
           s.Period.Point AS points
    FROM pser WHERE s.Period.resolution IN ('PT15M', 'PT30M', 'PT60M', 'P1D', 'P7D', 'P1M', 'P1Y')
),
ppts AS (
    SELECT sinfo.* EXCLUDE (points), UNNEST(points) AS p, generate_subscripts(points, 1) AS idx FROM sinfo
),
pvalid AS (
    SELECT * FROM (
        SELECT x.*, ROW_NUMBER() OVER (PARTITION BY doc_row, series_pos, position ORDER BY idx) AS rn FROM (
            SELECT ppts.* EXCLUDE (p),
                   CASE WHEN regexp_full_match(p.position, '[0-9]+') THEN TRY_CAST(p.position AS INTEGER) END AS position,
                   CASE WHEN regexp_full_match(p['price.amount'], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        THEN TRY_CAST(p['price.amount'] AS DOUBLE) END AS price
            FROM ppts
        ) x
    ) WHERE rn = 1 AND position >= 1 AND price IS NOT NULL
),
ptimed AS (
    SELECT pvalid.*, CASE resolution
               WHEN 'PT15M' THEN ps + (position - 1) * INTERVAL 15 MINUTE
               WHEN 'PT30M' THEN ps + (position - 1) * INTERVAL 30 MINUTE
               WHEN 'PT60M' THEN ps + (position - 1) * INTERVAL 60 MINUTE
               WHEN 'P1D' THEN ps + (position - 1) * INTERVAL 1 DAY
               WHEN 'P7D' THEN ps + (position - 1) * INTERVAL 7 DAY
               WHEN 'P1M' THEN ps + to_months(position - 1)
               WHEN 'P1Y' THEN ps + to_months(12 * (position - 1))
           END AS measured_at FROM pvalid
),
pgiven AS (
    SELECT * FROM ptimed WHERE measured_at < pe
),
plain AS (
    SELECT area, measured_at, price, currency, unit, document_id, revision, created_at, resolution, FALSE AS filled
    FROM pgiven WHERE curve IS DISTINCT FROM 'A03'
),
slots AS (
    SELECT sinfo.* EXCLUDE (points), UNNEST(range(0, CAST(CASE resolution
        WHEN 'P1M' THEN date_diff('month', ps, pe) + 1
        WHEN 'P1Y' THEN date_diff('year', ps, pe) + 1
        ELSE ceil(epoch(pe - ps) / (CASE resolution WHEN 'PT15M' THEN 900 WHEN 'PT30M' THEN 1800
             WHEN 'PT60M' THEN 3600 WHEN 'P1D' THEN 86400 ELSE 604800 END)) END AS BIGINT))) AS k
    FROM sinfo WHERE curve = 'A03' AND ps < pe
),
slot_times AS (
    SELECT slots.*, CAST(k + 1 AS INTEGER) AS position, CASE resolution
               WHEN 'PT15M' THEN ps + (k) * INTERVAL 15 MINUTE
               WHEN 'PT30M' THEN ps + (k) * INTERVAL 30 MINUTE
               WHEN 'PT60M' THEN ps + (k) * INTERVAL 60 MINUTE
               WHEN 'P1D' THEN ps + (k) * INTERVAL 1 DAY
               WHEN 'P7D' THEN ps + (k) * INTERVAL 7 DAY
               WHEN 'P1M' THEN ps + to_months(k)
               WHEN 'P1Y' THEN ps + to_months(12 * (k))
           END AS measured_at FROM slots
),
filled AS (
    SELECT t.area, t.measured_at, t.currency, t.unit, t.document_id, t.revision, t.created_at, t.resolution,
           last_value(g.price IGNORE NULLS) OVER (PARTITION BY t.doc_row, t.series_pos ORDER BY t.position
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
           g.price IS NULL AS filled
    FROM slot_times t LEFT JOIN pgiven g
      ON g.doc_row = t.doc_row AND g.series_pos = t.series_pos AND g.position = t.position
    WHERE t.measured_at < t.pe
),
candidates AS (
    SELECT area, measured_at, price, currency, unit, document_id, revision, created_at, resolution, filled FROM plain
    UNION ALL
    SELECT area, measured_at, price, currency, unit, document_id, revision, created_at, resolution, filled
    FROM filled WHERE price IS NOT NULL
),
prices AS (
    SELECT * FROM (
        SELECT candidates.*, ROW_NUMBER() OVER (PARTITION BY area, measured_at
            ORDER BY revision DESC NULLS LAST, created_at DESC NULLS LAST, document_id DESC NULLS LAST) AS rn
        FROM candidates
    ) WHERE rn = 1
),
energy AS (
    SELECT area, measured_at, SUM(quantity * hours) AS e FROM current_gen
    WHERE direction = 'Actual Aggregated' GROUP BY area, measured_at
),
price_slots AS (
    SELECT area, measured_at AS ps, CASE resolution
               WHEN 'PT15M' THEN measured_at + (1) * INTERVAL 15 MINUTE
               WHEN 'PT30M' THEN measured_at + (1) * INTERVAL 30 MINUTE
               WHEN 'PT60M' THEN measured_at + (1) * INTERVAL 60 MINUTE
               WHEN 'P1D' THEN measured_at + (1) * INTERVAL 1 DAY
               WHEN 'P7D' THEN measured_at + (1) * INTERVAL 7 DAY
               WHEN 'P1M' THEN measured_at + to_months(1)
               WHEN 'P1Y' THEN measured_at + to_months(12 * (1))
           END AS pe, price FROM prices
),
matched AS (
    SELECT e.area, e.measured_at, MAX(e.e) AS e, arg_max(p.price, p.ps) AS price
    FROM energy e LEFT JOIN price_slots p ON p.area = e.area AND p.ps <= e.measured_at AND e.measured_at < p.pe
    GROUP BY e.area, e.measured_at
)
SELECT area, CAST(measured_at AS DATE) AS day, SUM(e) AS energy_mwh,
       COALESCE(SUM(e) FILTER (WHERE price IS NOT NULL), 0) AS priced_mwh,
       COALESCE(SUM(e * price), 0) AS value_eur
FROM matched GROUP BY area, CAST(measured_at AS DATE)
