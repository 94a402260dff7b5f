-- Null or unknown resource codes in the series of distinct landed documents, with counts. Load has none.
WITH codes(code, name) AS (
    VALUES ('A03', 'Mixed'), ('A04', 'Generation'), ('A05', 'Load'), ('B01', 'Biomass'),
           ('B02', 'Fossil Brown coal/Lignite'), ('B03', 'Fossil Coal-derived gas'), ('B04', 'Fossil Gas'),
           ('B05', 'Fossil Hard coal'), ('B06', 'Fossil Oil'), ('B07', 'Fossil Oil shale'), ('B08', 'Fossil Peat'),
           ('B09', 'Geothermal'), ('B10', 'Hydro Pumped Storage'), ('B11', 'Hydro Run-of-river and poundage'),
           ('B12', 'Hydro Water Reservoir'), ('B13', 'Marine'), ('B14', 'Nuclear'), ('B15', 'Other renewable'),
           ('B16', 'Solar'), ('B17', 'Waste'), ('B18', 'Wind Offshore'), ('B19', 'Wind Onshore'), ('B20', 'Other'),
           ('B21', 'AC Link'), ('B22', 'DC Link'), ('B23', 'Substation'), ('B24', 'Transformer')
)
SELECT s.MktPSRType.psrType AS code, COUNT(*) AS series
FROM (SELECT UNNEST(GL_MarketDocument.TimeSeries) AS s
      FROM (SELECT DISTINCT * FROM market_documents) WHERE GL_MarketDocument.type IS DISTINCT FROM 'A65')
WHERE s.MktPSRType.psrType IS NULL OR s.MktPSRType.psrType NOT IN (SELECT code FROM codes)
GROUP BY s.MktPSRType.psrType
