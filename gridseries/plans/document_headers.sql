-- Typed, flat header of every distinct landed document.
WITH docs AS (
    SELECT DISTINCT * FROM market_documents WHERE GL_MarketDocument IS NOT NULL
)
SELECT object_name, landed_at, GL_MarketDocument['@xmlns'] AS xmlns, GL_MarketDocument.mRID AS mRID,
       TRY_CAST(GL_MarketDocument.revisionNumber AS INTEGER) AS revisionNumber, GL_MarketDocument.type AS type,
       GL_MarketDocument['process.processType'] AS process_processType,
       GL_MarketDocument['sender_MarketParticipant.mRID']['#text'] AS sender_MarketParticipant_mRID_text,
       GL_MarketDocument['sender_MarketParticipant.mRID']['@codingScheme'] AS sender_MarketParticipant_mRID_codingScheme,
       GL_MarketDocument['sender_MarketParticipant.marketRole.type'] AS sender_MarketParticipant_marketRole_type,
       GL_MarketDocument['receiver_MarketParticipant.mRID']['#text'] AS receiver_MarketParticipant_mRID_text,
       GL_MarketDocument['receiver_MarketParticipant.mRID']['@codingScheme'] AS receiver_MarketParticipant_mRID_codingScheme,
       GL_MarketDocument['receiver_MarketParticipant.marketRole.type'] AS receiver_MarketParticipant_marketRole_type,
       COALESCE(TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%M:%SZ')) AS createdDateTime,
       COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%M:%SZ')) AS time_Period_timeInterval_start,
       COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%M:%SZ')) AS time_Period_timeInterval_end,
       CAST(COALESCE(len(GL_MarketDocument.TimeSeries), 0) AS INTEGER) AS n_series
FROM docs
