-- Landed document headers whose typed fields do not parse.
WITH docs AS (
    SELECT DISTINCT * FROM market_documents WHERE GL_MarketDocument IS NOT NULL
),
typed AS (
    SELECT docs.*, GL_MarketDocument.revisionNumber AS rev_text, TRY_CAST(GL_MarketDocument.revisionNumber AS INTEGER) AS rev,
           GL_MarketDocument.createdDateTime AS c_text, COALESCE(TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument.createdDateTime, '%Y-%m-%dT%H:%M:%SZ')) AS c,
           GL_MarketDocument['time_Period.timeInterval']['start'] AS s_text, COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['start'], '%Y-%m-%dT%H:%M:%SZ')) AS s,
           GL_MarketDocument['time_Period.timeInterval']['end'] AS e_text, COALESCE(TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%MZ'), TRY_STRPTIME(GL_MarketDocument['time_Period.timeInterval']['end'], '%Y-%m-%dT%H:%M:%SZ')) AS e
    FROM docs
)
SELECT object_name, landed_at, GL_MarketDocument['@xmlns'] AS xmlns, GL_MarketDocument.mRID AS mRID, rev AS revisionNumber, GL_MarketDocument.type AS type,
       GL_MarketDocument['process.processType'] AS process_processType,
       GL_MarketDocument['sender_MarketParticipant.mRID']['#text'] AS sender_MarketParticipant_mRID_text,
       GL_MarketDocument['sender_MarketParticipant.mRID']['@codingScheme'] AS sender_MarketParticipant_mRID_codingScheme,
       GL_MarketDocument['sender_MarketParticipant.marketRole.type'] AS sender_MarketParticipant_marketRole_type,
       GL_MarketDocument['receiver_MarketParticipant.mRID']['#text'] AS receiver_MarketParticipant_mRID_text,
       GL_MarketDocument['receiver_MarketParticipant.mRID']['@codingScheme'] AS receiver_MarketParticipant_mRID_codingScheme,
       GL_MarketDocument['receiver_MarketParticipant.marketRole.type'] AS receiver_MarketParticipant_marketRole_type,
       c AS createdDateTime, s AS time_Period_timeInterval_start, e AS time_Period_timeInterval_end,
       CAST(COALESCE(len(GL_MarketDocument.TimeSeries), 0) AS INTEGER) AS n_series, FALSE AS header_ok
FROM typed
WHERE (rev_text IS NOT NULL AND rev IS NULL) OR (c_text IS NOT NULL AND c IS NULL)
   OR (s_text IS NOT NULL AND s IS NULL) OR (e_text IS NOT NULL AND e IS NULL)
