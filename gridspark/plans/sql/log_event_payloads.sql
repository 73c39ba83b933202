-- Typed fields of dispatch and reply payloads; parsed is false for unreadable payloads.
WITH ev AS (SELECT DISTINCT * FROM log_events WHERE event IN ('dispatch', 'reply')),
j AS (SELECT event_id, event, CASE WHEN json_valid(data) THEN data::JSON END AS doc FROM ev),
o AS (SELECT *, coalesce(json_type(doc) = 'OBJECT', FALSE) AS parsed FROM j)
SELECT event_id, event, parsed,
       CASE WHEN parsed AND event = 'dispatch' AND json_type(doc, '$.mode') = 'VARCHAR' THEN doc ->> '$.mode' END AS mode,
       CASE WHEN parsed AND event = 'dispatch' AND json_type(doc, '$.powmin') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '$.powmin' AS BIGINT) END AS powmin,
       CASE WHEN parsed AND event = 'dispatch' AND json_type(doc, '$.powmax') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '$.powmax' AS BIGINT) END AS powmax,
       CASE WHEN parsed AND event = 'reply' AND json_type(doc, '$.bytes') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '$.bytes' AS BIGINT) END AS bytes,
       CASE WHEN parsed AND event = 'reply' AND json_type(doc, '$.ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(doc ->> '$.ms' AS DOUBLE) END AS ms
FROM o
