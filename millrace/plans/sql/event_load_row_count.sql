WITH stripped AS (
    SELECT ingest_seq, load_batch,
        regexp_replace(eventId, '^\s+|\s+$', '', 'g') AS eventId, regexp_replace(eventType, '^\s+|\s+$', '', 'g') AS eventType, regexp_replace(occurredAt, '^\s+|\s+$', '', 'g') AS occurredAtText,
        regexp_replace(threadId, '^\s+|\s+$', '', 'g') AS threadId, regexp_replace(workOrderId, '^\s+|\s+$', '', 'g') AS workOrderId, regexp_replace(productSegmentId, '^\s+|\s+$', '', 'g') AS productSegmentId,
        regexp_replace(agentId, '^\s+|\s+$', '', 'g') AS agentId, regexp_replace(agentRole, '^\s+|\s+$', '', 'g') AS agentRole, regexp_replace(sourceSystem, '^\s+|\s+$', '', 'g') AS sourceSystem,
        regexp_replace(docId, '^\s+|\s+$', '', 'g') AS docId, attrs
    FROM event_log
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(occurredAtText, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(occurredAtText, '(Z|[+-]\d{2}:\d{2})$') THEN occurredAtText ELSE occurredAtText || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS instant FROM stripped
),
accepted AS (
    SELECT * FROM parsed
    WHERE coalesce(eventId, '') <> '' AND coalesce(eventType, '') <> '' AND coalesce(threadId, '') <> ''
      AND instant IS NOT NULL
)
SELECT count(*) AS acceptedRows FROM accepted
