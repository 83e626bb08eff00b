WITH type_rows AS (
    SELECT regexp_replace(eventType, '^\s+|\s+$', '', 'g') AS name, eventType_zh_tw AS label_zh_tw, description, ingest_seq
    FROM event_type WHERE eventType IS NOT NULL AND eventType <> ''
),
types AS (
    SELECT name,
        arg_max(label_zh_tw, ingest_seq) FILTER (WHERE label_zh_tw IS NOT NULL) AS label_zh_tw,
        arg_max(description, ingest_seq) FILTER (WHERE description IS NOT NULL) AS description
    FROM type_rows WHERE name <> '' GROUP BY name
),
raw AS (
    SELECT DISTINCT ingest_seq, eventId, eventType, occurredAt, threadId, workOrderId, productSegmentId, agentId, docId, attrs
    FROM event_log
)
SELECT DISTINCT ingest_seq, eventId, reason FROM (
    SELECT ingest_seq, eventId, 'missing_eventId' AS reason FROM raw WHERE coalesce(regexp_replace(eventId, '^\s+|\s+$', '', 'g'), '') = ''
    UNION ALL SELECT ingest_seq, eventId, 'missing_eventType' FROM raw WHERE coalesce(regexp_replace(eventType, '^\s+|\s+$', '', 'g'), '') = ''
    UNION ALL SELECT ingest_seq, eventId, 'missing_occurredAt' FROM raw WHERE coalesce(regexp_replace(occurredAt, '^\s+|\s+$', '', 'g'), '') = ''
    UNION ALL SELECT ingest_seq, eventId, 'missing_threadId' FROM raw WHERE coalesce(regexp_replace(threadId, '^\s+|\s+$', '', 'g'), '') = ''
    UNION ALL SELECT ingest_seq, eventId, 'bad_time' FROM raw
        WHERE coalesce(regexp_replace(occurredAt, '^\s+|\s+$', '', 'g'), '') <> '' AND (CASE WHEN regexp_full_match(regexp_replace(occurredAt, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(occurredAt, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(occurredAt, '^\s+|\s+$', '', 'g') ELSE regexp_replace(occurredAt, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) IS NULL
    UNION ALL SELECT ingest_seq, eventId, 'unknown_type' FROM raw
        WHERE coalesce(regexp_replace(eventType, '^\s+|\s+$', '', 'g'), '') <> '' AND regexp_replace(eventType, '^\s+|\s+$', '', 'g') NOT IN (SELECT name FROM types)
    UNION ALL SELECT ingest_seq, eventId, 'padded_key' FROM raw
        WHERE coalesce(eventId <> regexp_replace(eventId, '^\s+|\s+$', '', 'g'), false) OR coalesce(threadId <> regexp_replace(threadId, '^\s+|\s+$', '', 'g'), false) OR coalesce(workOrderId <> regexp_replace(workOrderId, '^\s+|\s+$', '', 'g'), false) OR coalesce(productSegmentId <> regexp_replace(productSegmentId, '^\s+|\s+$', '', 'g'), false) OR coalesce(agentId <> regexp_replace(agentId, '^\s+|\s+$', '', 'g'), false) OR coalesce(docId <> regexp_replace(docId, '^\s+|\s+$', '', 'g'), false)
    UNION ALL SELECT ingest_seq, eventId, 'bad_attrs' FROM raw
        WHERE coalesce(attrs, '') <> ''
          AND NOT (CASE WHEN json_valid(attrs) THEN json_type(attrs) = 'OBJECT' ELSE false END AND NOT regexp_matches(attrs, ',\s*[}\]]'))
)
