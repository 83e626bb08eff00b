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
),
events AS (
    SELECT eventId, arg_min(eventType, ingest_seq) AS eventType, arg_min(instant, ingest_seq) AS occurredAt,
        arg_min(threadId, ingest_seq) AS threadId
    FROM accepted GROUP BY eventId
),
threads AS (SELECT DISTINCT eventId, threadId FROM accepted),
type_rows AS (
    SELECT regexp_replace(eventType, '^\s+|\s+$', '', 'g') AS name, eventType_zh_tw AS label_zh_tw, description, ingest_seq
    FROM event_type WHERE eventType IS NOT NULL AND eventType <> ''
),
types AS (
    SELECT name,
        arg_max(label_zh_tw, ingest_seq) FILTER (WHERE label_zh_tw IS NOT NULL) AS label_zh_tw,
        arg_max(description, ingest_seq) FILTER (WHERE description IS NOT NULL) AS description
    FROM type_rows WHERE name <> '' GROUP BY name
),
trigger_rows AS (
    SELECT regexp_replace(fromType, '^\s+|\s+$', '', 'g') AS fromType, regexp_replace(toType, '^\s+|\s+$', '', 'g') AS toType, coalesce(guard, '') AS guard,
        coalesce(guard_zh, '') AS guard_zh, coalesce(notes, '') AS notes, ingest_seq
    FROM event_trigger WHERE fromType IS NOT NULL AND toType IS NOT NULL
),
triggers AS (
    SELECT fromType, toType, arg_max(guard, ingest_seq) AS guard, arg_max(guard_zh, ingest_seq) AS guard_zh,
        arg_max(notes, ingest_seq) AS notes
    FROM trigger_rows
    WHERE fromType IN (SELECT name FROM types) AND toType IN (SELECT name FROM types)
    GROUP BY fromType, toType
),
members AS (
    SELECT t.threadId, t.eventId, e.eventType, e.occurredAt FROM threads t JOIN events e USING (eventId)
),
chain AS (
    SELECT threadId, eventId, eventType, occurredAt,
        row_number() OVER w AS position,
        lead(eventId) OVER w AS nextEventId,
        lead(eventType) OVER w AS nextType,
        lead(occurredAt) OVER w AS nextOccurredAt
    FROM members
    WINDOW w AS (PARTITION BY threadId ORDER BY occurredAt, eventId)
),
next_edges AS (
    SELECT DISTINCT eventId AS fromEventId, nextEventId AS toEventId, eventType AS fromType, nextType AS toType,
        occurredAt AS fromOccurredAt, nextOccurredAt AS toOccurredAt
    FROM chain WHERE nextEventId IS NOT NULL
),
classified AS (
    SELECT n.*, CASE WHEN EXISTS (SELECT 1 FROM triggers g WHERE g.fromType = n.fromType AND g.toType = n.toType)
        THEN 'triggers' ELSE 'unspecified' END AS cause
    FROM next_edges n
)
SELECT DISTINCT fromEventId, toEventId FROM next_edges
