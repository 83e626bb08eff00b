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
segment_rows AS (
    SELECT nullif(regexp_replace(productSegmentId, '^\s+|\s+$', '', 'g'), '') AS segmentId, ingest_seq, sequence, segmentName,
        CASE WHEN regexp_full_match(regexp_replace(sequence, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(regexp_replace(sequence, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS seqValue
    FROM routing_segment
),
segments AS (
    SELECT segmentId,
        arg_max_null(seqValue, ingest_seq) FILTER (WHERE sequence IS NOT NULL AND sequence <> '') AS sequence,
        arg_max(segmentName, ingest_seq) FILTER (WHERE segmentName IS NOT NULL) AS name
    FROM segment_rows WHERE segmentId IS NOT NULL GROUP BY segmentId
),
routings AS (
    SELECT nullif(regexp_replace(productionRoutingId, '^\s+|\s+$', '', 'g'), '') AS productionRoutingId,
        arg_max(routingVersion, ingest_seq) FILTER (WHERE routingVersion IS NOT NULL) AS version,
        arg_max(siteId, ingest_seq) FILTER (WHERE siteId IS NOT NULL) AS siteId
    FROM routing_segment WHERE nullif(regexp_replace(productionRoutingId, '^\s+|\s+$', '', 'g'), '') IS NOT NULL GROUP BY 1
),
seg_keys AS (
    SELECT segmentId AS id FROM segments
    UNION SELECT productSegmentId FROM accepted WHERE coalesce(productSegmentId, '') <> ''
),
routing_keys AS (SELECT productionRoutingId AS id FROM routings)
SELECT s AS productionRoutingId, d AS segmentId, arg_min_null(seqValue, ingest_seq) AS sequence FROM (
    SELECT nullif(regexp_replace(productionRoutingId, '^\s+|\s+$', '', 'g'), '') AS s, nullif(regexp_replace(productSegmentId, '^\s+|\s+$', '', 'g'), '') AS d, ingest_seq,
        CASE WHEN regexp_full_match(regexp_replace(sequence, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(regexp_replace(sequence, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS seqValue
    FROM routing_segment
) WHERE s IN (SELECT id FROM routing_keys) AND d IN (SELECT id FROM seg_keys)
GROUP BY s, d
