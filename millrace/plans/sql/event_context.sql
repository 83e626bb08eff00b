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
agents AS (
    SELECT agentId, arg_min_null(agentRole, ingest_seq) AS agentRole FROM accepted
    WHERE coalesce(agentId, '') <> '' GROUP BY agentId
),
receipts AS (
    SELECT DISTINCT eventId,
        CASE WHEN eventType = 'GenerateOutsourcedGoodsReceipt' THEN 'PRODUCES' ELSE 'USES' END AS relation, docId
    FROM accepted
    WHERE coalesce(docId, '') <> '' AND eventType IN ('GenerateOutsourcedGoodsReceipt', 'ReceiveOutsourcedToWarehouse')
)
SELECT e.eventId, ag.agentId, sy.systemName, wo.workOrderId, sg.segmentId, p.docId AS producedReceiptId, u.docId AS usedReceiptId
FROM events e
LEFT JOIN (SELECT DISTINCT eventId, agentId FROM accepted WHERE coalesce(agentId, '') <> '') ag USING (eventId)
LEFT JOIN (SELECT DISTINCT eventId, sourceSystem AS systemName FROM accepted WHERE coalesce(sourceSystem, '') <> '') sy USING (eventId)
LEFT JOIN (SELECT DISTINCT eventId, workOrderId FROM accepted WHERE coalesce(workOrderId, '') <> '') wo USING (eventId)
LEFT JOIN (SELECT DISTINCT eventId, productSegmentId AS segmentId FROM accepted WHERE coalesce(productSegmentId, '') <> '') sg USING (eventId)
LEFT JOIN (SELECT eventId, docId FROM receipts WHERE relation = 'PRODUCES') p USING (eventId)
LEFT JOIN (SELECT eventId, docId FROM receipts WHERE relation = 'USES') u USING (eventId)
