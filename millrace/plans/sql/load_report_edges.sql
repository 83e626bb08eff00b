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
seg_keys AS (
    SELECT segmentId AS id FROM segments
    UNION SELECT productSegmentId FROM accepted WHERE coalesce(productSegmentId, '') <> ''
),
key_only AS (
    SELECT DISTINCT 'ProductionKanban' AS label, nullif(regexp_replace(productionKanbanId, '^\s+|\s+$', '', 'g'), '') AS nodeId FROM production_kanban
    UNION SELECT DISTINCT 'Operator', nullif(regexp_replace(operatorId, '^\s+|\s+$', '', 'g'), '') FROM production_report
    UNION SELECT DISTINCT 'OperationsSchedule', nullif(regexp_replace(operationsScheduleId, '^\s+|\s+$', '', 'g'), '') FROM production_kanban
),
kanban_keys AS (SELECT nodeId AS id FROM key_only WHERE label = 'ProductionKanban' AND nodeId IS NOT NULL),
operator_keys AS (SELECT nodeId AS id FROM key_only WHERE label = 'Operator' AND nodeId IS NOT NULL),
report_rows AS (
    SELECT nullif(regexp_replace(productionReportId, '^\s+|\s+$', '', 'g'), '') AS productionReportId, ingest_seq, quantityCompleted,
        CASE WHEN regexp_full_match(regexp_replace(quantityCompleted, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN try_cast(regexp_replace(quantityCompleted, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS qtyValue,
        CASE WHEN regexp_full_match(regexp_replace(actualEndTime, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(regexp_replace(actualEndTime, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$') THEN regexp_replace(actualEndTime, '^\s+|\s+$', '', 'g') ELSE regexp_replace(actualEndTime, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS reportTime
    FROM production_report
),
reports AS (
    SELECT productionReportId,
        arg_max_null(qtyValue, ingest_seq) FILTER (WHERE quantityCompleted IS NOT NULL AND quantityCompleted <> '') AS qty,
        arg_max(reportTime, ingest_seq) FILTER (WHERE reportTime IS NOT NULL) AS reportTime
    FROM report_rows WHERE productionReportId IS NOT NULL GROUP BY productionReportId
),
report_keys AS (SELECT productionReportId AS id FROM reports),
e_for_segment AS (
    SELECT DISTINCT 'FOR_PRODUCT_SEGMENT' AS edgeType, s AS srcId, d AS dstId FROM (
        SELECT nullif(regexp_replace(productionReportId, '^\s+|\s+$', '', 'g'), '') AS s, nullif(regexp_replace(productSegmentId, '^\s+|\s+$', '', 'g'), '') AS d FROM production_report
    ) WHERE s IN (SELECT id FROM report_keys) AND d IN (SELECT id FROM seg_keys)
),
e_performed AS (
    SELECT DISTINCT 'PERFORMED_BY' AS edgeType, s AS srcId, d AS dstId FROM (
        SELECT nullif(regexp_replace(productionReportId, '^\s+|\s+$', '', 'g'), '') AS s, nullif(regexp_replace(operatorId, '^\s+|\s+$', '', 'g'), '') AS d FROM production_report
    ) WHERE s IN (SELECT id FROM report_keys) AND d IN (SELECT id FROM operator_keys)
),
e_relates AS (
    SELECT DISTINCT 'RELATES_TO' AS edgeType, s AS srcId, d AS dstId FROM (
        SELECT nullif(regexp_replace(productionReportId, '^\s+|\s+$', '', 'g'), '') AS s, nullif(regexp_replace(productionKanbanId, '^\s+|\s+$', '', 'g'), '') AS d FROM production_report
    ) WHERE s IN (SELECT id FROM report_keys) AND d IN (SELECT id FROM kanban_keys)
)
SELECT * FROM e_for_segment UNION ALL SELECT * FROM e_performed UNION ALL SELECT * FROM e_relates
