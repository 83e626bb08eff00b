WITH report_rows AS (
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
)
SELECT * FROM reports
