WITH segment_rows AS (
    SELECT nullif(regexp_replace(productSegmentId, '^\s+|\s+$', '', 'g'), '') AS segmentId, ingest_seq, sequence, segmentName,
        CASE WHEN regexp_full_match(regexp_replace(sequence, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN try_cast(trunc(try_cast(regexp_replace(sequence, '^\s+|\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT) END AS seqValue
    FROM routing_segment
),
segments AS (
    SELECT segmentId,
        arg_max_null(seqValue, ingest_seq) FILTER (WHERE sequence IS NOT NULL AND sequence <> '') AS sequence,
        arg_max(segmentName, ingest_seq) FILTER (WHERE segmentName IS NOT NULL) AS name
    FROM segment_rows WHERE segmentId IS NOT NULL GROUP BY segmentId
)
SELECT segmentId, sequence, name FROM segments
