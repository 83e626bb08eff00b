WITH routings AS (
    SELECT nullif(regexp_replace(productionRoutingId, '^\s+|\s+$', '', 'g'), '') AS productionRoutingId,
        arg_max(routingVersion, ingest_seq) FILTER (WHERE routingVersion IS NOT NULL) AS version,
        arg_max(siteId, ingest_seq) FILTER (WHERE siteId IS NOT NULL) AS siteId
    FROM routing_segment WHERE nullif(regexp_replace(productionRoutingId, '^\s+|\s+$', '', 'g'), '') IS NOT NULL GROUP BY 1
)
SELECT * FROM routings
