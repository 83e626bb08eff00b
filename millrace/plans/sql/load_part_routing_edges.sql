WITH parts AS (
    SELECT DISTINCT trim(PartNo, ' ') AS partId, nullif(trim(PartName, ' '), '') AS partName,
        CASE WHEN trim(PartType, ' ') = '' THEN NULL
             WHEN upper(trim(PartType, ' ')) = 'P' THEN 'Buy'
             WHEN upper(trim(PartType, ' ')) = 'M' THEN 'Make'
             WHEN upper(trim(PartType, ' ')) = 'S' THEN 'OutSource'
             WHEN upper(trim(PartType, ' ')) = 'X' THEN 'Virtual'
             ELSE trim(PartType, ' ') END AS partType,
        nullif(trim(PartSpec, ' '), '') AS partSpec,
        coalesce(nullif(trim(ProduceUnit, ' '), ''), 'EA') AS uom
    FROM material WHERE PartNo IS NOT NULL
),
part_keys AS (SELECT DISTINCT nullif(regexp_replace(partId, '^\s+|\s+$', '', 'g'), '') AS id FROM parts WHERE nullif(regexp_replace(partId, '^\s+|\s+$', '', 'g'), '') IS NOT NULL),
routings AS (
    SELECT nullif(regexp_replace(productionRoutingId, '^\s+|\s+$', '', 'g'), '') AS productionRoutingId,
        arg_max(routingVersion, ingest_seq) FILTER (WHERE routingVersion IS NOT NULL) AS version,
        arg_max(siteId, ingest_seq) FILTER (WHERE siteId IS NOT NULL) AS siteId
    FROM routing_segment WHERE nullif(regexp_replace(productionRoutingId, '^\s+|\s+$', '', 'g'), '') IS NOT NULL GROUP BY 1
),
routing_keys AS (SELECT productionRoutingId AS id FROM routings),
e AS (
    SELECT DISTINCT 'HAS_PRODUCTION_ROUTING' AS edgeType, s AS srcId, d AS dstId FROM (
        SELECT nullif(regexp_replace(partId, '^\s+|\s+$', '', 'g'), '') AS s, nullif(regexp_replace(productionRoutingId, '^\s+|\s+$', '', 'g'), '') AS d FROM routing_segment
    ) WHERE s IN (SELECT id FROM part_keys) AND d IN (SELECT id FROM routing_keys)
)
SELECT srcId AS partId, dstId AS productionRoutingId FROM e
