SELECT DISTINCT v AS oid FROM (
    SELECT regexp_replace(oid, '^\s+|\s+$', '', 'g') AS v FROM salesorder
    UNION ALL
    SELECT regexp_replace(OrderOid, '^\s+|\s+$', '', 'g') AS v FROM kanban_produceinstruction
) WHERE v IS NOT NULL AND v <> ''
