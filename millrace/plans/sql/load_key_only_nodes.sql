WITH key_only AS (
    SELECT DISTINCT 'ProductionKanban' AS label, nullif(regexp_replace(productionKanbanId, '^\s+|\s+$', '', 'g'), '') AS nodeId FROM production_kanban
    UNION SELECT DISTINCT 'Operator', nullif(regexp_replace(operatorId, '^\s+|\s+$', '', 'g'), '') FROM production_report
    UNION SELECT DISTINCT 'OperationsSchedule', nullif(regexp_replace(operationsScheduleId, '^\s+|\s+$', '', 'g'), '') FROM production_kanban
)
SELECT label, nodeId FROM key_only WHERE nodeId IS NOT NULL
