SELECT nullif(regexp_replace(workCenterId, '^\s+|\s+$', '', 'g'), '') AS workCenterId, nullif(workCenterName, '') AS name,
    CAST(NULL AS VARCHAR) AS department, nullif(region, '') AS region
FROM workcenter WHERE nullif(regexp_replace(workCenterId, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
