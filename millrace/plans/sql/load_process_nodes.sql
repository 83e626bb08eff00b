SELECT nullif(regexp_replace(processId, '^\s+|\s+$', '', 'g'), '') AS processId, nullif(processName, '') AS name FROM processes
WHERE nullif(regexp_replace(processId, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
