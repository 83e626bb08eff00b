WITH type_rows AS (
    SELECT regexp_replace(eventType, '^\s+|\s+$', '', 'g') AS name, eventType_zh_tw AS label_zh_tw, description, ingest_seq
    FROM event_type WHERE eventType IS NOT NULL AND eventType <> ''
),
types AS (
    SELECT name,
        arg_max(label_zh_tw, ingest_seq) FILTER (WHERE label_zh_tw IS NOT NULL) AS label_zh_tw,
        arg_max(description, ingest_seq) FILTER (WHERE description IS NOT NULL) AS description
    FROM type_rows WHERE name <> '' GROUP BY name
),
trigger_rows AS (
    SELECT regexp_replace(fromType, '^\s+|\s+$', '', 'g') AS fromType, regexp_replace(toType, '^\s+|\s+$', '', 'g') AS toType, coalesce(guard, '') AS guard,
        coalesce(guard_zh, '') AS guard_zh, coalesce(notes, '') AS notes, ingest_seq
    FROM event_trigger WHERE fromType IS NOT NULL AND toType IS NOT NULL
),
triggers AS (
    SELECT fromType, toType, arg_max(guard, ingest_seq) AS guard, arg_max(guard_zh, ingest_seq) AS guard_zh,
        arg_max(notes, ingest_seq) AS notes
    FROM trigger_rows
    WHERE fromType IN (SELECT name FROM types) AND toType IN (SELECT name FROM types)
    GROUP BY fromType, toType
)
SELECT fromType, toType, guard, guard_zh, notes FROM triggers
