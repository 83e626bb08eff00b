WITH type_rows AS (
    SELECT regexp_replace(eventType, '^\s+|\s+$', '', 'g') AS name, eventType_zh_tw AS label_zh_tw, description, ingest_seq
    FROM event_type WHERE eventType IS NOT NULL AND eventType <> ''
),
types AS (
    SELECT name,
        arg_max(label_zh_tw, ingest_seq) FILTER (WHERE label_zh_tw IS NOT NULL) AS label_zh_tw,
        arg_max(description, ingest_seq) FILTER (WHERE description IS NOT NULL) AS description
    FROM type_rows WHERE name <> '' GROUP BY name
)
SELECT name, label_zh_tw, description FROM types
