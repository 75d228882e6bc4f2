-- Age of the newest order and state-change loads at 2026-01-10.
WITH m AS (
    SELECT 'ordenes' AS "table", max(_ingested_at) AS max_loaded_at FROM ordenes
    UNION ALL
    SELECT 'cambios_estados_ordenes', max(_ingested_at) FROM cambios_estados_ordenes
),
a AS (
    SELECT *, date_diff('second', max_loaded_at, TIMESTAMP '2026-01-10 00:00:00') / 3600.0::DOUBLE AS age_hours
    FROM m
)
SELECT "table", max_loaded_at, age_hours,
       CASE WHEN age_hours <= 48 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS status
FROM a
