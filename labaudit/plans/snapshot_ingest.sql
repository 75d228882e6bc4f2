-- Rows each snapshot table appends from its newest source load.
WITH src AS (
    SELECT 'marcas' AS "table", count(*) AS n
        FROM marcas
        WHERE _ingested_at = (SELECT max(_ingested_at) FROM marcas)
    UNION ALL
    SELECT 'modelos' AS "table", count(*) AS n
        FROM modelos
        WHERE _ingested_at = (SELECT max(_ingested_at) FROM modelos)
    UNION ALL
    SELECT 'instrumentos_clientes' AS "table", count(*) AS n
        FROM instrumentos_clientes
        WHERE _ingested_at = (SELECT max(_ingested_at) FROM instrumentos_clientes)
    UNION ALL
    SELECT 'ordenes' AS "table", count(*) AS n
        FROM ordenes
        WHERE _ingested_at = (SELECT max(_ingested_at) FROM ordenes)
    UNION ALL
    SELECT 'cambios_estados_ordenes' AS "table", count(*) AS n
        FROM cambios_estados_ordenes
        WHERE _ingested_at = (SELECT max(_ingested_at) FROM cambios_estados_ordenes)
)
SELECT "table", CASE WHEN n > 0 THEN 'LOADED' ELSE 'SKIPPED' END AS status, n AS rows
FROM src
