-- Ids missing from the newest load of each snapshot table.
WITH d AS (
    SELECT 'marcas' AS "table", id, max(_ingested_at) AS last_seen
        FROM marcas
        GROUP BY id
        HAVING max(_ingested_at) < (SELECT max(_ingested_at) FROM marcas)
    UNION ALL
    SELECT 'modelos' AS "table", id, max(_ingested_at) AS last_seen
        FROM modelos
        GROUP BY id
        HAVING max(_ingested_at) < (SELECT max(_ingested_at) FROM modelos)
    UNION ALL
    SELECT 'instrumentos_clientes' AS "table", id, max(_ingested_at) AS last_seen
        FROM instrumentos_clientes
        GROUP BY id
        HAVING max(_ingested_at) < (SELECT max(_ingested_at) FROM instrumentos_clientes)
    UNION ALL
    SELECT 'ordenes' AS "table", id, max(_ingested_at) AS last_seen
        FROM ordenes
        GROUP BY id
        HAVING max(_ingested_at) < (SELECT max(_ingested_at) FROM ordenes)
    UNION ALL
    SELECT 'cambios_estados_ordenes' AS "table", id, max(_ingested_at) AS last_seen
        FROM cambios_estados_ordenes
        GROUP BY id
        HAVING max(_ingested_at) < (SELECT max(_ingested_at) FROM cambios_estados_ordenes)
)
SELECT * FROM d
