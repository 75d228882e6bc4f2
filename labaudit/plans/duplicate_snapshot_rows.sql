-- Ids loaded more than once within one load.
WITH d AS (
    SELECT 'marcas' AS "table", id, _ingested_at AS loaded_at, count(*) AS copies
        FROM marcas
        GROUP BY id, _ingested_at
        HAVING count(*) >= 2
    UNION ALL
    SELECT 'modelos' AS "table", id, _ingested_at AS loaded_at, count(*) AS copies
        FROM modelos
        GROUP BY id, _ingested_at
        HAVING count(*) >= 2
    UNION ALL
    SELECT 'instrumentos_clientes' AS "table", id, _ingested_at AS loaded_at, count(*) AS copies
        FROM instrumentos_clientes
        GROUP BY id, _ingested_at
        HAVING count(*) >= 2
    UNION ALL
    SELECT 'ordenes' AS "table", id, _ingested_at AS loaded_at, count(*) AS copies
        FROM ordenes
        GROUP BY id, _ingested_at
        HAVING count(*) >= 2
    UNION ALL
    SELECT 'cambios_estados_ordenes' AS "table", id, _ingested_at AS loaded_at, count(*) AS copies
        FROM cambios_estados_ordenes
        GROUP BY id, _ingested_at
        HAVING count(*) >= 2
)
SELECT * FROM d
