-- Per table and load: rows, ids, new, dropped and changed ids.
WITH marcas_loads AS (
    SELECT _ingested_at, row_number() OVER (ORDER BY _ingested_at) - 1 AS load_no
    FROM (SELECT DISTINCT _ingested_at FROM marcas) AS d
),
marcas_rows AS (
    SELECT DISTINCT x.*, l.load_no FROM marcas AS x JOIN marcas_loads AS l ON l._ingested_at = x._ingested_at
),
modelos_loads AS (
    SELECT _ingested_at, row_number() OVER (ORDER BY _ingested_at) - 1 AS load_no
    FROM (SELECT DISTINCT _ingested_at FROM modelos) AS d
),
modelos_rows AS (
    SELECT DISTINCT x.*, l.load_no FROM modelos AS x JOIN modelos_loads AS l ON l._ingested_at = x._ingested_at
),
instrumentos_clientes_loads AS (
    SELECT _ingested_at, row_number() OVER (ORDER BY _ingested_at) - 1 AS load_no
    FROM (SELECT DISTINCT _ingested_at FROM instrumentos_clientes) AS d
),
instrumentos_clientes_rows AS (
    SELECT DISTINCT x.*, l.load_no FROM instrumentos_clientes AS x JOIN instrumentos_clientes_loads AS l ON l._ingested_at = x._ingested_at
),
ordenes_loads AS (
    SELECT _ingested_at, row_number() OVER (ORDER BY _ingested_at) - 1 AS load_no
    FROM (SELECT DISTINCT _ingested_at FROM ordenes) AS d
),
ordenes_rows AS (
    SELECT DISTINCT x.*, l.load_no FROM ordenes AS x JOIN ordenes_loads AS l ON l._ingested_at = x._ingested_at
),
cambios_estados_ordenes_loads AS (
    SELECT _ingested_at, row_number() OVER (ORDER BY _ingested_at) - 1 AS load_no
    FROM (SELECT DISTINCT _ingested_at FROM cambios_estados_ordenes) AS d
),
cambios_estados_ordenes_rows AS (
    SELECT DISTINCT x.*, l.load_no FROM cambios_estados_ordenes AS x JOIN cambios_estados_ordenes_loads AS l ON l._ingested_at = x._ingested_at
),
s AS (
    SELECT 'marcas' AS "table", l._ingested_at AS loaded_at,
               (SELECT count(*) FROM marcas AS x WHERE x._ingested_at = l._ingested_at) AS rows,
               (SELECT count(*) FROM marcas_rows AS c WHERE c.load_no = l.load_no) AS ids,
               (SELECT count(*) FROM marcas_rows AS c WHERE c.load_no = l.load_no
                  AND NOT EXISTS (SELECT 1 FROM marcas_rows AS p WHERE p.id = c.id AND p.load_no = l.load_no - 1)) AS new_ids,
               (SELECT count(*) FROM marcas_rows AS p WHERE l.load_no > 0 AND p.load_no = l.load_no - 1
                  AND NOT EXISTS (SELECT 1 FROM marcas_rows AS c WHERE c.id = p.id AND c.load_no = l.load_no)) AS dropped_ids,
               (SELECT count(*) FROM marcas_rows AS c JOIN marcas_rows AS p ON p.id = c.id AND p.load_no = c.load_no - 1
                  WHERE c.load_no = l.load_no AND (p.nombre IS DISTINCT FROM c.nombre)) AS changed_ids
        FROM marcas_loads AS l
    UNION ALL
    SELECT 'modelos' AS "table", l._ingested_at AS loaded_at,
               (SELECT count(*) FROM modelos AS x WHERE x._ingested_at = l._ingested_at) AS rows,
               (SELECT count(*) FROM modelos_rows AS c WHERE c.load_no = l.load_no) AS ids,
               (SELECT count(*) FROM modelos_rows AS c WHERE c.load_no = l.load_no
                  AND NOT EXISTS (SELECT 1 FROM modelos_rows AS p WHERE p.id = c.id AND p.load_no = l.load_no - 1)) AS new_ids,
               (SELECT count(*) FROM modelos_rows AS p WHERE l.load_no > 0 AND p.load_no = l.load_no - 1
                  AND NOT EXISTS (SELECT 1 FROM modelos_rows AS c WHERE c.id = p.id AND c.load_no = l.load_no)) AS dropped_ids,
               (SELECT count(*) FROM modelos_rows AS c JOIN modelos_rows AS p ON p.id = c.id AND p.load_no = c.load_no - 1
                  WHERE c.load_no = l.load_no AND (p.id_marca IS DISTINCT FROM c.id_marca OR p.id_tipo_instrumento IS DISTINCT FROM c.id_tipo_instrumento OR p.nombre IS DISTINCT FROM c.nombre)) AS changed_ids
        FROM modelos_loads AS l
    UNION ALL
    SELECT 'instrumentos_clientes' AS "table", l._ingested_at AS loaded_at,
               (SELECT count(*) FROM instrumentos_clientes AS x WHERE x._ingested_at = l._ingested_at) AS rows,
               (SELECT count(*) FROM instrumentos_clientes_rows AS c WHERE c.load_no = l.load_no) AS ids,
               (SELECT count(*) FROM instrumentos_clientes_rows AS c WHERE c.load_no = l.load_no
                  AND NOT EXISTS (SELECT 1 FROM instrumentos_clientes_rows AS p WHERE p.id = c.id AND p.load_no = l.load_no - 1)) AS new_ids,
               (SELECT count(*) FROM instrumentos_clientes_rows AS p WHERE l.load_no > 0 AND p.load_no = l.load_no - 1
                  AND NOT EXISTS (SELECT 1 FROM instrumentos_clientes_rows AS c WHERE c.id = p.id AND c.load_no = l.load_no)) AS dropped_ids,
               (SELECT count(*) FROM instrumentos_clientes_rows AS c JOIN instrumentos_clientes_rows AS p ON p.id = c.id AND p.load_no = c.load_no - 1
                  WHERE c.load_no = l.load_no AND (p.id_cliente IS DISTINCT FROM c.id_cliente OR p.id_modelo IS DISTINCT FROM c.id_modelo OR p.nro_serie IS DISTINCT FROM c.nro_serie OR p.id_interno_empresa IS DISTINCT FROM c.id_interno_empresa)) AS changed_ids
        FROM instrumentos_clientes_loads AS l
    UNION ALL
    SELECT 'ordenes' AS "table", l._ingested_at AS loaded_at,
               (SELECT count(*) FROM ordenes AS x WHERE x._ingested_at = l._ingested_at) AS rows,
               (SELECT count(*) FROM ordenes_rows AS c WHERE c.load_no = l.load_no) AS ids,
               (SELECT count(*) FROM ordenes_rows AS c WHERE c.load_no = l.load_no
                  AND NOT EXISTS (SELECT 1 FROM ordenes_rows AS p WHERE p.id = c.id AND p.load_no = l.load_no - 1)) AS new_ids,
               (SELECT count(*) FROM ordenes_rows AS p WHERE l.load_no > 0 AND p.load_no = l.load_no - 1
                  AND NOT EXISTS (SELECT 1 FROM ordenes_rows AS c WHERE c.id = p.id AND c.load_no = l.load_no)) AS dropped_ids,
               (SELECT count(*) FROM ordenes_rows AS c JOIN ordenes_rows AS p ON p.id = c.id AND p.load_no = c.load_no - 1
                  WHERE c.load_no = l.load_no AND (p.id_instrumento_cliente IS DISTINCT FROM c.id_instrumento_cliente OR p.remito_in IS DISTINCT FROM c.remito_in OR p.remito_out IS DISTINCT FROM c.remito_out OR p.id_ultimo_estado IS DISTINCT FROM c.id_ultimo_estado OR p.prioridad IS DISTINCT FROM c.prioridad OR p.calibracion_in_situ IS DISTINCT FROM c.calibracion_in_situ OR p.created_at IS DISTINCT FROM c.created_at OR p.fecha_ingreso IS DISTINCT FROM c.fecha_ingreso OR p.fecha_calibracion IS DISTINCT FROM c.fecha_calibracion OR p.fecha_aprobado IS DISTINCT FROM c.fecha_aprobado OR p.fecha_certificado IS DISTINCT FROM c.fecha_certificado OR p.fecha_entrega IS DISTINCT FROM c.fecha_entrega OR p.fechapactada IS DISTINCT FROM c.fechapactada)) AS changed_ids
        FROM ordenes_loads AS l
    UNION ALL
    SELECT 'cambios_estados_ordenes' AS "table", l._ingested_at AS loaded_at,
               (SELECT count(*) FROM cambios_estados_ordenes AS x WHERE x._ingested_at = l._ingested_at) AS rows,
               (SELECT count(*) FROM cambios_estados_ordenes_rows AS c WHERE c.load_no = l.load_no) AS ids,
               (SELECT count(*) FROM cambios_estados_ordenes_rows AS c WHERE c.load_no = l.load_no
                  AND NOT EXISTS (SELECT 1 FROM cambios_estados_ordenes_rows AS p WHERE p.id = c.id AND p.load_no = l.load_no - 1)) AS new_ids,
               (SELECT count(*) FROM cambios_estados_ordenes_rows AS p WHERE l.load_no > 0 AND p.load_no = l.load_no - 1
                  AND NOT EXISTS (SELECT 1 FROM cambios_estados_ordenes_rows AS c WHERE c.id = p.id AND c.load_no = l.load_no)) AS dropped_ids,
               (SELECT count(*) FROM cambios_estados_ordenes_rows AS c JOIN cambios_estados_ordenes_rows AS p ON p.id = c.id AND p.load_no = c.load_no - 1
                  WHERE c.load_no = l.load_no AND (p.id_orden IS DISTINCT FROM c.id_orden OR p.id_estado IS DISTINCT FROM c.id_estado OR p.id_usuario IS DISTINCT FROM c.id_usuario OR p.created_at IS DISTINCT FROM c.created_at OR p.motivo IS DISTINCT FROM c.motivo OR p.notificado IS DISTINCT FROM c.notificado OR p.notificado_cc IS DISTINCT FROM c.notificado_cc)) AS changed_ids
        FROM cambios_estados_ordenes_loads AS l
)
SELECT * FROM s
