-- Versions of each work order across the daily loads.
WITH loads AS (
    SELECT _ingested_at, row_number() OVER (ORDER BY _ingested_at) - 1 AS load_no
    FROM (SELECT DISTINCT _ingested_at FROM ordenes) AS d
),
r AS (
    SELECT DISTINCT o.*, l.load_no
    FROM ordenes AS o JOIN loads AS l ON l._ingested_at = o._ingested_at
),
f AS (
    SELECT *,
           CASE WHEN lag(load_no) OVER w IS NULL OR lag(load_no) OVER w <> load_no - 1
                     OR lag(id_instrumento_cliente) OVER w IS DISTINCT FROM id_instrumento_cliente OR lag(remito_in) OVER w IS DISTINCT FROM remito_in OR lag(remito_out) OVER w IS DISTINCT FROM remito_out OR lag(id_ultimo_estado) OVER w IS DISTINCT FROM id_ultimo_estado OR lag(prioridad) OVER w IS DISTINCT FROM prioridad OR lag(calibracion_in_situ) OVER w IS DISTINCT FROM calibracion_in_situ OR lag(created_at) OVER w IS DISTINCT FROM created_at OR lag(fecha_ingreso) OVER w IS DISTINCT FROM fecha_ingreso OR lag(fecha_calibracion) OVER w IS DISTINCT FROM fecha_calibracion OR lag(fecha_aprobado) OVER w IS DISTINCT FROM fecha_aprobado OR lag(fecha_certificado) OVER w IS DISTINCT FROM fecha_certificado OR lag(fecha_entrega) OVER w IS DISTINCT FROM fecha_entrega OR lag(fechapactada) OVER w IS DISTINCT FROM fechapactada THEN 1 ELSE 0 END AS is_new
    FROM r
    WINDOW w AS (PARTITION BY id ORDER BY load_no)
),
v AS (
    SELECT *, sum(is_new) OVER (PARTITION BY id ORDER BY load_no ROWS UNBOUNDED PRECEDING) AS ver
    FROM f
),
runs AS (
    SELECT id, ver, min(_ingested_at) AS valid_from, max(load_no) AS last_no, any_value(id_instrumento_cliente) AS id_instrumento_cliente, any_value(remito_in) AS remito_in, any_value(remito_out) AS remito_out, any_value(id_ultimo_estado) AS id_ultimo_estado, any_value(prioridad) AS prioridad, any_value(calibracion_in_situ) AS calibracion_in_situ, any_value(created_at) AS created_at, any_value(fecha_ingreso) AS fecha_ingreso, any_value(fecha_calibracion) AS fecha_calibracion, any_value(fecha_aprobado) AS fecha_aprobado, any_value(fecha_certificado) AS fecha_certificado, any_value(fecha_entrega) AS fecha_entrega, any_value(fechapactada) AS fechapactada
    FROM v
    GROUP BY id, ver
)
SELECT runs.id, runs.valid_from, nx._ingested_at AS valid_to, nx._ingested_at IS NULL AS is_current,
       runs.id_instrumento_cliente, runs.remito_in, runs.remito_out, runs.id_ultimo_estado, runs.prioridad, runs.calibracion_in_situ, runs.created_at, runs.fecha_ingreso, runs.fecha_calibracion, runs.fecha_aprobado, runs.fecha_certificado, runs.fecha_entrega, runs.fechapactada
FROM runs
LEFT JOIN loads AS nx ON nx.load_no = runs.last_no + 1
