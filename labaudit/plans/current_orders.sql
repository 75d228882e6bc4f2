-- Newest snapshot row per work order, typed, priority decoded, on-site flag.
SELECT CAST(id AS VARCHAR) AS order_id,
       CAST(id_instrumento_cliente AS VARCHAR) AS instrument_id,
       CAST(remito_in AS VARCHAR) AS entry_note_id,
       CAST(remito_out AS VARCHAR) AS delivery_note_id,
       CAST(id_ultimo_estado AS VARCHAR) AS last_state_id,
       CASE prioridad WHEN 1 THEN 'High' WHEN 2 THEN 'Urgent' ELSE 'Normal' END AS priority_level,
       coalesce(lower(trim(calibracion_in_situ)) = 'si', false) AS is_onsite_calibration,
       try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       try_strptime(fecha_ingreso, '%Y-%m-%d %H:%M:%S') AS entered_at,
       try_strptime(fecha_calibracion, '%Y-%m-%d %H:%M:%S') AS calibrated_at,
       try_strptime(fecha_aprobado, '%Y-%m-%d %H:%M:%S') AS approved_at,
       try_strptime(fecha_certificado, '%Y-%m-%d %H:%M:%S') AS certified_at,
       try_strptime(fecha_entrega, '%Y-%m-%d %H:%M:%S') AS delivered_at,
       fechapactada AS promised_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) AS rn
    FROM ordenes
) AS t
WHERE rn = 1
