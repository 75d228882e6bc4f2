-- Newest snapshot row per state change, typed, with notification flags.
SELECT CAST(id AS VARCHAR) AS state_change_id,
       CAST(id_orden AS VARCHAR) AS order_id,
       CAST(id_estado AS VARCHAR) AS state_id,
       CAST(id_usuario AS VARCHAR) AS user_id,
       try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS changed_at,
       motivo AS change_reason,
       notificado = 1 AS is_pickup_notified,
       notificado_cc = 1 AS is_certificate_notified
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) AS rn
    FROM cambios_estados_ordenes
) AS t
WHERE rn = 1
