-- Orders with unmapped states, repeated states or no entry.
WITH cur_changes AS (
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
),
ps AS (
    SELECT order_id, state_id, count(*) AS n
    FROM cur_changes
    WHERE order_id IS NOT NULL
    GROUP BY order_id, state_id
), po AS (
    SELECT order_id,
           coalesce(bool_or(state_id = '7'), false) AS has_unmapped_state,
           coalesce(list(state_id ORDER BY CAST(state_id AS BIGINT))
                    FILTER (WHERE n >= 2 AND state_id IS NOT NULL), CAST([] AS VARCHAR[])) AS repeated_states,
           NOT coalesce(bool_or(state_id = '1'), false) AS missing_entered
    FROM ps
    GROUP BY order_id
)
SELECT order_id, has_unmapped_state, repeated_states, missing_entered
FROM po
WHERE has_unmapped_state OR len(repeated_states) > 0 OR missing_entered
