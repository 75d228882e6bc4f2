-- Orders that no current row of the state log names, as when they were entered outside the workflow.
SELECT id::VARCHAR AS order_id, id_ultimo_estado::VARCHAR AS last_state_id, try_cast(created_at AS TIMESTAMP) AS created_at
FROM (SELECT DISTINCT ON (id) id, id_ultimo_estado, created_at FROM ordenes ORDER BY id, _ingested_at DESC)
ANTI JOIN (SELECT DISTINCT ON (id) id AS change_id, id_orden FROM cambios_estados_ordenes ORDER BY id, _ingested_at DESC) ON id_orden = id
