-- Orders neither delivered nor canceled (state 6), per state; an unknown state is one of them.
SELECT id_ultimo_estado::VARCHAR AS last_state_id, count(*) AS orders, min(try_cast(created_at AS TIMESTAMP)) AS oldest_created_at
FROM (SELECT DISTINCT ON (id) id, id_ultimo_estado, created_at, fecha_entrega FROM ordenes ORDER BY id, _ingested_at DESC)
WHERE try_cast(fecha_entrega AS TIMESTAMP) IS NULL AND coalesce(id_ultimo_estado, 0) <> 6
GROUP BY id_ultimo_estado
