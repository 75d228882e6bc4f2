-- Orders delivered on a later day than promised.
SELECT id::VARCHAR AS order_id, due AS promised_date, moment AS delivered_at, (moment::DATE - due)::INTEGER AS days_late
FROM (SELECT DISTINCT ON (id) id, prioridad, fechapactada AS due, try_cast(fecha_entrega AS TIMESTAMP) AS moment FROM ordenes ORDER BY id, _ingested_at DESC)
WHERE moment::DATE > due
