-- Known instruments whose last calibration lies more than 365 days before 2026-01-08.
SELECT i.id::VARCHAR AS instrument_id, any_value(id_cliente)::VARCHAR AS customer_id, max(moment) AS last_calibrated_at,
       (DATE '2026-01-08' - max(moment)::DATE)::INTEGER AS days_since
FROM (SELECT DISTINCT ON (id) id, id_cliente FROM instrumentos_clientes ORDER BY id, _ingested_at DESC) AS i
JOIN (SELECT DISTINCT ON (id) id, id_instrumento_cliente, try_cast(fecha_calibracion AS TIMESTAMP) AS moment FROM ordenes ORDER BY id, _ingested_at DESC) AS o ON i.id = id_instrumento_cliente
GROUP BY i.id
HAVING max(moment) < DATE '2026-01-08' - 365
