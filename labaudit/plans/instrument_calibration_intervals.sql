-- Each calibration of an instrument beside the one before it; order ids settle equal times.
SELECT id_instrumento_cliente::VARCHAR AS instrument_id, id::VARCHAR AS order_id, moment AS calibrated_at,
       lag(moment) OVER history AS previous_calibrated_at, epoch(moment - lag(moment) OVER history) / 86400 AS days_since_previous
FROM (SELECT DISTINCT ON (id) id, id_instrumento_cliente, try_cast(fecha_calibracion AS TIMESTAMP) AS moment FROM ordenes ORDER BY id, _ingested_at DESC)
WHERE moment IS NOT NULL AND id_instrumento_cliente IS NOT NULL
WINDOW history AS (PARTITION BY id_instrumento_cliente ORDER BY moment, id)
