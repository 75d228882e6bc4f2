-- The 20 models with the most calibrated orders. Unknown instruments and the laboratory's own (customer 124) share a nameless one.
WITH named AS (
    SELECT i.id, b.nombre AS brand, m.nombre AS model
    FROM (SELECT DISTINCT ON (id) id, id_cliente, id_modelo FROM instrumentos_clientes ORDER BY id, _ingested_at DESC) AS i
    LEFT JOIN (SELECT DISTINCT ON (id) id, id_marca, nombre FROM modelos ORDER BY id, _ingested_at DESC) AS m ON m.id = id_modelo
    LEFT JOIN (SELECT DISTINCT ON (id) id, nombre FROM marcas ORDER BY id, _ingested_at DESC) AS b ON b.id = id_marca
    WHERE id_cliente <> 124
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, brand NULLS LAST, model NULLS LAST))::INTEGER AS rank,
       brand AS instrument_brand, model AS instrument_model, count(*) AS orders
FROM (SELECT DISTINCT ON (id) id, id_instrumento_cliente, fecha_calibracion FROM ordenes ORDER BY id, _ingested_at DESC) AS o LEFT JOIN named ON named.id = id_instrumento_cliente
WHERE try_cast(fecha_calibracion AS TIMESTAMP) IS NOT NULL
GROUP BY brand, model
ORDER BY rank LIMIT 20
