-- Customer instruments (without the lab's own, customer 124, and without a
-- customer) with their model and brand names.
WITH inst AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) AS rn
        FROM instrumentos_clientes) AS t
    WHERE rn = 1
), mdl AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) AS rn
        FROM modelos) AS t
    WHERE rn = 1
), brd AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) AS rn
        FROM marcas) AS t
    WHERE rn = 1
)
SELECT CAST(inst.id AS VARCHAR) AS instrument_id,
       inst.nro_serie AS serial_number,
       brd.nombre AS instrument_brand,
       mdl.nombre AS instrument_model
FROM inst
LEFT JOIN mdl ON mdl.id = inst.id_modelo
LEFT JOIN brd ON brd.id = mdl.id_marca
WHERE CAST(inst.id_cliente AS VARCHAR) <> '124'
