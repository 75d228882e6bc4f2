-- Newest snapshot row per customer instrument id.
SELECT CAST(id AS VARCHAR) AS instrument_id,
       CAST(id_cliente AS VARCHAR) AS customer_id,
       CAST(id_modelo AS VARCHAR) AS model_id,
       nro_serie AS serial_number,
       id_interno_empresa AS internal_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) AS rn
    FROM instrumentos_clientes
) AS t
WHERE rn = 1
