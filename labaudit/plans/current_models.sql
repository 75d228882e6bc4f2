-- Newest snapshot row per instrument model id.
SELECT CAST(id AS VARCHAR) AS model_id,
       CAST(id_marca AS VARCHAR) AS brand_id,
       CAST(id_tipo_instrumento AS VARCHAR) AS instrument_type_id,
       nombre AS instrument_model
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) AS rn
    FROM modelos
) AS t
WHERE rn = 1
