-- Newest snapshot row per brand id.
SELECT CAST(id AS VARCHAR) AS brand_id, nombre AS instrument_brand
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC) AS rn
    FROM marcas
) AS t
WHERE rn = 1
