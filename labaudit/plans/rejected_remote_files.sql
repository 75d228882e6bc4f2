-- Remote files that are not PDFs.
WITH remote AS (
    SELECT ruta, regexp_extract(ruta, '[^/]*$') AS base_name, tamano_bytes, modificado
    FROM listado_archivos
    WHERE origen = 'remoto'
)
SELECT ruta, base_name, tamano_bytes
FROM remote
WHERE NOT ends_with(lower(base_name), '.pdf')
