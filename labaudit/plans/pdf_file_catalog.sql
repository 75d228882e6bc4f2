-- Remote certificate PDFs.
WITH remote AS (
    SELECT ruta, regexp_extract(ruta, '[^/]*$') AS base_name, tamano_bytes, modificado
    FROM listado_archivos
    WHERE origen = 'remoto'
)
SELECT base_name AS pdf_filename, modificado AS file_date
FROM remote
WHERE ends_with(lower(base_name), '.pdf')
