-- Files to copy and stored files lacking text.
WITH remote AS (
    SELECT ruta, regexp_extract(ruta, '[^/]*$') AS base_name, tamano_bytes, modificado
    FROM listado_archivos
    WHERE origen = 'remoto'
),
r AS (
    SELECT base_name AS pdf_filename, max(modificado) AS rm
    FROM remote WHERE ends_with(lower(base_name), '.pdf')
    GROUP BY base_name
),
s AS (
    SELECT ruta AS pdf_filename, max(modificado) AS sm
    FROM listado_archivos WHERE origen = 'stage'
    GROUP BY ruta
),
x AS (
    SELECT coalesce(r.pdf_filename, s.pdf_filename) AS pdf_filename, coalesce(r.rm, s.sm) AS modified_at,
           r.rm IS NOT NULL AND s.sm IS NULL AS needs_copy,
           NOT EXISTS (SELECT 1 FROM textos_certificados AS t
                       WHERE t.pdf_filename = coalesce(r.pdf_filename, s.pdf_filename)) AS needs_text
    FROM r FULL JOIN s ON s.pdf_filename = r.pdf_filename
)
SELECT * FROM x WHERE needs_copy OR needs_text
