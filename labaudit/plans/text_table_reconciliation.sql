-- Staged files without text, duplicated texts, unstaged texts.
WITH s AS (SELECT DISTINCT ruta AS pdf_filename FROM listado_archivos WHERE origen = 'stage'),
c AS (SELECT pdf_filename, count(*) AS text_rows FROM textos_certificados GROUP BY pdf_filename)
SELECT s.pdf_filename, 'missing_text' AS issue, CAST(0 AS BIGINT) AS text_rows
FROM s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.pdf_filename = s.pdf_filename)
UNION ALL
SELECT pdf_filename, 'duplicate_text', text_rows FROM c WHERE text_rows >= 2
UNION ALL
SELECT c.pdf_filename, 'unstaged_text', c.text_rows
FROM c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.pdf_filename = c.pdf_filename)
