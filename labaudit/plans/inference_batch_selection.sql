-- The first 100 pending names by code point.
WITH pend AS (
    SELECT t.pdf_filename, min(t.file_date) AS file_date, max(length(t.raw_text)) AS n_chars
    FROM textos_certificados AS t
    WHERE NOT EXISTS (SELECT 1 FROM respuestas_llm AS r
                      WHERE r.modelo = 'lm-large' AND r._processed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
                        AND r.pdf_filename = t.pdf_filename)
    GROUP BY t.pdf_filename
)
SELECT pdf_filename, CAST(least(n_chars, 10000) AS INTEGER) AS prompt_chars, n_chars > 10000 AS is_truncated
FROM pend
ORDER BY pdf_filename
LIMIT 100
