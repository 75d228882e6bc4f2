-- Texts longer than the 10,000-character prompt cap.
WITH l AS (
    SELECT pdf_filename, max(length(raw_text)) AS chars
    FROM textos_certificados
    GROUP BY pdf_filename
    HAVING max(length(raw_text)) > 10000
)
SELECT pdf_filename, CAST(chars AS INTEGER) AS chars, CAST(chars - 10000 AS INTEGER) AS dropped_chars FROM l
