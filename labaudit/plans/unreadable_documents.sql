-- Files whose text is empty or a read error.
WITH b AS (
    SELECT pdf_filename, min(file_date) AS file_date, min(raw_text) AS t
    FROM textos_certificados
    WHERE raw_text = '' OR starts_with(raw_text, 'ERROR_PDF: ')
    GROUP BY pdf_filename
)
SELECT pdf_filename, file_date,
       CASE WHEN t = '' THEN 'empty' ELSE 'read_error' END AS reason,
       CASE WHEN t <> '' THEN substr(t, 12) END AS message
FROM b
