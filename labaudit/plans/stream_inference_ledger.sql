-- Earliest production answer per file that has a stored text.
WITH a AS (
    SELECT pdf_filename, arg_min(llm_raw_response, _processed_at) AS llm_raw_response,
           min(_processed_at) AS _processed_at
    FROM respuestas_llm
    WHERE modelo = 'lm-large'
      AND pdf_filename IN (SELECT pdf_filename FROM textos_certificados)
    GROUP BY pdf_filename
)
SELECT * FROM a
