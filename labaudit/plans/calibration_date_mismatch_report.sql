-- A certificate counts if its earliest answer holds a number like 1234/25 and its text fits the prompt.
WITH answers AS (
    SELECT pdf_filename, regexp_extract(arg_min(llm_raw_response, _processed_at), '(?s)\{.*?\}') AS answer
    FROM respuestas_llm WHERE modelo = 'lm-large' GROUP BY ALL
), certificates AS (
    SELECT pdf_filename, coalesce(answer ->> '$.certificate_id', answer ->> '$.certificate_nro', answer ->> '$.id') AS number,
           trim(answer ->> '$.calibration_date') AS printed
    FROM answers SEMI JOIN (
        SELECT pdf_filename FROM textos_certificados GROUP BY ALL HAVING max(length(raw_text)) <= 10000) USING (pdf_filename)
    WHERE json_valid(answer) AND answer NOT SIMILAR TO '(?s).*,\s*\}' AND len(json_keys(answer)) = len(list_distinct(json_keys(answer)))
)
SELECT pdf_filename, number[:4] AS order_id, document_date, recorded_date, (document_date - recorded_date)::INTEGER AS days_apart
FROM (SELECT *, try_strptime(printed, '%d/%m/%Y')::DATE AS document_date FROM certificates
      WHERE number SIMILAR TO '[0-9]{4}/[0-9]{2}' AND printed SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
JOIN (SELECT DISTINCT ON (id) id, try_cast(fecha_calibracion AS TIMESTAMP)::DATE AS recorded_date FROM ordenes ORDER BY id, _ingested_at DESC) AS o ON o.id::VARCHAR = number[:4]
WHERE document_date <> recorded_date
