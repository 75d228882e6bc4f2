-- Accuracy per model and field against all labels.
WITH txt AS (
    SELECT pdf_filename, min(file_date) AS file_date, max(length(raw_text)) AS n_chars
    FROM textos_certificados
    GROUP BY pdf_filename
),
ans AS (
    SELECT pdf_filename, modelo, arg_min(llm_raw_response, _processed_at) AS llm_raw_response
    FROM respuestas_llm
    WHERE modelo = modelo
    GROUP BY pdf_filename, modelo
),
ledger_raw AS (
    SELECT txt.pdf_filename, ans.modelo, txt.file_date AS file_timestamp,
           txt.n_chars > 10000 AS is_truncated, ans.llm_raw_response,
           nullif(regexp_extract(ans.llm_raw_response, '(?s)\{.*?\}'), '') AS obj
    FROM txt JOIN ans ON ans.pdf_filename = txt.pdf_filename
),
ledger AS (
    SELECT pdf_filename, modelo, file_timestamp, is_truncated, llm_raw_response,
           CASE WHEN obj IS NOT NULL AND json_valid(obj)
                     AND NOT regexp_matches(obj, ',\s*\}')
                     AND len(json_keys(obj)) = len(list_distinct(json_keys(obj)))
                THEN obj END AS clean_json
    FROM ledger_raw
),
fields AS (
    SELECT pdf_filename, modelo, file_timestamp, is_truncated, clean_json, llm_raw_response,
           coalesce(json_extract_string(clean_json, '$.certificate_id'),
                    json_extract_string(clean_json, '$.certificate_nro'),
                    json_extract_string(clean_json, '$.id')) AS raw_id,
           json_extract_string(clean_json, '$.serial_number') AS serial_number,
           trim(json_extract_string(clean_json, '$.calibration_date')) AS d,
           replace(json_extract_string(clean_json, '$.raw_temperature'), ',', '.') AS t,
           replace(json_extract_string(clean_json, '$.raw_temp_u'), ',', '.') AS tu,
           replace(json_extract_string(clean_json, '$.raw_humidity'), ',', '.') AS h,
           replace(json_extract_string(clean_json, '$.raw_hum_u'), ',', '.') AS hu
    FROM ledger
),
parsed AS (
    SELECT pdf_filename, modelo, file_timestamp, is_truncated,
           CASE WHEN regexp_full_match(raw_id, '[0-9]{4}/[0-9]{2}') THEN raw_id END AS certificate_id,
           CASE WHEN regexp_full_match(raw_id, '[0-9]{4}/[0-9]{2}') THEN substr(raw_id, 1, 4) END AS order_id,
           serial_number,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS calibration_date,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS nominal_temperature_c,
           CASE WHEN regexp_full_match(tu, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(tu AS DOUBLE) END AS temperature_uncertainty_c,
           CASE WHEN regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(h AS DOUBLE) END AS nominal_humidity_pct,
           CASE WHEN regexp_full_match(hu, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(hu AS DOUBLE) END AS humidity_uncertainty_pct,
           CASE WHEN clean_json IS NULL THEN 'ERR_JSON_NULL'
                WHEN raw_id IS NULL THEN 'ERR_MISSING_ID'
                WHEN NOT regexp_full_match(raw_id, '[0-9]{4}/[0-9]{2}') THEN 'ERR_INVALID_FORMAT'
                WHEN is_truncated THEN 'WARN_TRUNCATED'
                ELSE 'OK' END AS ai_status,
           clean_json, llm_raw_response
    FROM fields
),
accepted AS (
    SELECT * FROM parsed WHERE ai_status = 'OK'
),
models AS (SELECT DISTINCT modelo FROM respuestas_llm),
m AS (
    SELECT md.modelo, g.pdf_filename,
           g.true_serial_number IS NOT NULL AS has_s, g.true_temperature IS NOT NULL AS has_t,
           g.true_humidity IS NOT NULL AS has_h,
           coalesce(lower(trim(g.true_serial_number)) = lower(trim(a.serial_number)), false) AS ms,
           coalesce(abs(g.true_temperature - a.nominal_temperature_c) <= 0.1::DOUBLE, false) AS mt,
           coalesce(abs(g.true_humidity - a.nominal_humidity_pct) <= 0.1::DOUBLE, false) AS mh
    FROM models AS md
    CROSS JOIN etiquetas_oro AS g
    LEFT JOIN accepted AS a ON a.pdf_filename = g.pdf_filename AND a.modelo = md.modelo
),
agg AS (
    SELECT modelo, count(*) AS labels,
           count(*) FILTER (WHERE has_s) AS ls, count(*) FILTER (WHERE ms) AS cs,
           count(*) FILTER (WHERE has_t) AS lt, count(*) FILTER (WHERE mt) AS ct,
           count(*) FILTER (WHERE has_h) AS lh, count(*) FILTER (WHERE mh) AS ch
    FROM m GROUP BY modelo
)
SELECT modelo, field, labels, CAST(labelled AS BIGINT) AS labelled, CAST(matched AS BIGINT) AS matched,
       100.0::DOUBLE * matched / labels AS accuracy_pct
FROM (
    SELECT modelo, 'serial' AS field, labels, ls AS labelled, cs AS matched FROM agg
    UNION ALL SELECT modelo, 'temperature', labels, lt, ct FROM agg
    UNION ALL SELECT modelo, 'humidity', labels, lh, ch FROM agg) AS u
