-- Raw order rows with a missing id.
WITH c AS (SELECT count(*) AS rows_checked, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM ordenes)
SELECT rows_checked, failures, failures = 0 AS passed FROM c
