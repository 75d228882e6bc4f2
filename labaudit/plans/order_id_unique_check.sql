-- Order ids repeated within one load.
WITH c AS (
    SELECT id, _ingested_at, count(*) AS copies
    FROM ordenes
    WHERE id IS NOT NULL
    GROUP BY id, _ingested_at
    HAVING count(*) > 1
)
SELECT * FROM c
