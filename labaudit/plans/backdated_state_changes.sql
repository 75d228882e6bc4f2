-- State changes that first appear after a load they should be in.
WITH firsts AS (
    SELECT id, min(_ingested_at) AS first_loaded_at,
           arg_min(created_at, _ingested_at) AS created_at,
           arg_min(id_orden, _ingested_at) AS id_orden
    FROM cambios_estados_ordenes
    GROUP BY id
),
loads AS (
    SELECT DISTINCT _ingested_at AS t FROM cambios_estados_ordenes
)
SELECT f.id, f.id_orden, try_strptime(f.created_at, '%Y-%m-%d %H:%M:%S') AS changed_at, f.first_loaded_at,
       CAST(count(*) AS INTEGER) AS missed_loads
FROM firsts AS f
JOIN loads AS l ON l.t >= try_strptime(f.created_at, '%Y-%m-%d %H:%M:%S') AND l.t < f.first_loaded_at
GROUP BY f.id, f.id_orden, f.created_at, f.first_loaded_at
