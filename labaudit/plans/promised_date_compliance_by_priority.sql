-- Of the delivered orders with a promised day, those that kept it, per priority.
SELECT coalesce(MAP {1: 'High', 2: 'Urgent'}[prioridad], 'Normal') AS priority_level, count(*) AS delivered,
       count_if(moment::DATE <= due)::BIGINT AS on_time, avg((moment::DATE <= due)::INTEGER) AS on_time_rate
FROM (SELECT DISTINCT ON (id) id, prioridad, fechapactada AS due, try_cast(fecha_entrega AS TIMESTAMP) AS moment FROM ordenes ORDER BY id, _ingested_at DESC)
WHERE moment IS NOT NULL AND due IS NOT NULL
GROUP BY 1
