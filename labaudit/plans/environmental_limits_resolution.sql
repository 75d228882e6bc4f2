-- Resolved ambient range per magnitude for v00.
WITH v AS (SELECT * FROM limites_ambientales WHERE procedure_version = 'v00')
SELECT 'temperature' AS magnitude, max(lower_limit) FILTER (WHERE magnitude = 'temperature') AS lower_limit,
       max(upper_limit) FILTER (WHERE magnitude = 'temperature') AS upper_limit
FROM v
UNION ALL
SELECT 'humidity', max(lower_limit) FILTER (WHERE magnitude = 'humidity'),
       max(upper_limit) FILTER (WHERE magnitude = 'humidity')
FROM v
