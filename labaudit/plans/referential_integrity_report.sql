-- References of current rows, and how many name an id that its table never had.
SELECT 'ordenes.id_instrumento_cliente' AS reference, count(id_instrumento_cliente) AS "references", count(id_instrumento_cliente) FILTER (id_instrumento_cliente NOT IN (SELECT id FROM instrumentos_clientes)) AS orphans
FROM (SELECT DISTINCT ON (id) id, id_instrumento_cliente FROM ordenes ORDER BY id, _ingested_at DESC)
UNION ALL
SELECT 'instrumentos_clientes.id_modelo' AS reference, count(id_modelo) AS "references", count(id_modelo) FILTER (id_modelo NOT IN (SELECT id FROM modelos)) AS orphans
FROM (SELECT DISTINCT ON (id) id, id_modelo FROM instrumentos_clientes ORDER BY id, _ingested_at DESC)
UNION ALL
SELECT 'modelos.id_marca' AS reference, count(id_marca) AS "references", count(id_marca) FILTER (id_marca NOT IN (SELECT id FROM marcas)) AS orphans
FROM (SELECT DISTINCT ON (id) id, id_marca FROM modelos ORDER BY id, _ingested_at DESC)
UNION ALL
SELECT 'cambios_estados_ordenes.id_orden' AS reference, count(id_orden) AS "references", count(id_orden) FILTER (id_orden NOT IN (SELECT id FROM ordenes)) AS orphans
FROM (SELECT DISTINCT ON (id) id, id_orden FROM cambios_estados_ordenes ORDER BY id, _ingested_at DESC)
