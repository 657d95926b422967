SELECT 'counts' AS section, table_name AS item, 'row_count' AS metric, row_count::DOUBLE AS value
FROM (${table_counts})
UNION ALL SELECT * FROM (${table_figures})
