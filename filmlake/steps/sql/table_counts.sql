SELECT n.table_name, count(t.table_name) AS row_count
FROM (${table_names}) n LEFT JOIN (${kept_rows}) t ON t.table_name = n.table_name
GROUP BY n.table_name
