${table_counts}
