SELECT question, item, metric, t.value AS table_value, d.value AS document_value,
       (t.value IS NOT DISTINCT FROM d.value OR abs(t.value - d.value) <= 1e-9) IS TRUE AS agrees
FROM (${table_figures}) t FULL JOIN (${document_figures}) d USING (question, item, metric)
