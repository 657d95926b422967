SELECT role, text, fields, tidy_text AS value
FROM (${delivered_texts}) WHERE role IN ('title', 'genre', 'studio')
