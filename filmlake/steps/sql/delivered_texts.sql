SELECT role, text, count(*) AS fields, any_value(tidy_text) AS tidy_text,
       any_value(number) AS number
FROM (
    SELECT unnest(['id', 'title', 'year', 'rating', 'genre', 'genre_score', 'studio']) AS role,
           unnest(texts) AS text, unnest(tidy) AS tidy_text, unnest(numbers) AS number
    FROM (${parsed_records})
)
WHERE text IS NOT NULL
GROUP BY role, text
