SELECT role, text, fields, try_cast(trunc(number) AS BIGINT) AS value
FROM (${delivered_texts}) WHERE role IN ('id', 'year', 'genre_score')
