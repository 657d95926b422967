SELECT row_no, source, try_cast(trunc(numbers[1]) AS BIGINT) AS id, tidy[2] AS title,
       try_cast(trunc(numbers[3]) AS INT) AS year, numbers[4] AS rating, tidy[5] AS genre,
       try_cast(trunc(numbers[6]) AS INT) AS genre_score, tidy[7] AS studio,
       (list_count([texts[1], texts[3], texts[4], texts[6]])
        - list_count([id, year, rating, genre_score]))::INT AS bad_numbers
FROM (${parsed_records})
WHERE NOT malformed
