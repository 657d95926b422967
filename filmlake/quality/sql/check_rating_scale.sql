SELECT source, row_no, rating,
       CASE WHEN rating < 0 THEN NULL WHEN rating <= 5 THEN 5 WHEN rating <= 10 THEN 10
            WHEN rating <= 100 THEN 100 END AS likely_scale,
       rating / likely_scale AS rescaled
FROM (${keyed_titles})
WHERE rating < 0 OR rating > 1
