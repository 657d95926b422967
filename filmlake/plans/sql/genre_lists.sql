-- Reads "genre_rows".
WITH records AS (
    SELECT id, regexp_replace(genre, ${outer_space}, '', 'g') AS name,
           try_cast(trunc(genre_score) AS INT) AS score, min(row_no) AS first_row
    FROM genre_rows WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, list({'name': name, 'genre_score': score} ORDER BY first_row) AS genres,
       round_even(sum(score) * 10000 / count(score), 0) / 10000 AS avg_genre_score,
       CASE sign(sum(score)) WHEN 1 THEN 'emotionally_positive' WHEN -1 THEN 'fear_based'
            ELSE 'neutral' END AS category
FROM records WHERE name <> '' GROUP BY id
