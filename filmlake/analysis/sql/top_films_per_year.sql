SELECT release_year,
       (row_number() OVER (PARTITION BY release_year ORDER BY consensus DESC, letterboxd_id))::INT
           AS place,
       letterboxd_id, title, consensus
FROM (
    SELECT *, round((letterboxd_rating + imdb_rating + rt_rating) / 3, 6) AS consensus
    FROM (${fully_rated_films})
)
QUALIFY place <= 10
