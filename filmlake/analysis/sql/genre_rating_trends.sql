WITH films AS (${rated_genres}), movies AS (${kept_movies}),
cells AS (
    SELECT genre, release_year AS year, count(*) AS films, avg(scaled_rating) AS avg_rating
    FROM films GROUP BY genre, release_year
)
SELECT genre, year, films, films / (SELECT count(*) FROM movies WHERE release_year = year) AS share,
       avg_rating,
       (SELECT avg(scaled_rating) FROM films f WHERE f.genre = c.genre AND release_year = year - 1)
           AS previous_avg_rating,
       (SELECT avg(scaled_rating) FROM films f
        WHERE f.genre = c.genre AND release_year BETWEEN year - 2 AND year) AS avg_rating_3y
FROM cells c
