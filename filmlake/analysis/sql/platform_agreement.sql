WITH flat AS (SELECT release_year, ${flat_ratings} FROM film_docs),
pairs AS (
    SELECT 'letterboxd' AS platform_a, 'imdb_movies' AS platform_b, release_year,
           letterboxd_rating AS a, imdb_rating AS b
    FROM flat
    UNION ALL SELECT 'letterboxd', 'rotten_tomatoes', release_year, letterboxd_rating, rt_rating
    FROM flat
    UNION ALL SELECT 'imdb_movies', 'rotten_tomatoes', release_year, imdb_rating, rt_rating
    FROM flat
)
SELECT platform_a, platform_b, release_year, count(*) AS films, avg(a) AS avg_a, avg(b) AS avg_b,
       avg(abs(a - b)) AS mean_abs_gap,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM pairs
WHERE release_year IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
GROUP BY platform_a, platform_b, release_year
