SELECT letterboxd_id, a / n AS letterboxd_standing, b / n AS imdb_standing, c / n AS rt_standing,
       2 * (greatest(a, b, c) - least(a, b, c)) >= n AS divisive
FROM (
    SELECT letterboxd_id, count(*) OVER () AS n, rank() OVER (ORDER BY letterboxd_rating) - 1 AS a,
           rank() OVER (ORDER BY imdb_rating) - 1 AS b, rank() OVER (ORDER BY rt_rating) - 1 AS c
    FROM (${fully_rated_films})
)
