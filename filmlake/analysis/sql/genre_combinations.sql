WITH RECURSIVE named AS (${rated_genres}),
entries AS (
    SELECT *, (SELECT count(DISTINCT id) FROM named) AS n,
           count(*) OVER (PARTITION BY genre) AS with_genre
    FROM named
),
common AS (FROM entries WHERE with_genre * 200 >= n),
subsets AS (
    SELECT id, scaled_rating, n, [genre] AS genres, with_genre / n AS by_chance FROM common
    UNION ALL
    SELECT s.id, s.scaled_rating, s.n, list_append(genres, genre), by_chance * with_genre / s.n
    FROM subsets s JOIN common c ON c.id = s.id AND c.genre > s.genres[-1]
)
SELECT genres, count(*) AS films, films / n AS support, support / max(by_chance) AS lift,
       avg(scaled_rating) AS avg_rating
FROM subsets GROUP BY genres, n HAVING films * 200 >= n
