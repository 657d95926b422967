WITH movies AS (${kept_movies}),
years AS (SELECT id, release_year AS year FROM movies UNION SELECT id, NULL FROM movies),
genres AS (SELECT id, genre FROM (${rated_genres}) UNION SELECT id, NULL FROM movies),
tiers AS (
    SELECT id, if(films >= 20, 'major', 'small') AS studio_group FROM (${rated_credits})
    UNION SELECT id, NULL FROM movies
)
SELECT year, genre, studio_group, count(*) AS films, avg(scaled_rating) AS avg_rating
FROM movies JOIN years USING (id) JOIN genres USING (id) JOIN tiers USING (id)
GROUP BY year, genre, studio_group
