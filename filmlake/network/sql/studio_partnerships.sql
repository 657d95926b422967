WITH credits AS (${rated_credits})
SELECT a.studio AS studio_a, b.studio AS studio_b, count(*) AS shared_films,
       shared_films / (a.films + b.films - shared_films) AS overlap,
       avg(a.scaled_rating) AS avg_rating, min(a.release_year) AS first_year,
       max(a.release_year) AS last_year
FROM credits a JOIN credits b ON a.id = b.id AND a.studio < b.studio
GROUP BY a.studio, b.studio, a.films, b.films
HAVING shared_films >= 2
