SELECT id, studio, release_year, scaled_rating, count(*) OVER (PARTITION BY studio) AS films
FROM (${first_studios}) JOIN (${kept_movies}) USING (id)
