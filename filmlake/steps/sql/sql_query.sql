SELECT genre, count(*) AS films, avg(scaled_rating) AS avg_rating
FROM (${first_genres}) JOIN (${kept_movies}) USING (id)
GROUP BY genre
