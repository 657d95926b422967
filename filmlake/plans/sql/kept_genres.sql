SELECT * FROM (${first_genres}) WHERE id IN (SELECT id FROM (${kept_movies}))
