SELECT * FROM (${first_studios}) WHERE id IN (SELECT id FROM (${kept_movies}))
