SELECT id, name, release_year, scaled_rating FROM (${kept_movies})
