SELECT id, name, release_year, scaled_rating, row_no FROM (${kept_movies})
