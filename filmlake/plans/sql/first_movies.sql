SELECT * FROM raw_movies
WHERE id IS NOT NULL AND name IS NOT NULL AND NOT isnan(date) AND NOT isnan(scaled_rating)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
