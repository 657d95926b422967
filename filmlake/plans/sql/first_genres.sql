SELECT * FROM raw_genres
WHERE id IS NOT NULL AND genre IS NOT NULL AND NOT isnan(genre_score)
QUALIFY row_number() OVER (PARTITION BY id, genre ORDER BY row_no) = 1
