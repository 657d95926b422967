SELECT * FROM raw_imdb
WHERE name IS NOT NULL AND genre IS NOT NULL AND year IS NOT NULL AND company IS NOT NULL
  AND NOT isnan(genre_score) AND NOT isnan(scaled_score)
QUALIFY row_number() OVER (PARTITION BY name, year ORDER BY row_no) = 1
