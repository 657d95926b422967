SELECT * FROM raw_rt
WHERE movie_title IS NOT NULL AND genre_split IS NOT NULL AND year IS NOT NULL
  AND studio_name IS NOT NULL AND NOT isnan(genre_score) AND NOT isnan(scaled_audience_rating)
QUALIFY row_number() OVER (PARTITION BY movie_title, year ORDER BY row_no) = 1
