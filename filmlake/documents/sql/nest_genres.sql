WITH genre_rows AS (FROM raw_genres) SELECT * FROM (${genre_lists})
