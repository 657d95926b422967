WITH facts AS (
    SELECT 'movies' AS source, row_no, id AS key_number, '' AS key_text,
           id IS NOT NULL AND name IS NOT NULL AND NOT isnan(date) AND NOT isnan(scaled_rating)
               AS complete,
           date AS year
    FROM raw_movies
    UNION ALL SELECT 'genres', row_no, id, genre,
           id IS NOT NULL AND genre IS NOT NULL AND NOT isnan(genre_score), NULL
    FROM raw_genres
    UNION ALL SELECT 'studios', row_no, id, studio, id IS NOT NULL AND studio IS NOT NULL, NULL
    FROM raw_studios
    UNION ALL SELECT 'imdb', row_no, year, name,
           name || genre || company || year IS NOT NULL
               AND NOT isnan(genre_score) AND NOT isnan(scaled_score), year
    FROM raw_imdb
    UNION ALL SELECT 'rt', row_no, year, movie_title,
           movie_title || genre_split || studio_name || year IS NOT NULL
               AND NOT isnan(genre_score) AND NOT isnan(scaled_audience_rating), year
    FROM raw_rt
)
SELECT source, row_no,
       CASE WHEN complete IS NOT TRUE THEN 'incomplete'
            WHEN row_no > min(row_no) OVER (PARTITION BY complete, source, key_number, key_text)
                THEN 'duplicate'
            WHEN year NOT BETWEEN 1998 AND 2013 THEN 'out_of_range'
            WHEN year IS NULL AND key_number NOT IN (SELECT id FROM (${kept_movies})) THEN 'orphan'
            ELSE 'kept' END AS verdict
FROM facts
