WITH keys AS (
    SELECT 'movies' AS source, row_no, id AS number, '' AS text FROM raw_movies
    UNION ALL SELECT 'genres', row_no, id, genre FROM raw_genres
    UNION ALL SELECT 'studios', row_no, id, studio FROM raw_studios
    UNION ALL SELECT 'imdb', row_no, year, name FROM raw_imdb
    UNION ALL SELECT 'rt', row_no, year, movie_title FROM raw_rt
)
SELECT source, row_no, 'null_key' AS problem, row_no AS first_row_no, 1::BIGINT AS key_rows
FROM keys WHERE number IS NULL OR text IS NULL
UNION ALL
SELECT source, row_no, 'repeated_key', min(row_no) OVER same_key, count(*) OVER same_key
FROM keys WHERE number IS NOT NULL AND text IS NOT NULL
WINDOW same_key AS (PARTITION BY source, number, text)
QUALIFY row_no > min(row_no) OVER same_key
