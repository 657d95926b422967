WITH keys AS (
    SELECT 'movies' AS source, min(row_no) AS first_row_no, count(*) AS key_rows,
           ['name', 'date', 'scaled_rating'] AS names,
           [count(DISTINCT name), count(DISTINCT date), count(DISTINCT scaled_rating)] AS variants
    FROM raw_movies WHERE id || name IS NOT NULL AND NOT isnan(date) AND NOT isnan(scaled_rating)
    GROUP BY id
    UNION ALL
    SELECT 'genres', min(row_no), count(*), ['genre_score'], [count(DISTINCT genre_score)]
    FROM raw_genres WHERE id || genre IS NOT NULL AND NOT isnan(genre_score)
    GROUP BY id, genre
    UNION ALL
    SELECT 'imdb', min(row_no), count(*), ['genre_score', 'scaled_score', 'genre', 'company'],
           [count(DISTINCT genre_score), count(DISTINCT scaled_score), count(DISTINCT genre),
            count(DISTINCT company)]
    FROM raw_imdb
    WHERE name || genre || company || year IS NOT NULL
      AND NOT isnan(genre_score) AND NOT isnan(scaled_score)
    GROUP BY name, year
    UNION ALL
    SELECT 'rt', min(row_no), count(*),
           ['genre_score', 'genre_split', 'scaled_audience_rating', 'studio_name'],
           [count(DISTINCT genre_score), count(DISTINCT genre_split),
            count(DISTINCT scaled_audience_rating), count(DISTINCT studio_name)]
    FROM raw_rt
    WHERE movie_title || genre_split || studio_name || year IS NOT NULL
      AND NOT isnan(genre_score) AND NOT isnan(scaled_audience_rating)
    GROUP BY movie_title, year
)
SELECT source, first_row_no, key_rows,
       list_filter(names, lambda name, i: variants[i] > 1) AS differing_columns
FROM keys WHERE list_max(variants) > 1
