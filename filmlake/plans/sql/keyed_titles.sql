WITH titled AS (
    SELECT 'movies' AS source, row_no, id, name AS raw_title, date AS raw_year,
           if(isnan(scaled_rating), NULL, scaled_rating) AS rating
    FROM raw_movies
    UNION ALL SELECT 'imdb', row_no, NULL, name, year, if(isnan(scaled_score), NULL, scaled_score)
    FROM raw_imdb
    UNION ALL SELECT 'rt', row_no, NULL, movie_title, year,
           if(isnan(scaled_audience_rating), NULL, scaled_audience_rating)
    FROM raw_rt
)
${with_match_key}
