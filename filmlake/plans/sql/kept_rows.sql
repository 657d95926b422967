SELECT 'movies' AS table_name, id, name AS title, release_year AS year, scaled_rating AS rating,
       NULL::VARCHAR AS genre, NULL::DOUBLE AS genre_score, NULL::VARCHAR AS studio
FROM (${kept_movies})
UNION ALL SELECT 'genres', id, NULL, NULL, NULL, genre, genre_score, NULL FROM (${kept_genres})
UNION ALL SELECT 'studios', id, NULL, NULL, NULL, NULL, NULL, studio FROM (${kept_studios})
UNION ALL SELECT 'imdb', NULL, name, year::INT, scaled_score, genre, genre_score, company
FROM (${kept_imdb})
UNION ALL SELECT 'rt', NULL, movie_title, year::INT, scaled_audience_rating, genre_split,
                 genre_score, studio_name
FROM (${kept_rt})
