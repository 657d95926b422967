SELECT 'movies' AS source, name AS title, release_year AS year, scaled_rating AS rating
FROM (${kept_movies})
UNION ALL SELECT 'imdb', name, year::INT, scaled_score FROM (${kept_imdb})
UNION ALL SELECT 'rt', movie_title, year::INT, scaled_audience_rating FROM (${kept_rt})
