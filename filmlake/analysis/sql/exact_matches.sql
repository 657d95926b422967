SELECT m.id, m.name, m.release_year AS year, m.scaled_rating AS letterboxd, i.scaled_score AS imdb,
       r.scaled_audience_rating AS rotten_tomatoes
FROM (${kept_movies}) m
JOIN (${kept_imdb}) i ON i.name = m.name AND i.year = m.release_year
JOIN (${kept_rt}) r ON r.movie_title = m.name AND r.year = m.release_year
