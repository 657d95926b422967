SELECT release_year AS year_interval, avg(imdb_rating) AS avg_imdb_rating,
       avg(letterboxd_rating) AS avg_letterboxd_rating, avg(rt_rating) AS avg_rotten_rating
FROM (SELECT release_year, source_flags.*, ${flat_ratings} FROM film_docs)
WHERE release_year BETWEEN 1998 AND 2013 AND has_letterboxd AND has_imdb_movies
  AND has_rotten_tomatoes
GROUP BY release_year ORDER BY release_year
