SELECT year AS year_interval, avg(imdb) AS avg_imdb_rating,
       avg(letterboxd) AS avg_letterboxd_rating,
       avg(rotten_tomatoes) AS avg_rotten_rating
FROM (${exact_matches})
GROUP BY year ORDER BY year
