-- Reads "figures".
SELECT question AS chart, item AS label,
       CASE metric WHEN 'avg_imdb_rating' THEN 'imdb' WHEN 'avg_letterboxd_rating' THEN 'letterboxd'
            WHEN 'avg_rotten_rating' THEN 'rotten_tomatoes'
            WHEN 'avg_audience_rating' THEN 'avg_rating'
            WHEN 'total_films' THEN 'total_films_scaled'
            ELSE metric END AS series,
       value / if(metric = 'total_films', 10000, 1) AS value
FROM figures
WHERE NOT (question = 'c' AND metric = 'total_films')
