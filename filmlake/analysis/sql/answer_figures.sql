-- Reads the answers "a", "b" and "c".
SELECT 'a' AS question, year_interval::VARCHAR AS item,
       unnest(['avg_imdb_rating', 'avg_letterboxd_rating', 'avg_rotten_rating']) AS metric,
       unnest([avg_imdb_rating, avg_letterboxd_rating, avg_rotten_rating]) AS value
FROM a
UNION ALL SELECT 'b', genre_category, unnest(['avg_audience_rating', 'total_films']),
                 unnest([avg_audience_rating, total_films])
FROM b
UNION ALL SELECT 'c', studio_group, unnest(['avg_rating', 'rating_variability', 'total_films']),
                 unnest([avg_rating, rating_variability, total_films])
FROM c
