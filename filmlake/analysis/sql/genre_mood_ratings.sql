SELECT genre_category, avg(scaled_rating) AS avg_audience_rating, count(*) AS total_films
FROM (${rated_moods})
GROUP BY genre_category ORDER BY genre_category
