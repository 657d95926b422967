SELECT genre_summary.category AS genre_category,
       avg(if(isnan(ratings.letterboxd.scaled_rating), NULL,
           ratings.letterboxd.scaled_rating)) AS avg_audience_rating,
       count(*) AS total_films
FROM film_docs
WHERE source_flags.has_letterboxd AND genre_category IN ('emotionally_positive', 'fear_based')
GROUP BY genre_category ORDER BY genre_category
