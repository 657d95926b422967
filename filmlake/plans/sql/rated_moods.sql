SELECT id, scaled_rating,
       if(avg(genre_score) > 0, 'emotionally_positive', 'fear_based') AS genre_category
FROM (${first_genres}) JOIN (${kept_movies}) USING (id)
GROUP BY id, scaled_rating
HAVING avg(genre_score) <> 0 AND NOT isnan(avg(genre_score))
