SELECT avg(scaled_rating) AS avg_rating,
       if(count(*) = 1, 0, stddev_samp(scaled_rating)) AS rating_variability,
       count(DISTINCT id) AS total_films
FROM (${rated_credits})
