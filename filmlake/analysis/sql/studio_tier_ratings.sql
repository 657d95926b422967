SELECT studio_group, avg_rating, rating_variability, total_films
FROM (${tier_threshold_sweep}) WHERE threshold = 20 ORDER BY studio_group
