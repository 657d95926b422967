SELECT studio, films, if(films >= 20, 'major', 'small') AS studio_group,
       min(release_year) AS first_year, max(release_year) AS last_year,
       avg(scaled_rating) AS avg_rating,
       coalesce(stddev_samp(scaled_rating), 0) AS rating_variability,
       first(id ORDER BY scaled_rating DESC, id) AS best_film_id,
       rank() OVER (ORDER BY films DESC) AS size_rank
FROM (${rated_credits})
GROUP BY studio, films
