SELECT id, studio, release_year, count(*) OVER earlier AS prior_films,
       avg(scaled_rating) OVER earlier AS prior_avg_rating,
       if(count(*) OVER earlier >= 20, 'major', 'small') AS group_at_release
FROM (${rated_credits})
WINDOW earlier AS (
    PARTITION BY studio ORDER BY release_year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
