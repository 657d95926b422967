WITH cells AS (
    SELECT threshold, unnest(['major', 'small']) AS studio_group
    FROM (SELECT unnest([2, 5, 10, 20, 50, 100, 1000]) AS threshold)
)
SELECT threshold, studio_group, count(DISTINCT studio) AS studios, avg(scaled_rating) AS avg_rating,
       if(count(id) = 1, 0, stddev_samp(scaled_rating)) AS rating_variability,
       count(DISTINCT id) AS total_films
FROM cells LEFT JOIN (${rated_credits}) ON studio_group = if(films >= threshold, 'major', 'small')
GROUP BY threshold, studio_group
