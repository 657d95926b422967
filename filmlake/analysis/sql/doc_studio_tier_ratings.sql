WITH credits AS (
    SELECT letterboxd_id AS id, if(isnan(ratings.letterboxd.scaled_rating), NULL,
           ratings.letterboxd.scaled_rating) AS rating,
           unnest(studios) AS studio
    FROM film_docs WHERE source_flags.has_letterboxd AND ratings.letterboxd IS NOT NULL
),
tiers AS (
    SELECT studio, if(count(DISTINCT id) >= 20, 'major', 'small') AS studio_group
    FROM credits GROUP BY studio
)
SELECT studio_group, avg(rating) AS avg_rating, stddev_samp(rating) AS rating_variability,
       count(DISTINCT id) AS total_films
FROM credits JOIN tiers USING (studio)
GROUP BY studio_group ORDER BY studio_group
