SELECT * FROM (
    SELECT DISTINCT id, regexp_replace(genre, ${outer_space}, '', 'g') AS genre,
           release_year, scaled_rating
    FROM (${first_genres}) JOIN (${kept_movies}) USING (id)
) WHERE genre <> ''
